"""Genre rankings by audience segment, month and release decade, and their history.

A movie belongs to a genre if any catalogue row with its id flags it; duplicate rows are ignored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import (
    in_month,
    is_valid_timestamp,
    month_label,
    parse_release_date,
    utc_month,
)
from reelrank.functions.ratings import is_counted
from reelrank.functions.users import age_decade
from reelrank.operators.genres import explode_genres, item_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import filter_best_rated
from reelrank.operators.totals import (
    item_averages,
    filter_by_min_reviews,
    aggregate_ratings,
)
from reelrank.schemas import MIN_REVIEWS
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sinks.partitioned import replace_partition, write_partitioned
from reelrank.sources.tables import read_tables

MIN_MONTHLY_REVIEWS = 10
UNKNOWN_DECADE = -1

_WINNER_COLUMNS = ("genre", "item_id", "avg_rating", "count_rating")


def audience_segments(users: DataFrame) -> DataFrame:
    """Return one row per `user_id` and distinct gender, occupation or age `segment`."""
    demographics = users.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"),
        "gender",
        "occupation",
        age_decade(F.col("age")).cast("string").alias("age"),
    )
    return (
        demographics.unpivot("user_id", None, "dimension", "segment")
        .dropna()
        .distinct()
    )


def top_movies_by_audience(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the top movies per audience segment and genre, using only that segment's ratings."""
    by_segment = skew_join(
        ratings.filter(is_counted()), audience_segments(users), "user_id"
    )
    averages = filter_by_min_reviews(
        aggregate_ratings(by_segment, "dimension", "segment", "item_id"), min_reviews
    )
    candidates = averages.join(item_genres(movies), "item_id")
    return filter_best_rated(candidates, "dimension", "segment", "genre").select(
        "dimension", "segment", *_WINNER_COLUMNS
    )


def top_movies_by_month(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = MIN_MONTHLY_REVIEWS
) -> DataFrame:
    """Return the top movies per UTC month and genre, using only that month's ratings."""
    candidates = filter_by_min_reviews(_monthly_totals(ratings), min_reviews).join(
        item_genres(movies), "item_id"
    )
    return filter_best_rated(candidates, "month", "genre").select(
        month_label(F.col("month")).alias("rating_month"), *_WINNER_COLUMNS
    )


def recompute_monthly_chart(
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    month: str,
    min_reviews: int = MIN_MONTHLY_REVIEWS,
) -> None:
    """Recompute the chart for one month, such as 2024-03, and overwrite its partition."""
    month_ratings = ratings.filter(in_month(F.col("timestamp"), month))
    chart = top_movies_by_month(month_ratings, movies, min_reviews)
    replace_partition(chart, path, "rating_month", month)


def top_movies_by_decade(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the top movies per release decade and genre; missing or invalid dates map to -1."""
    year = F.year(parse_release_date(F.col("release_date")))
    movies_with_decade = movies.withColumns(
        {
            "item_id": F.col("id"),
            "decade": F.coalesce(year - year % 10, F.lit(UNKNOWN_DECADE)),
        }
    )
    releases = explode_genres(movies_with_decade, ["item_id", "decade"]).distinct()
    candidates = item_averages(ratings, min_reviews).join(releases, "item_id")
    return filter_best_rated(candidates, "decade", "genre").select(
        "decade", *_WINNER_COLUMNS
    )


def genre_leader_history(
    ratings: DataFrame, movies: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return each genre's top movies by cumulative average at the end of every month with ratings.

    A movie's running totals are valid from a month in which it was rated until the next such
    month. Only the top movies of each interval can lead in any of its months, so only those rows
    are exploded by month.
    """
    monthly = materialize(_monthly_totals(ratings), "monthly-totals")
    # Safe to broadcast: at most 96,360 rows, one per month from 1970 to 9999.
    months = F.broadcast(
        monthly.select("month")
        .distinct()
        .select(
            "month",
            F.row_number().over(Window.orderBy("month")).alias("month_no"),
            F.count("*").over(Window.partitionBy()).alias("month_count"),
        )
    )
    window = Window.partitionBy("item_id").orderBy("month_no")
    running_totals = monthly.join(months, "month").select(
        "item_id",
        F.col("month_no").alias("since"),
        F.coalesce(F.lead("month_no").over(window) - 1, "month_count")
        .cast("int")
        .alias("until"),
        F.sum("count_rating").over(window).alias("count_rating"),
        F.sum("rating_sum").over(window).alias("rating_sum"),
    )
    candidates = filter_by_min_reviews(running_totals, min_reviews).join(
        item_genres(movies), "item_id"
    )
    interval_leaders = filter_best_rated(
        candidates, "genre", "since", "until"
    ).withColumn("month_no", F.explode(F.sequence("since", "until")))
    return (
        filter_best_rated(interval_leaders, "month_no", "genre")
        .join(months, "month_no")
        .select(month_label(F.col("month")).alias("as_of_month"), *_WINNER_COLUMNS)
    )


def _monthly_totals(ratings: DataFrame) -> DataFrame:
    dated_ratings = ratings.filter(
        is_counted() & is_valid_timestamp(F.col("timestamp"))
    )
    return aggregate_ratings(
        dated_ratings, "item_id", utc_month(F.col("timestamp")).alias("month")
    )


def run_top_movies_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's top-rated movies for every gender, occupation and age group."""
    return top_movies_by_audience(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def run_top_movies_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Backfill the monthly genre charts into a table partitioned by month.

    If `month` is given, such as 2024-03, only that partition is recomputed and overwritten.
    """
    path = output_dir or new_scratch_path(spark, "monthly-charts")
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    charts = top_movies_by_month(ratings, movies)
    if month:
        recompute_monthly_chart(ratings, movies, path, month)
    else:
        write_partitioned(charts, path, "rating_month")
    return spark.read.schema(charts.schema).parquet(path).select(*charts.columns)


def run_top_movies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's top-rated movies for every release decade."""
    return top_movies_by_decade(*read_tables(spark, data_dir, "ratings", "movies"))


def run_genre_leader_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's top-rated movies as of the end of every month."""
    return genre_leader_history(*read_tables(spark, data_dir, "ratings", "movies"))
