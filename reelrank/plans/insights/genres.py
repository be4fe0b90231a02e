"""Ratings aggregated by genre. A rating counts once in each genre of its movie."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import utc_date
from reelrank.functions.ratings import (
    average_rating,
    flagged_genres,
    is_counted,
    is_valid,
)
from reelrank.operators.genres import (
    genre_bit,
    unpivot_genre_flags,
    genre_lists,
    genre_masks,
    item_genres,
)
from reelrank.operators.joins import as_of_join
from reelrank.operators.ranking import deduplicate_by_max
from reelrank.operators.spread import KeyPartitioner
from reelrank.operators.totals import roll_up_totals, aggregate_ratings
from reelrank.schemas import GENRES
from reelrank.sources.tables import read_table, read_tables

NO_GENRE_LABEL = "(none)"
ALL_LABEL = "(all)"


def genre_ratings_as_of(
    feed: DataFrame, movies: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate feed ratings by UTC arrival date and by their movie's genres as of arrival.

    Genres come from the latest update up to that time, or from the catalogue if there is none yet.
    A deletion clears them. Ratings without a genre are grouped under `(none)`.
    """
    ratings = feed.filter(is_counted()).select(
        "rating_id", "item_id", "rating", "received_at"
    )
    arrival_totals = aggregate_ratings(ratings.distinct(), "item_id", "received_at")
    genre_updates = updates.select(
        F.col("id").alias("item_id"),
        F.col("changed_at").alias("received_at"),
        "update_id",
        F.when(F.col("deleted"), F.array())
        .otherwise(flagged_genres())
        .alias("edited_genres"),
    )
    versions = deduplicate_by_max(
        genre_updates, ["item_id", "received_at"], ["update_id"]
    )
    daily = roll_up_totals(
        as_of_join(arrival_totals, versions, "item_id", "received_at", "edited_genres"),
        utc_date(F.unix_seconds("received_at")).alias("received_day"),
        "item_id",
        "edited_genres",
    )
    by_genre = daily.join(genre_lists(movies), "item_id", "left").withColumn(
        "genre", F.explode_outer(F.coalesce("edited_genres", "genres"))
    )
    return roll_up_totals(
        by_genre.fillna(NO_GENRE_LABEL, "genre"), "received_day", "genre"
    ).select("received_day", "genre", "count_rating", average_rating())


def genre_audience_totals(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Aggregate each genre's ratings and raters by gender and occupation, with subtotals and totals.

    Users are deduplicated by taking the minimum gender and occupation across their rows. Each rater
    therefore belongs to one group, so summing the groups gives exact rater counts for subtotals.
    """
    dimensions = ("gender", "occupation")
    profiles = users.groupBy(F.col("id").alias("user_id")).agg(
        *(F.min(dimension).alias(dimension) for dimension in dimensions)
    )
    row_count = ratings.count()
    by_item = KeyPartitioner(ratings, "item_id", row_count)
    by_user = KeyPartitioner(ratings, "user_id", row_count, weight=2)
    counted_ratings = ratings.filter(is_counted()).select(
        "user_id", "item_id", "rating"
    )
    genre_ratings = by_user.deal(by_item.join(counted_ratings, item_genres(movies)))
    partial_totals = aggregate_ratings(genre_ratings, *by_user.keys, "genre")
    group_totals = (
        roll_up_totals(by_user.deal_whole(partial_totals), "user_id", "genre")
        .join(by_user.deal_whole(profiles), "user_id", "left")
        .fillna(NO_GENRE_LABEL, dimensions)
        .groupBy("genre", *dimensions)
        .agg(
            F.sum("count_rating").alias("count_rating"),
            F.sum("rating_sum").alias("rating_sum"),
            F.count("user_id").alias("rater_count"),
        )
    )
    levels = {
        "both": dimensions,
        "gender": ["gender"],
        "occupation": ["occupation"],
        "total": [],
    }
    totals = group_totals.groupingSets(
        [["genre", *cols] for cols in levels.values()], "genre", *dimensions
    ).agg(
        F.lit(list(levels))[F.grouping_id()].alias("level"),
        *(
            F.sum(name).alias(name)
            for name in ("count_rating", "rating_sum", "rater_count")
        ),
    )
    return totals.fillna(ALL_LABEL, dimensions).select(
        "genre", "level", *dimensions, "count_rating", average_rating(), "rater_count"
    )


def genre_pair_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the movie count, rating count and average rating of each co-occurring genre pair.

    Movies are pre-aggregated by their full set of genres, so pairs are generated per genre
    combination rather than per movie.
    """
    totals = aggregate_ratings(ratings.filter(is_counted()), "item_id")
    sums = [F.sum(name).alias(name) for name in ("count_rating", "rating_sum")]
    combinations = (
        genre_lists(movies)
        .join(totals, "item_id", "left")
        .groupBy("genres")
        .agg(F.count("*").alias("movie_count"), *sums)
    )
    remaining_genres = F.slice("genres", F.col("index") + 2, F.size("genres"))
    return (
        combinations.select("*", F.posexplode("genres").alias("index", "genre_a"))
        .withColumn("genre_b", F.explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movie_count").alias("movie_count"), *sums)
        .fillna(0, "count_rating")
        .select("genre_a", "genre_b", "movie_count", "count_rating", average_rating())
    )


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each user's rating count, average and `share` of their valid ratings per genre.

    Genres are aggregated as columns, so a rating is shuffled once regardless of its genre count.
    """
    row_count = ratings.count()
    by_item = KeyPartitioner(ratings, "item_id", row_count)
    by_user = KeyPartitioner(ratings, "user_id", row_count)
    valid_ratings = ratings.filter(is_valid()).select("user_id", "item_id", "rating")
    counts = {f"{genre}_count": (F.sum, genre_bit(genre)) for genre in GENRES}
    sums = {
        f"{genre}_sum": (F.sum, genre_bit(genre) * F.col("rating")) for genre in GENRES
    }
    with_masks = by_item.join(valid_ratings, genre_masks(movies), "left")
    totals = by_user.aggregate(
        with_masks, user_total=(F.sum, F.lit(1)), **counts, **sums
    ).select(
        "user_id",
        "user_total",
        F.array(*counts).alias("counts"),
        F.array(*sums).alias("sums"),
    )
    index = F.col("index")
    count = F.col("count_rating")
    return (
        totals.select("*", F.posexplode("counts").alias("index", "count_rating"))
        .filter(count > 0)
        .select(
            "user_id",
            F.lit(list(GENRES))[index].alias("genre"),
            count,
            (F.col("sums")[index] / count).alias("avg_rating"),
            (count / F.col("user_total")).alias("share"),
        )
    )


def genre_flag_counts(movies: DataFrame) -> DataFrame:
    """Count the catalogue rows in which each genre's flag is set, unset, missing or invalid."""
    flag = F.col("flag")
    return (
        unpivot_genre_flags(movies, keep=[])
        .groupBy("genre")
        .agg(
            F.count_if(flag == 1).alias("set_count"),
            F.count_if(flag == 0).alias("unset_count"),
            F.count_if(flag.isNull()).alias("missing_count"),
            F.count_if(~flag.isin(0, 1)).alias("invalid_count"),
        )
    )


def run_genre_ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new ratings by day and by the genres each movie had when the rating arrived."""
    return genre_ratings_as_of(
        *read_tables(spark, data_dir, "rating_feed", "movies", "movie_updates")
    )


def run_genre_audience_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each genre's ratings by gender and occupation, with subtotals."""
    return genre_audience_totals(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def run_genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genres co-occur and the average rating of each pair."""
    return genre_pair_ratings(*read_tables(spark, data_dir, "ratings", "movies"))


def run_user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's genre preferences."""
    return user_genre_profile(*read_tables(spark, data_dir, "ratings", "movies"))


def run_genre_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each genre's set, unset, missing and invalid flags in the catalogue."""
    return genre_flag_counts(read_table(spark, data_dir, "movies"))
