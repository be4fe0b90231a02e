"""Per-movie reports: rating distributions, trends over time and duplicate titles.

The time series use one row per movie and day, so the size of a movie's window partition is
bounded by the number of days rather than the number of ratings.
"""

from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import is_valid_timestamp, utc_date
from reelrank.functions.ratings import average_rating, is_counted, is_valid_rating
from reelrank.functions.text import title_key
from reelrank.operators.joins import skew_join
from reelrank.operators.totals import aggregate_ratings
from reelrank.schemas import MAX_RATING, MIN_RATING
from reelrank.sources.tables import read_table, read_tables

ROLLING_DAYS = 30
BURST_MIN_RATINGS = 15
BURST_LOOKBACK_DAYS = 28


def movie_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating histogram, exact median and standard deviation.

    Both statistics are derived from the five star counts, so ratings are never collected or sorted.
    """
    scale = range(MIN_RATING, MAX_RATING + 1)
    histogram = (
        ratings.filter(F.col("item_id").isNotNull() & is_valid_rating())
        .groupBy("item_id")
        .agg(
            *(
                F.count_if(F.col("rating") == star).alias(f"stars_{star}")
                for star in scale
            )
        )
    )
    star_counts = {star: F.col(f"stars_{star}") for star in scale}
    *cumulative_counts, total = accumulate(star_counts.values())

    def get_rating_at(rank: Column) -> Column:
        return MIN_RATING + reduce(
            add, ((cum_count < rank).cast("int") for cum_count in cumulative_counts)
        )

    median_rank = (total + 1) / 2
    mean = reduce(add, (count * star for star, count in star_counts.items())) / total
    sum_of_squares = reduce(
        add,
        (count * (star - F.col("mean")) ** 2 for star, count in star_counts.items()),
    )
    return histogram.withColumn("mean", mean).select(
        *histogram.columns,
        (
            (get_rating_at(F.floor(median_rank)) + get_rating_at(F.ceil(median_rank)))
            / 2
        ).alias("median_rating"),
        F.sqrt(sum_of_squares / total).alias("stddev_rating"),
    )


def daily_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by `item_id` and UTC `rating_day`, dropping those with invalid timestamps."""
    valid_ratings = ratings.filter(
        is_counted() & is_valid_timestamp(F.col("timestamp"))
    )
    return aggregate_ratings(
        valid_ratings, "item_id", utc_date(F.col("timestamp")).alias("rating_day")
    )


def _rolling_totals(start_offset: int, end_offset: int) -> tuple[Column, Column]:
    """Return a movie's rating count and sum over a range of days relative to the current row."""
    movie_window = Window.partitionBy("item_id").orderBy(F.unix_date("rating_day"))
    range_window = movie_window.rangeBetween(start_offset, end_offset)
    return F.sum("count_rating").over(range_window), F.sum("rating_sum").over(
        range_window
    )


def rolling_movie_average(ratings: DataFrame) -> DataFrame:
    """Compute each movie's 30-day rolling and cumulative averages for each day it was rated."""
    rolling_count, rolling_sum = _rolling_totals(1 - ROLLING_DAYS, 0)
    count_to_date, sum_to_date = _rolling_totals(Window.unboundedPreceding, 0)
    return daily_totals(ratings).select(
        "item_id",
        "rating_day",
        F.col("count_rating").alias("day_count"),
        rolling_count.alias("count_30d"),
        (rolling_sum / rolling_count).alias("avg_30d"),
        (sum_to_date / count_to_date).alias("avg_to_date"),
    )


def rating_bursts(
    ratings: DataFrame,
    min_ratings: int = BURST_MIN_RATINGS,
    lookback_days: int = BURST_LOOKBACK_DAYS,
) -> DataFrame:
    """Find days on which a movie's rating count spiked.

    A burst day has at least `min_ratings` ratings and more than the previous `lookback_days`
    combined. `other_avg`, the mean over all other days, shows which way the burst moved the average.
    """
    prior_count, _ = _rolling_totals(-lookback_days, -1)
    total_count, total_sum = _rolling_totals(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    other_avg = F.try_divide(
        total_sum - F.col("rating_sum"), total_count - F.col("count_rating")
    )
    daily_stats = daily_totals(ratings).select(
        "item_id",
        "rating_day",
        F.col("count_rating").alias("day_count"),
        F.coalesce(prior_count, F.lit(0)).alias("prior_count"),
        average_rating().alias("day_avg"),
        other_avg.alias("other_avg"),
    )
    day_count = F.col("day_count")
    return daily_stats.filter(
        (day_count >= min_ratings) & (day_count > F.col("prior_count"))
    )


def find_duplicate_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find titles with multiple ids and combine their ratings, which the ranking splits by id."""
    title_keys = (
        movies.filter(F.col("id").isNotNull() & (F.trim("title") != ""))
        .select(
            F.col("id").alias("item_id"), title_key(F.col("title")).alias("title_key")
        )
        .distinct()
    )
    totals = aggregate_ratings(ratings.filter(is_counted()), "item_id")
    return (
        skew_join(title_keys, totals, "item_id", "left")
        .groupBy("title_key")
        .agg(
            F.count("*").alias("id_count"),
            F.min("item_id").alias("first_id"),
            F.zeroifnull(F.sum("count_rating")).alias("count_rating"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .filter(F.col("id_count") >= 2)
        .select("title_key", "id_count", "first_id", "count_rating", average_rating())
    )


def run_movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's star counts, median and standard deviation."""
    return movie_rating_distribution(read_table(spark, data_dir, "ratings"))


def run_rolling_movie_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each movie's 30-day rolling average and cumulative average."""
    return rolling_movie_average(read_table(spark, data_dir, "ratings"))


def run_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a movie's rating count spiked."""
    return rating_bursts(read_table(spark, data_dir, "ratings"))


def run_same_title_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies listed under multiple ids and combine their ratings."""
    return find_duplicate_titles(*read_tables(spark, data_dir, "ratings", "movies"))
