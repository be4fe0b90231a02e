"""Estimates from fixed-size sketches, where an exact answer would shuffle every distinct key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import is_valid_timestamp, month_label, utc_month
from reelrank.functions.ratings import is_valid
from reelrank.operators.genres import genre_bit, genre_masks, item_genres
from reelrank.operators.joins import skew_join
from reelrank.operators.totals import item_averages, unpivot_rating_ids
from reelrank.schemas import GENRES
from reelrank.sources.tables import read_table, read_tables

PERCENTILES = (25, 50, 75, 90, 99)

# Every task produces a partial sketch, far too many for one task to merge. They are first merged
# in this many intermediate groups.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def approx_raters_by_genre(
    ratings: DataFrame, movies: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Count ratings and estimate distinct raters per genre, by UTC month and overall (`all`).

    Raters are counted with HyperLogLog sketches, with a standard error of 0.8% at the default
    size. The overall estimate merges the monthly sketches, so each rating is read only once.
    """
    valid_ratings = ratings.filter(
        is_valid() & is_valid_timestamp(F.col("timestamp"))
    ).select(
        "item_id",
        utc_month(F.col("timestamp")).alias("month"),
        # Hash the id because the sketch would ignore an empty string, which is a valid id.
        F.xxhash64("user_id").alias("rater"),
    )
    rater = F.col("rater")
    # With genres as columns, a task has one group per month. Genres as rows would create so many
    # groups that Spark falls back to sort-based aggregation instead of updating sketches in place.
    genre_aggs = (
        F.struct(
            F.lit(genre).alias("genre"),
            F.sum(genre_bit(genre)).alias("ratings"),
            F.hll_sketch_agg(F.when(genre_bit(genre) == 1, rater), lg_config_k).alias(
                "raters"
            ),
        )
        for genre in GENRES
    )
    monthly = (
        skew_join(valid_ratings, genre_masks(movies), "item_id")
        .groupBy("month", _merge_group())
        .agg(F.array(*genre_aggs).alias("genres"))
        .select("month", F.inline("genres"))
        .filter(F.col("ratings") > 0)
    )
    return (
        monthly.withColumn(
            "period", F.explode(F.array(month_label(F.col("month")), F.lit("all")))
        )
        .groupBy("genre", "period")
        .agg(
            F.sum("ratings").alias("count_rating"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("approx_raters"),
        )
    )


def approx_review_count_percentiles(
    ratings: DataFrame,
    movies: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of rating counts per rated movie by genre, to help choose a threshold.

    For a genre with n movies, the rank error is at most n / `accuracy`.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        item_averages(ratings, 1)
        .join(item_genres(movies), "item_id")
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            F.percentile_approx("count_rating", quantiles, accuracy).alias("counts"),
        )
        .select("*", F.posexplode("counts").alias("index", "approx_count"))
        .select(
            "genre",
            F.lit(list(percentiles))[F.col("index")].alias("percent"),
            "movie_count",
            "approx_count",
        )
    )


def approx_heavy_hitters(
    ratings: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the movies and users that account for at least `min_share` of the rows, in one pass.

    There are no false negatives, and no key below `min_share - tolerance` is reported: a
    frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, and m is
    chosen to keep this within half the tolerance.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    max_heavy_hitters = math.ceil(1 / (min_share - tolerance))
    sketch = F.expr(f"approx_top_k_accumulate(id, {num_counters})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_heavy_hitters})"
    )
    return (
        unpivot_rating_ids(ratings)
        .groupBy("kind", _merge_group())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("rows").alias("total_rows"), top_k.alias("busiest"))
        .select("kind", "total_rows", F.inline("busiest").alias("id", "approx_count"))
        .filter(
            F.col("approx_count") >= (min_share - tolerance / 2) * F.col("total_rows")
        )
        .select("kind", "id", "total_rows", "approx_count")
    )


def run_approx_raters_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users rate each genre, per month and overall."""
    return approx_raters_by_genre(*read_tables(spark, data_dir, "ratings", "movies"))


def run_approx_review_count_percentiles(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate percentiles of the number of ratings per movie in each genre."""
    return approx_review_count_percentiles(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def run_approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies and users that account for at least 0.5% of all ratings."""
    return approx_heavy_hitters(read_table(spark, data_dir, "ratings"))
