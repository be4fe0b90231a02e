"""Aggregations over the ratings table.

Jobs start with one of these, so partial aggregation reduces even a movie with a third of all
ratings to one row per task before any shuffle or join. User-movie pairs rarely repeat, so they are
repartitioned first and then aggregated in tasks of bounded size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import average_rating, is_valid
from reelrank.operators.spread import PARTITION_COLUMN, KeyPartitioner
from reelrank.schemas import LIKE_THRESHOLD


def aggregate_ratings(ratings: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the count (`count_rating`) and sum (`rating_sum`) of non-null ratings per key."""
    return ratings.groupBy(*keys).agg(
        F.count("rating").alias("count_rating"), F.sum("rating").alias("rating_sum")
    )


def roll_up_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up rating totals to the coarser grain given by `keys`."""
    return totals.groupBy(*keys).agg(
        F.sum("count_rating").alias("count_rating"),
        F.sum("rating_sum").alias("rating_sum"),
    )


def filter_by_min_reviews(totals: DataFrame, min_reviews: int) -> DataFrame:
    """Keep totals with at least `min_reviews` ratings and add the unrounded `avg_rating`."""
    return totals.filter(F.col("count_rating") >= min_reviews).select(
        "*", average_rating()
    )


def item_averages(ratings: DataFrame, min_reviews: int = 0) -> DataFrame:
    """Return totals and the unrounded average for each item with at least `min_reviews` ratings."""
    ratings_with_id = ratings.filter(F.col("item_id").isNotNull())
    return filter_by_min_reviews(
        aggregate_ratings(ratings_with_id, "item_id"), min_reviews
    )


def aggregate_by_user_item(
    ratings: DataFrame, *aggregates: Column, in_parts: bool = False
) -> DataFrame:
    """Group valid ratings into one row per user and movie, computing any `aggregates`.

    Each user's rows are contiguous unless the user is a hot key and was salted. With `in_parts`,
    the sort is skipped and any salt column (`PARTITION_COLUMN`) is kept, so a downstream step can
    reuse the partitioning and avoid a shuffle.
    """
    partitioner = KeyPartitioner(ratings, "user_id")
    partitioned = partitioner.deal(ratings.filter(is_valid()), "item_id")
    keys = [*partitioner.keys, "item_id"]
    pairs = (
        partitioned.groupBy(keys).agg(*aggregates)
        if aggregates
        else partitioned.select(keys).distinct()
    )
    return (
        pairs
        if in_parts
        else pairs.drop(PARTITION_COLUMN).sortWithinPartitions("user_id")
    )


def user_item_pairs(ratings: DataFrame, in_parts: bool = False) -> DataFrame:
    """Return the mean, maximum and latest timestamp of the valid ratings per user and movie."""
    return aggregate_by_user_item(
        ratings,
        F.avg("rating").alias("mean_rating"),
        F.max("rating").alias("best_rating"),
        F.max("timestamp").alias("timestamp"),
        in_parts=in_parts,
    )


def rated_links(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with a valid rating."""
    return aggregate_by_user_item(ratings)


def liked_links(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with a valid rating of at least `LIKE_THRESHOLD`."""
    return rated_links(ratings.filter(F.col("rating") >= LIKE_THRESHOLD))


def unpivot_rating_ids(ratings: DataFrame) -> DataFrame:
    """Unpivot each rating's non-null ids into rows of `kind` (`movie` or `user`) and `id`."""
    ids = ratings.select(
        F.col("item_id").alias("movie"), F.col("user_id").alias("user")
    )
    return ids.unpivot([], None, "kind", "id").filter(F.col("id").isNotNull())


def count_by(df: DataFrame, keys: str | list[str], output_col: str) -> DataFrame:
    """Return the row count per key as `output_col`."""
    return df.groupBy(keys).agg(F.count("*").alias(output_col))
