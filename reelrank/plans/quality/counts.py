"""Exact profiling counts and referential integrity checks for the dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.totals import count_by, unpivot_rating_ids
from reelrank.schemas import RATINGS
from reelrank.sources.tables import read_table, read_tables


def dataset_counts(ratings: DataFrame) -> DataFrame:
    """Count rows, ratings, users, items, user-item pairs and exact duplicates.

    Returns one row that also holds the time range. A single scan is aggregated in stages (rows,
    distinct rows, pairs), which avoids expanding the input for four separate distinct counts.
    """
    pairs = (
        count_by(ratings, RATINGS.names, "copies")
        .groupBy("user_id", "item_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.when(F.col("rating").isNotNull(), F.col("copies"))).alias(
                "ratings"
            ),
            F.sum(F.col("copies") - 1).alias("surplus"),
            F.min("timestamp").alias("first_second"),
            F.max("timestamp").alias("last_second"),
        )
    )
    has_both_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return pairs.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("ratings")).alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.count_if(has_both_ids).alias("pair_count"),
        F.zeroifnull(F.sum("surplus")).alias("copy_count"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    )


def find_unmatched_ids(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return ids found only in the ratings or only in a dimension table, with their row counts.

    A single aggregation over the tagged ids covers all four comparisons without a join.
    """
    dimension_ids = movies.select(F.lit("movie").alias("kind"), "id").union(
        users.select(F.lit("user").alias("kind"), "id")
    )
    id_counts = (
        unpivot_rating_ids(ratings)
        .withColumn("is_rated", F.lit(True))
        .unionByName(dimension_ids.dropna().withColumn("is_rated", F.lit(False)))
        .groupBy("kind", "id")
        .agg(
            F.count("*").alias("row_count"), F.count_if("is_rated").alias("rated_count")
        )
    )
    is_orphan = F.col("rated_count") == F.col("row_count")
    is_unused = F.col("rated_count") == 0
    kind = (
        F.when(is_orphan, F.concat(F.lit("unknown_"), "kind"))
        .when(F.col("kind") == "movie", "unrated_movie")
        .otherwise("inactive_user")
    )
    return id_counts.filter(is_orphan | is_unused).select(
        kind.alias("kind"), "id", "row_count"
    )


def run_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dataset's user, item, rating and duplicate counts and its time range."""
    return dataset_counts(read_table(spark, data_dir, "ratings"))


def run_unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings of unknown movies or users, and movies or users without ratings."""
    return find_unmatched_ids(
        *read_tables(spark, data_dir, "ratings", "movies", "users")
    )
