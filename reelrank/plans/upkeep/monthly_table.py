"""Store all ratings, unmodified, in a table partitioned by UTC month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import in_month, is_valid_timestamp, month_label, utc_date
from reelrank.operators.totals import count_by
from reelrank.schemas import RATINGS
from reelrank.scratch import new_scratch_path
from reelrank.sinks.partitioned import replace_partition, write_partitioned
from reelrank.sources.tables import read_table

# Partition for ratings whose timestamp is null or outside the years 1970 to 9999.
UNDATED = "undated"


def _rating_month() -> Column:
    seconds = F.col("timestamp")
    return F.when(
        is_valid_timestamp(seconds), month_label(utc_date(seconds))
    ).otherwise(UNDATED)


def write_ratings_by_month(ratings: DataFrame, path: str) -> None:
    """Write the full table, partitioned by `rating_month`, such as 2024-03."""
    write_partitioned(
        ratings.withColumn("rating_month", _rating_month()), path, "rating_month"
    )


def reload_month(ratings: DataFrame, path: str, month: str) -> None:
    """Overwrite only the partition for `month` with the matching rows from `ratings`."""
    is_undated = _rating_month() == UNDATED
    in_partition = (
        is_undated if month == UNDATED else in_month(F.col("timestamp"), month)
    )
    replace_partition(ratings.filter(in_partition), path, "rating_month", month)


def read_ratings_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned table. Filters on `rating_month` use partition pruning."""
    return spark.read.schema(f"{RATINGS.toDDL()}, rating_month string").parquet(path)


def summarise_by_month(ratings: DataFrame) -> DataFrame:
    """Return each month's row count, distinct item count and rating sum for load reconciliation."""
    return ratings.groupBy("rating_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.zeroifnull(F.sum("rating")).alias("rating_sum"),
    )


def run_ratings_by_month_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the ratings partitioned by month, reload the largest partition and summarise the table.

    If `month` is given, such as 2024-03, only that partition is loaded into the existing table.
    """
    path = output_dir or new_scratch_path(spark, "ratings-by-month")
    ratings = read_table(spark, data_dir, "ratings")
    if not month:
        write_ratings_by_month(ratings, path)
        row_counts = count_by(
            read_ratings_by_month(spark, path), "rating_month", "row_count"
        )
        month = row_counts.agg(F.max_by("rating_month", "row_count")).first()[0]
    if month:
        reload_month(ratings, path, month)
    return summarise_by_month(read_ratings_by_month(spark, path))
