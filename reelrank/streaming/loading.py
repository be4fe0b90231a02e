"""Streaming ingestion of delivered rating files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.joins import skew_join
from reelrank.plans.ingest.deliveries import parse_delivery_id
from reelrank.schemas import RATINGS, RATINGS_FILE
from reelrank.scratch import new_scratch_path
from reelrank.session import limit_listing_parallelism
from reelrank.sources.delimited import TAB, parse_records, with_rating_time
from reelrank.sources.folders import list_data_files
from reelrank.sources.tables import read_table
from reelrank.storage import list_complete_subfolders
from reelrank.streaming.feed import BYTES_PER_BATCH, with_trigger

LOADED_RATINGS_SCHEMA = "delivery_id bigint, user_id string, item_id string, rating int, timestamp timestamp"


def start_rating_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    interval: str | None = None,
    max_bytes_per_batch: int = BYTES_PER_BATCH,
    file_pattern: str = RATINGS_FILE,
) -> StreamingQuery:
    """Append records from new rating files in the delivery folders of `source_dir` to a table.

    The checkpoint tracks the files read and the sink's metadata log tracks the files written,
    which together guarantee exactly-once loading. Backlogs are processed in size-limited batches.
    """
    raw_stream = spark.readStream.option(
        "maxBytesPerTrigger", max_bytes_per_batch
    ).text(source_dir, recursiveFileLookup=True, pathGlobFilter=file_pattern)
    lines = raw_stream.select(_delivery_id_from_path("_metadata.file_path"), "value")
    parsed = with_rating_time(parse_records(lines, RATINGS, TAB))
    writer = parsed.writeStream.format("parquet").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return with_trigger(writer, interval).start(f"{output_dir}/ratings")


def stage_deliveries(lines: DataFrame, inbox_dir: str) -> None:
    """Write unstaged deliveries to a new subfolder of `inbox_dir`, partitioned by `delivery_id`."""
    spark = lines.sparkSession
    complete_dirs = list_complete_subfolders(spark, inbox_dir)
    if complete_dirs:
        is_complete = F.split_part("path", F.lit("/"), F.lit(-3)).isin(complete_dirs)
        staged = (
            list_data_files(spark, inbox_dir)
            .filter(is_complete)
            .select(_delivery_id_from_path("path"))
        )
        lines = skew_join(lines, staged, "delivery_id", "left_anti")
    rebalanced = lines.select("delivery_id", "line").hint("rebalance", "delivery_id")
    rebalanced.write.partitionBy("delivery_id").mode("overwrite").text(
        f"{inbox_dir}/{len(complete_dirs)}"
    )


def _delivery_id_from_path(path_col: str) -> Column:
    return parse_delivery_id(F.split_part(path_col, F.lit("/"), F.lit(-2))).alias(
        "delivery_id"
    )


def read_loaded_ratings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the table written by `start_rating_load`."""
    return spark.read.schema(LOADED_RATINGS_SCHEMA).parquet(f"{output_dir}/ratings")


def summarise_by_delivery(ratings: DataFrame) -> DataFrame:
    """Compute control totals per delivery for load reconciliation."""
    return ratings.groupBy("delivery_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.count("rating").alias("count_rating"),
        F.zeroifnull(F.sum("rating")).alias("rating_sum"),
    )


def run_stream_load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the delivered rating files into a table exactly once and return totals per delivery."""
    path = output_dir or new_scratch_path(spark, "rating-load")
    stage_deliveries(read_table(spark, data_dir, "rating_lines"), f"{path}/inbox")
    with limit_listing_parallelism(spark):
        start_rating_load(
            spark, f"{path}/inbox", path, file_pattern="part-*"
        ).awaitTermination()
    return summarise_by_delivery(read_loaded_ratings(spark, path))
