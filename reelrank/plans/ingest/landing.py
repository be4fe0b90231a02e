"""Incremental landing of delivered files in the input store, and auditing of the store.

File name comparisons are case- and whitespace-sensitive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import skew_join
from reelrank.plans.ingest.deliveries import (
    FILE_KEY,
    list_deliveries,
    read_delivered_lines,
    write_deliveries,
)
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sources.tables import read_table
from reelrank.storage import exists


def compute_source_file_sizes(lines: DataFrame) -> DataFrame:
    """Compute each delivered file's `source_bytes`, including one newline per line."""
    return lines.groupBy(FILE_KEY).agg(
        F.sum(F.octet_length("line") + 1).alias("source_bytes")
    )


def find_missing_inputs(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the delivered files missing from the store's inventory, which landing would copy."""
    return compute_source_file_sizes(lines).join(inventory, FILE_KEY, "left_anti")


def land_missing_inputs(
    lines: DataFrame, inventory: DataFrame, store_dir: str
) -> DataFrame:
    """Copy missing files to the store and report each delivered file as `copied` or `skipped`.

    A file is skipped if it is in the inventory or exists in `store_dir`, since the inventory lags
    behind the last run. An interrupted copy never gets its final name, so a rerun retries it.
    """
    spark = lines.sparkSession
    existing_files = inventory.select(FILE_KEY)
    if exists(spark, store_dir):
        # Materialize the listing so that a retried task does not see this run's files as existing.
        listing = materialize(list_deliveries(spark, store_dir), "store-listing")
        existing_files = existing_files.union(listing.select(FILE_KEY))
    written_files = write_deliveries(
        skew_join(lines, existing_files, FILE_KEY, "left_anti"), store_dir
    )
    outcome = F.when(F.col("line_count").isNull(), "skipped").otherwise("copied")
    return (
        compute_source_file_sizes(lines)
        .join(written_files, FILE_KEY, "left")
        .select(*FILE_KEY, outcome.alias("outcome"), "line_count", "size_bytes")
    )


def audit_landed_inputs(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reconcile files by name and size, which detects truncated files that landing would skip."""
    stored = inventory.select(*FILE_KEY, F.col("size_bytes").alias("stored_bytes"))
    status = (
        F.when(F.col("stored_bytes").isNull(), "missing")
        .when(F.col("source_bytes").isNull(), "unexpected")
        .when(F.col("source_bytes") != F.col("stored_bytes"), "size_differs")
        .otherwise("ok")
    )
    return (
        compute_source_file_sizes(lines)
        .join(stored, FILE_KEY, "full")
        .withColumn("status", status)
    )


def _read_lines_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_delivered_lines(spark, data_dir), read_table(
        spark, data_dir, "store_objects"
    )


def run_missing_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files missing from the store, with the bytes that landing would copy."""
    return find_missing_inputs(*_read_lines_and_inventory(spark, data_dir))


def run_land_missing_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the delivered files that are not yet in the store."""
    store_dir = output_dir or new_scratch_path(spark, "store")
    return land_missing_inputs(*_read_lines_and_inventory(spark, data_dir), store_dir)


def run_audit_landed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, truncated and unexpected files in the input store."""
    return audit_landed_inputs(*_read_lines_and_inventory(spark, data_dir))
