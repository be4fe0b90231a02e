"""Incremental processing of the files added to a table since a job last ran."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.batches import split_by_time
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.folders import list_data_files
from reelrank.sources.tables import TABLE_SCHEMAS, table_path
from reelrank.storage import escape_glob


def process_new_files(
    spark: SparkSession,
    data_dir: str,
    table: str,
    time_col: str,
    manifest_path: str,
    process_batch: Callable[[str, DataFrame], None],
) -> None:
    """Pass rows from the table's new files to `process_batch` in named batches, by `time_col`.

    Batches are passed in time order. The manifest tracks files by path, size and modification
    time, never by event time, so late rows are included and rewritten files are reprocessed.
    Files are recorded only after their last batch, so delivery is at-least-once and
    `process_batch` must not double-count rows replayed after a restart.
    """
    files = list_data_files(spark, table_path(data_dir, table))
    manifest = BatchTable(spark, manifest_path, files.schema)
    new_files = files.join(manifest.read(), files.columns, "left_anti")
    listing = sorted(new_files.collect())
    if not listing:
        return
    load_id = hashlib.sha256(repr(listing).encode()).hexdigest()[:16]
    paths = (escape_glob(file.path) for file in listing)
    new_rows = spark.read.schema(TABLE_SCHEMAS[table]).parquet(*paths)
    for name, batch in split_by_time(new_rows, time_col).items():
        process_batch(f"{load_id}_{name}", batch)
    manifest.add(load_id, new_files)
