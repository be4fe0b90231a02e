"""Deliveries of up to three raw files each, stored as line tables or as directories in a store.

In a store, a delivery's directory is named `delivery_id=<id>`, so Spark's partition discovery
exposes the id as a column.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.schemas import MOVIES_FILE, RATINGS_FILE, USERS_FILE
from reelrank.sinks.named_files import write_named_files
from reelrank.sources.folders import list_files
from reelrank.sources.tables import read_table

LINE_TABLE_BY_FILE = {
    RATINGS_FILE: "rating_lines",
    MOVIES_FILE: "movie_lines",
    USERS_FILE: "user_lines",
}
FILE_KEY = ["delivery_id", "file_name"]

_FOLDER_PREFIX = "delivery_id="


def union_line_tables(lines_by_file: Mapping[str, DataFrame]) -> DataFrame:
    """Union line tables, keyed by file name, into one with `file_name` and a binary `line`."""
    tagged = (
        lines.select(
            "delivery_id",
            F.lit(name).alias("file_name"),
            "line_id",
            F.col("line").cast("binary"),
        )
        for name, lines in lines_by_file.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all delivered rating, movie and user files."""
    return union_line_tables(
        {
            name: read_table(spark, data_dir, table)
            for name, table in LINE_TABLE_BY_FILE.items()
        }
    )


def write_deliveries(lines: DataFrame, store_dir: str) -> DataFrame:
    """Write each file to its delivery's directory as ordered, newline-terminated lines.

    Returns the `delivery_id`, `file_name`, `line_count` and `size_bytes` of each written file.
    """
    rows = lines.select(
        F.concat(F.lit(_FOLDER_PREFIX), "delivery_id", F.lit("/"), "file_name").alias(
            "path"
        ),
        "line_id",
        F.concat("line", F.lit(b"\n")).alias("data"),
    )
    written_files = write_named_files(rows, store_dir, ["line_id"]).select(
        F.substring_index("path", "/", 1).alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("row_count").alias("line_count"),
        "size_bytes",
    )
    return _with_delivery_id(written_files)


def list_deliveries(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the `delivery_id`, `file_name` and `size_bytes` of each delivered file in a store."""
    return _with_delivery_id(list_files(spark, store_dir))


def parse_delivery_id(folder: Column) -> Column:
    """Extract the delivery id from a directory name, or return null if the name does not match."""
    return F.regexp_extract(folder, rf"^{_FOLDER_PREFIX}(-?[0-9]+)$", 1).try_cast(
        "long"
    )


def _with_delivery_id(files: DataFrame) -> DataFrame:
    return (
        files.select(parse_delivery_id(F.col("folder")).alias("delivery_id"), "*")
        .filter(F.col("delivery_id").isNotNull())
        .drop("folder")
    )
