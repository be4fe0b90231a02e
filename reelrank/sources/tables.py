"""Source Parquet tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank import schemas

_UPDATE_FIELDS = (
    StructType()
    .add("update_id", "long")
    .add("changed_at", "timestamp")
    .add("deleted", "boolean")
)

# Explicit schemas save every job from reading file footers for schema inference.
TABLE_SCHEMAS: dict[str, StructType | str] = {
    "ratings": schemas.RATINGS,
    "movies": schemas.movie_schema(),
    "users": schemas.USERS,
    "occupations": "occupation string",
    "rating_lines": "line_id bigint, delivery_id bigint, line string",
    "movie_lines": "line_id bigint, delivery_id bigint, line binary",
    "user_lines": "line_id bigint, delivery_id bigint, line string",
    "rating_feed": schemas.RATING_FEED,
    "movie_updates": StructType(_UPDATE_FIELDS.fields + schemas.movie_schema().fields),
    "store_objects": (
        "delivery_id bigint, file_name string, size_bytes bigint, modified_at timestamp"
    ),
    "work_files": "folder string, file_name string, content string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order of `names`."""
    return [read_table(spark, data_dir, name) for name in names]
