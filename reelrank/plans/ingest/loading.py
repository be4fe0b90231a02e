"""Loading of the delivered rating, movie and user files with their declared schemas.

See `reelrank.sources.delimited` for the parsing rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.ingest.deliveries import LINE_TABLE_BY_FILE
from reelrank.schemas import GENRES, MOVIES_FILE, RATINGS_FILE, USERS_FILE
from reelrank.scratch import new_scratch_path
from reelrank.sinks.delimited import write_lines
from reelrank.sinks.landing import write_if_absent
from reelrank.sources.delimited import read_movies, read_ratings, read_users
from reelrank.sources.tables import read_table


def stage_inputs(spark: SparkSession, data_dir: str, *file_names: str) -> str:
    """Stage the lines of all deliveries as `file_names` in a new directory and return its path."""
    input_dir = new_scratch_path(spark, "inputs")
    for name in file_names:
        write_lines(
            read_table(spark, data_dir, LINE_TABLE_BY_FILE[name]), f"{input_dir}/{name}"
        )
    return input_dir


def _stage_input(spark: SparkSession, data_dir: str, file_name: str) -> str:
    return f"{stage_inputs(spark, data_dir, file_name)}/{file_name}"


def run_load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered rating files and convert their Unix seconds to timestamps."""
    return read_ratings(spark, _stage_input(spark, data_dir, RATINGS_FILE))


def run_load_movies(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] = GENRES,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load the delivered movie files with one flag column per genre."""
    return read_movies(
        spark, _stage_input(spark, data_dir, MOVIES_FILE), genres, encoding
    )


def run_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered user files."""
    return read_users(spark, _stage_input(spark, data_dir, USERS_FILE))


def run_land_typed_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered ratings into Parquet once; later runs reuse the existing output."""
    path = output_dir or new_scratch_path(spark, "typed-ratings")
    write_if_absent(
        spark,
        path,
        lambda dest: run_load_ratings(spark, data_dir).write.parquet(dest, "overwrite"),
    )
    return spark.read.parquet(path)
