"""End-to-end pipeline: land missing inputs, rank by genre and publish the top movies as one file.

Stages run sequentially and the run fails on the first error. Each stage is idempotent, so an
interrupted or failed run can safely be retried.
"""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import OutputNotReadyError
from reelrank.plans.ingest.deliveries import LINE_TABLE_BY_FILE
from reelrank.plans.publishing.export import read_exported_lines
from reelrank.plans.publishing.folders import MERGE_ORDER, merged_parts
from reelrank.plans.publishing.job import top_movies_job
from reelrank.schemas import MIN_REVIEWS, PRECISION
from reelrank.scratch import new_scratch_path
from reelrank.session import get_session
from reelrank.sinks.delimited import write_lines
from reelrank.sinks.landing import write_if_absent
from reelrank.sinks.named_files import write_named_files
from reelrank.sources.folders import read_data_files
from reelrank.sources.tables import read_table

log = logging.getLogger(__name__)

# Paths of the input store, working directory and published output, relative to `home_dir`.
STORE_FOLDER = "store"
WORKING_FOLDER = "working"
PUBLISHED_FILE = "published/top_movies.csv"

SourceReader = Callable[[str], DataFrame]


def land_inputs(spark: SparkSession, read_source: SourceReader, store_dir: str) -> None:
    """Copy each missing input to `store_dir/<name>` as part files written in parallel.

    `read_source` returns the `line` rows of a named input and is only called for missing inputs.
    """
    for name in LINE_TABLE_BY_FILE:
        write_if_absent(
            spark,
            f"{store_dir}/{name}",
            lambda path: write_lines(read_source(name), path),
        )


def publish(spark: SparkSession, working_dir: str, published_file: str) -> None:
    """Merge the part files in `working_dir` under one header and atomically replace `published_file`."""
    files = read_data_files(spark, working_dir).filter(F.col("folder") == "")
    if not files.inputFiles():
        raise OutputNotReadyError(f"{working_dir} holds no .csv file")
    folder, name = posixpath.split(published_file)
    parts = merged_parts(files).withColumn("path", F.lit(name))
    write_named_files(parts, folder or ".", MERGE_ORDER)
    log.info("published %s", published_file)


def execute_top_movies_flow(
    spark: SparkSession,
    read_source: SourceReader,
    home_dir: str,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
    require_rows: bool = False,
) -> str:
    """Run all three stages under `home_dir` and return the path of the published file.

    With `require_rows`, an empty ranking fails the run instead of overwriting the published file
    with a header-only file.
    """
    store_dir = f"{home_dir}/{STORE_FOLDER}"
    working_dir = f"{home_dir}/{WORKING_FOLDER}"
    land_inputs(spark, read_source, store_dir)
    top_movies = top_movies_job(spark, store_dir, working_dir, min_reviews, precision)
    if require_rows and top_movies.isEmpty():
        raise OutputNotReadyError(f"no movie with a genre has {min_reviews} ratings")
    published_file = f"{home_dir}/{PUBLISHED_FILE}"
    publish(spark, working_dir, published_file)
    return published_file


def main(argv: Sequence[str], spark: SparkSession | None = None) -> str:
    """Run the `flow` CLI command."""
    parser = argparse.ArgumentParser(prog="reelrank flow", description=__doc__)
    parser.add_argument(
        "--source-dir", required=True, help=f"holds {', '.join(LINE_TABLE_BY_FILE)}"
    )
    parser.add_argument(
        "--home-dir", required=True, help=f"gets the store and {PUBLISHED_FILE}"
    )
    parser.add_argument("--min-reviews", type=int, default=MIN_REVIEWS)
    parser.add_argument("--precision", type=int, default=PRECISION)
    parser.add_argument(
        "--require-rows", action="store_true", help="fail on an empty ranking"
    )
    args = parser.parse_args(argv)
    spark = spark or get_session("reelrank-flow")

    def read_source(name: str) -> DataFrame:
        return spark.read.text(f"{args.source_dir}/{name}", lineSep="\n").toDF("line")

    return execute_top_movies_flow(
        spark,
        read_source,
        args.home_dir,
        args.min_reviews,
        args.precision,
        args.require_rows,
    )


def run_top_movies_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all input files, rank by genre and publish the top movies as one file."""
    published_file = execute_top_movies_flow(
        spark,
        lambda name: read_table(spark, data_dir, LINE_TABLE_BY_FILE[name]),
        output_dir or new_scratch_path(spark, "flow"),
    )
    return read_exported_lines(spark, published_file)
