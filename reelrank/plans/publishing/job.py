"""Batch job that reads delimited ratings and movies and writes the top-rated movies per genre."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.ingest.loading import stage_inputs
from reelrank.plans.ranking.top_movies import top_rated_by_genre
from reelrank.schemas import (
    MIN_REVIEWS,
    MOVIES_FILE,
    PRECISION,
    RATINGS_FILE,
    SCORED_MOVIES,
)
from reelrank.scratch import new_scratch_path
from reelrank.session import get_session
from reelrank.sinks.delimited import write_scored_movies
from reelrank.sources.delimited import ENCODINGS, PIPE, read_movies, read_ratings

PREVIEW_ROWS = 20


def top_movies_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_reviews: int = MIN_REVIEWS,
    precision: int = PRECISION,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Rank the movies in `input_dir` and overwrite `output_dir` with the top movies per genre.

    The result is read back from the output files, so actions on it do not recompute the ranking.
    """
    ratings = read_ratings(spark, f"{input_dir}/{RATINGS_FILE}")
    movies = read_movies(spark, f"{input_dir}/{MOVIES_FILE}", encoding=encoding)
    top_movies = top_rated_by_genre(ratings, movies, min_reviews, precision)
    write_scored_movies(top_movies, output_dir, precision)
    return spark.read.csv(output_dir, SCORED_MOVIES, header=True, sep=PIPE)


def main(argv: Sequence[str], spark: SparkSession | None = None) -> DataFrame:
    """Run the `top-movies` command. Invalid arguments print usage and exit before Spark starts."""
    parser = argparse.ArgumentParser(prog="reelrank top-movies", description=__doc__)
    parser.add_argument(
        "min_reviews", type=int, help="ratings a movie needs to be ranked"
    )
    parser.add_argument("precision", type=int, help="decimals of the written average")
    parser.add_argument(
        "--input-dir",
        required=True,
        help=f"folder with {RATINGS_FILE} and {MOVIES_FILE}",
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder to replace by the result"
    )
    parser.add_argument(
        "--encoding", choices=ENCODINGS, default="UTF-8", help="of the movie file"
    )
    parser.add_argument(
        "--preview", action="store_true", help=f"print {PREVIEW_ROWS} result rows"
    )
    args = parser.parse_args(argv)

    top_movies = top_movies_job(
        spark or get_session("reelrank-top-movies"),
        args.input_dir,
        args.output_dir,
        args.min_reviews,
        args.precision,
        args.encoding,
    )
    if args.preview:
        top_movies.show(PREVIEW_ROWS, truncate=80)
    return top_movies


def run_top_movies_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw input files and run the ranking job through its CLI entry point."""
    input_dir = stage_inputs(spark, data_dir, RATINGS_FILE, MOVIES_FILE)
    output_dir = output_dir or new_scratch_path(spark, "top-movies")
    dir_args = [f"--input-dir={input_dir}", f"--output-dir={output_dir}"]
    return main([str(MIN_REVIEWS), str(PRECISION), *dir_args], spark)
