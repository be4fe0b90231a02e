"""Full export of all rated movies, regardless of rank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.totals import item_averages
from reelrank.plans.ranking.top_movies import join_catalogue
from reelrank.schemas import PRECISION, SCORED_MOVIES
from reelrank.scratch import new_scratch_path
from reelrank.sinks.delimited import write_scored_movies
from reelrank.sources.tables import read_tables

HEADER = "|".join(SCORED_MOVIES.names)


def export_scored_movies(
    ratings: DataFrame, movies: DataFrame, output_dir: str, precision: int = PRECISION
) -> None:
    """Write one `title|genre|avg_rating` line per catalogue row and genre of each rated movie."""
    rated_movies = join_catalogue(item_averages(ratings, 1), movies)
    scored = rated_movies.withColumn("avg_rating", F.round("avg_rating", precision))
    write_scored_movies(scored, output_dir, precision)


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw `line` of an export with an `is_header` flag. Data lines never equal the header."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        (F.col("value") == HEADER).alias("is_header"), F.col("value").alias("line")
    )


def run_export_scored_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every rated movie with its genres and average rating as pipe-separated files."""
    output_dir = output_dir or new_scratch_path(spark, "scored-movies")
    export_scored_movies(*read_tables(spark, data_dir, "ratings", "movies"), output_dir)
    return (
        read_exported_lines(spark, output_dir)
        .filter(~F.col("is_header"))
        .select("line")
    )
