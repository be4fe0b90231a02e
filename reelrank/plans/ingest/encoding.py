"""Repair of movie files that mix UTF-8 and ISO-8859-1 lines.

Decoding an ISO-8859-1 title as UTF-8 irreversibly loses its accented characters. Such text is
almost never valid UTF-8, so UTF-8 validation detects the encoding of each line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.ingest.deliveries import union_line_tables, write_deliveries
from reelrank.schemas import MOVIES_FILE
from reelrank.scratch import new_scratch_path
from reelrank.sources.tables import read_table

FALLBACK_ENCODING = "ISO-8859-1"


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode the binary `line` column to a string and add the detected `source_encoding`."""
    as_utf8 = F.try_validate_utf8(F.col("line").cast("string"))
    return lines.withColumns(
        {
            "source_encoding": F.when(as_utf8.isNotNull(), "UTF-8").otherwise(
                FALLBACK_ENCODING
            ),
            "line": F.coalesce(as_utf8, F.decode("line", FALLBACK_ENCODING)),
        }
    )


def repair_movie_encoding(movie_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write each delivery's movie file as UTF-8, and return the repaired lines."""
    repaired = decode_lines(movie_lines)
    write_deliveries(union_line_tables({MOVIES_FILE: repaired}), output_dir)
    return repaired.select("line_id", "source_encoding", "line")


def run_repair_movie_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the delivered movie files as UTF-8 so that accented titles load correctly."""
    movie_lines = read_table(spark, data_dir, "movie_lines")
    return repair_movie_encoding(
        movie_lines, output_dir or new_scratch_path(spark, "repaired")
    )
