"""Delimited text output, written in parallel as a directory of part files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import plain_decimal

# Keeps each part file small enough to be merged as a single value when a directory is published.
ROWS_PER_PART = 500_000


def write_delimited(
    df: DataFrame, path: str, sep: str = "|", header: bool = True
) -> None:
    """Write UTF-8 part files, overwriting any existing output.

    Values are trimmed. Those containing the separator or a double quote are quoted, with inner
    quotes backslash-escaped. Empty strings are written as `""` and nulls as empty fields.
    """
    (
        df.write.option("maxRecordsPerFile", ROWS_PER_PART)
        # The CSV writer quotes a line's first value if it starts with the comment character.
        # Override the default, "#", because titles can start with it.
        .option("comment", "\x01").csv(path, mode="overwrite", sep=sep, header=header)
    )


def write_scored_movies(scored_movies: DataFrame, path: str, precision: int) -> None:
    """Write `title|genre|avg_rating` files from averages already rounded to `precision`."""
    formatted_df = scored_movies.select(
        F.trim("title").alias("title"),
        "genre",
        plain_decimal(F.col("avg_rating"), precision).alias("avg_rating"),
    )
    write_delimited(formatted_df, path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the string or binary column `line` byte for byte, overwriting any existing output."""
    lines.select(F.col("line").cast("string")).write.mode("overwrite").text(path)
