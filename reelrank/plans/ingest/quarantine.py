"""Strict loading of ratings: each line is either fully parsed or quarantined with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid_rating
from reelrank.schemas import RATINGS
from reelrank.scratch import materialize, new_scratch_path
from reelrank.sources.delimited import TAB, typed_fields, with_fields, with_rating_time
from reelrank.sources.tables import read_table


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Add the typed fields and the first rejection `reason`, if any, to each non-blank line."""
    reason = (
        F.when(F.size("fields") != len(RATINGS), "field_count")
        .when(F.col("user_id").isNull() | F.col("item_id").isNull(), "missing_id")
        .when(F.col("rating").isNull(), "bad_rating")
        .when(~is_valid_rating(), "off_scale")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )
    return (
        with_fields(lines, F.col("line"), TAB)
        .select("*", *typed_fields(F.col("fields"), RATINGS))
        .withColumn("reason", reason)
        .drop("fields")
    )


def quarantine_rating_lines(
    lines: DataFrame, ratings_dir: str, quarantine_dir: str
) -> DataFrame:
    """Overwrite the typed ratings and quarantine from `lines`, and return the quarantined rows."""
    is_rejected = F.col("reason").isNotNull()
    # Parse once for both outputs, keeping the raw text only for rejected lines.
    validated = materialize(
        validate_rating_lines(lines).withColumn(
            "line", F.when(is_rejected, F.col("line"))
        ),
        "judged",
    )
    valid_ratings = with_rating_time(
        validated.filter(~is_rejected).select(RATINGS.names)
    )
    valid_ratings.write.parquet(ratings_dir, mode="overwrite")
    quarantined = validated.filter(is_rejected).select(
        "line_id", "delivery_id", "reason", "line"
    )
    quarantined.write.parquet(quarantine_dir, mode="overwrite")
    return lines.sparkSession.read.schema(quarantined.schema).parquet(quarantine_dir)


def run_quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the well-formed rating lines and quarantine the others with a reason."""
    output_dir = output_dir or new_scratch_path(spark, "strict-load")
    lines = read_table(spark, data_dir, "rating_lines")
    return quarantine_rating_lines(
        lines, f"{output_dir}/ratings", f"{output_dir}/quarantine"
    )
