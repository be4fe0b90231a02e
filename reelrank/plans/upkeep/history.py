"""Catalogue history (SCD Type 2): every version of every movie with its validity interval."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import deduplicate_by_max, with_row_number
from reelrank.sources.tables import read_tables


def build_catalogue_history(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Return catalogue rows with a `version` and a [`valid_from`, `valid_to`) validity interval.

    Initial rows are version 0 with a null `valid_from`; current rows have a null `valid_to`.
    Updates with the same id and timestamp are deduplicated to the highest `update_id`. A delete
    closes the previous version and consumes a version number, but emits no row. Filtering on a
    timestamp gives a point-in-time snapshot that can be used to reproduce an earlier ranking.
    """
    deduplicated = deduplicate_by_max(updates, ["id", "changed_at"], ["update_id"])
    # Number and self-join, because a window would sort all updates for a hot key in a single task.
    numbered = with_row_number(deduplicated, ["id"], ["changed_at"], "version")
    end_times = numbered.selectExpr(
        "id", "version - 1 AS version", "changed_at AS valid_to"
    )
    versions = movies.withColumn("version", F.lit(0)).unionByName(
        numbered.filter(~F.col("deleted")), allowMissingColumns=True
    )
    return skew_join(versions, end_times, ["id", "version"], "left").select(
        "version", F.col("changed_at").alias("valid_from"), "valid_to", *movies.columns
    )


def run_catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every movie with its validity interval."""
    return build_catalogue_history(
        *read_tables(spark, data_dir, "movies", "movie_updates")
    )
