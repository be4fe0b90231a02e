"""Row-level validation of the constraints that the loaders declare but do not enforce.

Each report has one row per input row and violation, so duplicate rows are reported separately.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.users import is_complete_user, is_plausible_age
from reelrank.operators.joins import skew_join
from reelrank.operators.totals import count_by
from reelrank.schemas import GENRES
from reelrank.sources.tables import read_table, read_tables

GENDERS = ("M", "F")
ZIP_CODE_LENGTH = 5


def validate_movies(movies: DataFrame) -> DataFrame:
    """Report catalogue rows that violate the schema or would distort or drop out of the ranking."""
    checks = {
        "missing_id": F.col("id").isNull(),
        "repeated_id": F.col("is_repeated"),
        "missing_title": F.col("title").isNull() | (F.trim("title") == ""),
        "bad_flag": (F.least(*GENRES) < 0) | (F.greatest(*GENRES) > 1),
        "no_genre": ~F.array_contains(F.array(*GENRES), 1).eqNullSafe(True),
    }
    return _explode_violations(_flag_duplicate_ids(movies), ["id", "title"], checks)


def validate_users(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Report user rows with missing, duplicate or invalid values. Nulls only count as missing."""
    known_occupations = occupations.select("occupation", F.lit(True).alias("is_listed"))
    checks = {
        "missing_field": ~is_complete_user(),
        "repeated_id": F.col("is_repeated"),
        "bad_age": ~is_plausible_age(F.col("age")),
        "unlisted_gender": ~F.col("gender").isin(*GENDERS),
        "unlisted_occupation": F.col("occupation").isNotNull()
        & F.col("is_listed").isNull(),
        "bad_zip": F.length("zip_code") != ZIP_CODE_LENGTH,
    }
    flagged = skew_join(
        _flag_duplicate_ids(users), known_occupations, "occupation", "left"
    )
    return _explode_violations(flagged, ["id"], checks)


def _flag_duplicate_ids(df: DataFrame) -> DataFrame:
    duplicate_ids = (
        count_by(df, "id", "row_count")
        .filter(F.col("row_count") > 1)
        .select("id", F.lit(True).alias("is_repeated"))
    )
    return skew_join(df, duplicate_ids, "id", "left")


def _explode_violations(
    df: DataFrame, cols: list[str], checks: Mapping[str, Column]
) -> DataFrame:
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return df.select(*cols, F.explode(violations).alias("problem")).dropna(
        subset="problem"
    )


def run_validate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogue rows with missing or duplicate ids, no title, invalid flags or no genre."""
    return validate_movies(read_table(spark, data_dir, "movies"))


def run_validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user rows with duplicate ids or missing or invalid demographic values."""
    return validate_users(*read_tables(spark, data_dir, "users", "occupations"))
