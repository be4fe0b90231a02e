"""Cohort retention analysis of raters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import is_valid_timestamp, month_label, utc_month
from reelrank.functions.ratings import is_valid
from reelrank.sources.tables import read_table


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly active users and retention for cohorts defined by month of first rating.

    Partial aggregation reduces even heavy users to their distinct months before the shuffle.
    """
    valid_ratings = ratings.filter(is_valid() & is_valid_timestamp(F.col("timestamp")))
    months_later = F.months_between("month", "cohort").cast("int")
    return (
        valid_ratings.groupBy("user_id")
        .agg(F.collect_set(utc_month(F.col("timestamp"))).alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
        .select(
            month_label(F.col("cohort")).alias("cohort_month"),
            months_later.alias("months_later"),
            # Every user is active in their cohort's first month, so the maximum is the cohort size.
            F.max("active_users")
            .over(Window.partitionBy("cohort"))
            .alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def run_rater_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raters in each monthly cohort are active in each subsequent month."""
    return rater_retention(read_table(spark, data_dir, "ratings"))
