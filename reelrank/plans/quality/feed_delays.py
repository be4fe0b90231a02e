"""Arrival delay metrics for the live feed, used to set the streaming jobs' lateness thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.dates import SECONDS_PER_HOUR, utc_date
from reelrank.functions.ratings import is_early, is_late
from reelrank.operators.totals import count_by
from reelrank.sources.tables import read_table


def feed_delays(feed: DataFrame) -> DataFrame:
    """Count deduplicated ratings and their `redeliveries` per UTC arrival day and `delay` bucket.

    The bucket is `undated` if the event time is null, `early` or `late` if the windowed jobs
    exclude the rating, and otherwise `within_hour` or `within_day`.
    """
    event_time = F.col("timestamp")
    arrival_time = F.unix_seconds("received_at")
    delay_bucket = (
        F.when(event_time.isNull(), "undated")
        .when(is_early(), "early")
        .when(is_late(), "late")
        .when(event_time >= arrival_time - SECONDS_PER_HOUR, "within_hour")
        .otherwise("within_day")
    )
    return (
        count_by(feed, ["rating_id", "timestamp", "received_at"], "deliveries")
        .groupBy(
            utc_date(arrival_time).alias("received_day"), delay_bucket.alias("delay")
        )
        .agg(
            F.count("*").alias("ratings"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
        )
    )


def run_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily feed ratings and redeliveries by arrival delay."""
    return feed_delays(read_table(spark, data_dir, "rating_feed"))
