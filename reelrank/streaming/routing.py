"""Deduplication, validation and routing of the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_early, is_late, is_valid
from reelrank.schemas import RATING_FEED
from reelrank.scratch import new_scratch_path
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import read_table
from reelrank.streaming.feed import FeedJob

ACCEPTED = "accepted"


class FeedRouter(FeedJob):
    """Routes invalid, late and early ratings to `quarantine` and all others to `accepted`."""

    def __init__(self, spark: SparkSession, path: str, max_disorder: int | None = None):
        super().__init__(spark, path, max_disorder)
        self.accepted = BatchTable(spark, f"{path}/accepted", RATING_FEED)
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", f"{RATING_FEED.toDDL()}, route string"
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        is_valid_record = is_valid() & F.col("timestamp").isNotNull()
        route = (
            F.when(~is_valid_record.eqNullSafe(True), "invalid")
            .when(is_late(), "late")
            .when(is_early(), "early")
            .otherwise(ACCEPTED)
        )
        return self.without_copies(feed).withColumn("route", route)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accepted.add(batch_id, batch_df.filter(F.col("route") == ACCEPTED))
        self.quarantine.add(batch_id, batch_df.filter(F.col("route") != ACCEPTED))

    def result(self) -> DataFrame:
        accepted = self.accepted.read().withColumn("route", F.lit(ACCEPTED))
        return accepted.unionByName(self.quarantine.read()).select(
            "rating_id", "route", "user_id", "item_id", "rating"
        )


def run_stream_route_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed, accept valid on-time ratings and quarantine the rest."""
    job = FeedRouter(spark, output_dir or new_scratch_path(spark, "routed-feed"))
    return job.replay(read_table(spark, data_dir, "rating_feed")).result()
