"""Streaming source for the live rating feed and the base class for jobs that consume it."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.operators.batches import DEFAULT_BATCH_COUNT, split_by_time
from reelrank.schemas import RATING_FEED
from reelrank.session import is_single_machine, preferring
from reelrank.sinks.landing import write_if_absent

# Maximum micro-batch size when processing a backlog of files.
BYTES_PER_BATCH = 256 << 30

# Applied unless overridden in the session. RocksDB keeps state on disk, so it need not fit in
# memory, and none of these jobs relies on no-data micro-batches to emit output.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_feed(
    spark: SparkSession,
    inbox_dir: str,
    max_bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving under `inbox_dir` as a stream, oldest first."""
    reader = spark.readStream.schema(RATING_FEED)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(inbox_dir, recursiveFileLookup=True)


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger a micro-batch every `interval` (e.g. "1 minute"), or use `availableNow` if unset."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


class FeedJob(ABC):
    """Base class for jobs that process each feed rating once and maintain tables under `path`.

    The feed has at-least-once delivery, and duplicates keep the original `received_at`. By
    default all ids stay in state, so the result is independent of arrival order. Set
    `max_disorder` only if the source guarantees that a first delivery lags the latest
    `received_at` by at most that many seconds: ids are then evicted from state, and older
    records are dropped as duplicates.
    """

    def __init__(self, spark: SparkSession, path: str, max_disorder: int | None):
        self.spark = spark
        self.path = path
        self.max_disorder = max_disorder

    @abstractmethod
    def transform(self, feed: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new and updated rows. May be retried after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the micro-batches processed so far."""

    def without_copies(self, feed: DataFrame) -> DataFrame:
        """Deduplicate by `rating_id`, using a watermark if `max_disorder` is set."""
        if self.max_disorder is None:
            return feed.dropDuplicates(["rating_id"])
        # Spark drops a row that lies exactly on the watermark, hence the extra second.
        watermarked = feed.withWatermark(
            "received_at", f"{self.max_disorder + 1} seconds"
        )
        return watermarked.dropDuplicates(["rating_id", "received_at"])

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on any streaming DataFrame with the feed schema."""
        writer = (
            self.transform(feed)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        conf = dict(STREAM_DEFAULTS)
        if is_single_machine(self.spark):
            # Every partition gets a state store, and Spark's default of 200 suits only a cluster.
            conf["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        # A query copies the session config when it starts.
        with preferring(self.spark, conf):
            return with_trigger(writer, interval).start()

    def catch_up(self, inbox_dir: str) -> Self:
        """Process the files added to `inbox_dir` since the last run, then stop.

        The files are read in a single micro-batch, so their relative order does not matter.
        """
        self.start(
            read_feed(self.spark, inbox_dir, max_bytes_per_batch=None)
        ).awaitTermination()
        return self

    def replay(self, feed: DataFrame, batch_count: int = DEFAULT_BATCH_COUNT) -> Self:
        """Backfill from a stored feed in arrival order, one time range per batch."""
        inbox_dir = f"{self.path}/inbox"
        for name, batch_df in split_by_time(feed, "received_at", batch_count).items():
            write_if_absent(
                self.spark, f"{inbox_dir}/{name}", batch_df.write.mode("append").parquet
            )
            self.catch_up(inbox_dir)
        return self

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only after all its rows are computed, so force full
        # evaluation even when a retried batch skips writes that already completed.
        batch_df.persist()
        try:
            if batch_df.count():
                self.write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()
