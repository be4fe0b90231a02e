"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.dates import SECONDS_PER_HOUR, period_start

BROADCAST_BYTES = 32 << 20


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that splits hot keys in `left` across multiple tasks.

    Spark broadcasts `right` if its measured size is small enough. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, but only if the join reads both sides directly from a
    shuffle and no downstream step relies on its partitioning. Aggregating on the join key just
    before or after the join silently disables this optimization. Adding a hash of the keys to the
    join condition forces dedicated shuffles, so the optimization always applies.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*keys)
    return (
        left.withColumn("_route", key_hash)
        .join(right.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def broadcast_if_small(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough, regardless of Spark's estimate."""
    return F.broadcast(df) if measured_bytes <= BROADCAST_BYTES else df


def generate_tiled_pairs(
    df: DataFrame, group_col: str, member_col: str, tile_size: int = 1_000
) -> DataFrame:
    """Generate each unordered pair within a group, for groups already narrowed to likely matches.

    All columns except `group_col` appear twice: `<name>_a` for the row with the smaller
    `member_col` and `<name>_b` for the other. Groups larger than `tile_size` are hashed into
    buckets, and each pair of buckets (a tile) is joined separately, so even a very large group of
    true matches is not written by a single task.
    """
    group_sizes = df.groupBy(group_col).count().filter(F.col("count") > 1)
    bucket_counts = group_sizes.select(
        group_col, F.ceil(F.col("count") / tile_size).alias("_parts")
    )
    bucket = F.pmod(F.xxhash64(member_col), "_parts")
    other_bucket = F.col("_other")
    tiled = (
        skew_join(df, bucket_counts, group_col)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .withColumns(
            {
                "_own": bucket,
                "_low": F.least(bucket, other_bucket),
                "_high": F.greatest(bucket, other_bucket),
            }
        )
    )
    tile_keys = [group_col, "_low", "_high"]
    payload_cols = [name for name in df.columns if name != group_col]
    a, b = (
        tiled.repartition(*tile_keys).select(
            *tile_keys,
            *(F.col(name).alias(f"{name}_{side}") for name in ["_own", *payload_cols]),
        )
        for side in "ab"
    )
    belongs_to_tile = (F.col("_own_a") != F.col("_own_b")) | (
        F.col("_low") == F.col("_high")
    )
    return (
        a.join(b, tile_keys)
        .filter(belongs_to_tile & (F.col(f"{member_col}_a") < F.col(f"{member_col}_b")))
        .drop(*tile_keys, "_own_a", "_own_b")
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Add `value_col` from the key's latest version at or before each event, or null if none.

    Both DataFrames have `key` and `time_col`; `versions` has one non-null `value_col` per key and
    timestamp. To avoid joining events to all versions of a key or sorting an entire key, rows are
    bucketed by time. A window over one row per key and bucket finds the version in effect at the
    start of each bucket, and the buckets are then forward-filled independently.
    """
    time_bucket = period_start(F.unix_seconds(time_col), bucket_seconds).alias("_slice")
    bucketed_events = events.select("*", time_bucket, F.lit(True).alias("_is_event"))
    bucketed_versions = versions.select(key, time_col, value_col, time_bucket)

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = (
        bucketed_versions.unionByName(
            bucketed_events.select(key, "_slice"), allowMissingColumns=True
        )
        .groupBy(key, "_slice")
        .agg(F.max_by(value_col, time_col).alias(value_col))
        .withColumn(
            value_col, F.last(value_col, ignorenulls=True).over(preceding_window)
        )
        .filter(F.col(value_col).isNotNull())
    )

    # Nulls sort first, so each bucket starts with its initial value, and a version precedes
    # events with the same timestamp.
    fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(time_col, "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed_events.unionByName(bucketed_versions, allowMissingColumns=True)
        .unionByName(initial_values, allowMissingColumns=True)
        .withColumn(value_col, F.last(value_col, ignorenulls=True).over(fill_window))
        .filter("_is_event")
        .select(*events.columns, value_col)
    )
