"""Top-N selection, ranking and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.scratch import materialize

Order = Sequence[str | Column]


def top_k_by_dense_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int, output_col: str
) -> DataFrame:
    """Return the rows in each group's top `k` dense ranks, including ties, ranked in `output_col`.

    Filtering directly on the rank lets Spark prune each input partition to its local top `k`
    before the shuffle (for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`), so a
    group's task receives only candidate rows.
    """
    rank = F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= k)


def filter_best_rated(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the rows with the highest `avg_rating` in each group. Nulls rank last."""
    return top_k_by_dense_rank(df, group_cols, [F.desc("avg_rating")], 1, "_rank").drop(
        "_rank"
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return each group's top `n` rows with 1-based `position`, pruned like `top_k_by_dense_rank`."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_cols`. Nulls rank last."""
    return top_n_per_group(df, keys, [F.desc(column) for column in order_cols], 1).drop(
        "position"
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` per group, including the current row, as `output_col`.

    `order_by` must be unique within a group. A plain window would sort each group in one task.
    Instead, rows are range-partitioned evenly and each partition is summed independently. Groups
    that span partitions are offset by their subtotals from the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.struct(F.lit(0).alias("_all"), *group_cols).alias("_group"),
            amount.cast("long").alias("_amount"),
        ),
        "ranges",
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_amount").alias("_subtotal"))
        .select(
            "_group",
            "_range",
            F.sum("_subtotal").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    partition_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = F.sum("_amount").over(partition_window) + F.coalesce(
        "_carried", F.lit(0)
    )
    return partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left").select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per group, avoiding a single-task sort of each group."""
    return with_running_total(df, group_cols, order_by, F.lit(1), output_col)
