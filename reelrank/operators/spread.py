"""Repartition rows into tasks of bounded size, regardless of data volume or key skew.

Adaptive query execution sizes tasks by compressed bytes and only splits a hot key at hundreds of
megabytes. For narrow rows such as ratings, that is many millions of rows, which the next sort or
aggregation must hold at once. This module derives the task count from the row count and salts hot
keys up front.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import skew_join
from reelrank.scratch import materialize_with_metrics

ROWS_PER_TASK = 500_000

# Salt column: a 1-based bucket number for hot keys, and 0 for all other keys.
PARTITION_COLUMN = "_part"

_PARTITIONS_PER_TASK = 8
_SAMPLES_PER_PARTITION = 100


def estimate_task_count(spark: SparkSession, size: float, size_per_task: float) -> int:
    """Return a task count high enough to bound the task size and use all cores."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / size_per_task))


class KeyPartitioner:
    """Partition a materialized table, or DataFrames derived from it, by `key`, salting hot keys.

    `size` is the row count, if known. `weight` divides the target rows per task, to allow for
    downstream fan-out. Hot keys are detected by sampling, which affects only row placement.
    Output is partitioned by `keys`: the key, plus `PARTITION_COLUMN` if there are hot keys.
    Partitioning is left to Spark when the input fits in a single task.
    """

    def __init__(
        self, rows: DataFrame, key: str, size: int | None = None, weight: int = 1
    ):
        size = rows.count() if size is None else size
        rows_per_task = ROWS_PER_TASK / weight
        self.tasks = estimate_task_count(rows.sparkSession, size, rows_per_task)
        self.keys = [key]
        self._key = key
        self._hot = None
        self._is_small = size <= rows_per_task
        if size > 2 * rows_per_task:
            rows_per_bucket = rows_per_task / _PARTITIONS_PER_TASK
            fraction = min(1.0, _SAMPLES_PER_PARTITION / rows_per_bucket)
            sample = rows.select(F.col(key).alias("_hot")).sample(
                fraction=fraction, seed=0
            )
            num_buckets = F.ceil(F.count("*") / (fraction * rows_per_bucket)).alias(
                "_parts"
            )
            hot_keys = (
                sample.groupBy("_hot").agg(num_buckets).filter(F.col("_parts") > 1)
            )
            hot_keys, metrics = materialize_with_metrics(
                hot_keys, "hot-keys", size=F.count("*")
            )
            if metrics.size:
                self._hot = F.broadcast(hot_keys)
                self.keys = [key, PARTITION_COLUMN]

    def deal(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        """Repartition by key, salting hot keys with a hash of `salt_cols` (default: all columns)."""
        rows = self._in_one_part(rows, *salt_cols)
        return rows if self._is_small else rows.repartition(self.tasks, *self.keys)

    def deal_beside(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Union and co-partition the inputs so each task has the few `lookup` rows for its keys."""
        rows = self._in_one_part(rows)
        lookup = self._in_every_part(lookup)
        combined = rows.unionByName(lookup, allowMissingColumns=True)
        return combined.repartition(self.tasks, *self.keys).drop(PARTITION_COLUMN)

    def deal_exploded(
        self, rows: DataFrame, array_col: str, output_col: str
    ) -> DataFrame:
        """Repartition and explode `array_col`, salting by element. Only hot keys explode pre-shuffle."""
        if self._hot is not None:
            singletons = F.transform(array_col, lambda element: F.array(element))
            chunks = F.when(F.col("_parts").isNull(), F.array(array_col)).otherwise(
                singletons
            )
            rows = (
                self._with_parts(rows)
                .withColumn(array_col, F.explode(chunks))
                .drop("_parts")
            )
        return (
            self.deal(rows, array_col)
            .withColumn(output_col, F.explode(array_col))
            .drop(array_col)
        )

    def deal_whole(self, totals: DataFrame) -> DataFrame:
        """Repartition by key without salting, for inputs with few rows per key."""
        return totals if self._is_small else totals.repartition(self.tasks, self._key)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join with a `lookup` table that has few rows per key."""
        if self._is_small:
            return skew_join(rows, lookup, self._key, how)
        lookup = self._in_every_part(lookup).repartition(self.tasks, *self.keys)
        return self.deal(rows).join(lookup, self.keys, how).drop(PARTITION_COLUMN)

    def aggregate(
        self,
        rows: DataFrame,
        *group_cols: str,
        **aggregates: tuple[Callable[..., Column], Column],
    ) -> DataFrame:
        """Compute `aggregates` grouped by the key and any additional `group_cols`.

        Each is a (function, column) pair. The function must be able to merge its own partial
        results, as `sum` can.
        """
        partial_exprs = (
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
        partial_totals = (
            self.deal(rows).groupBy(*self.keys, *group_cols).agg(*partial_exprs)
        )
        if self._hot is None:
            return partial_totals
        merge_exprs = (
            agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
        )
        return (
            self.deal_whole(partial_totals)
            .groupBy(self._key, *group_cols)
            .agg(*merge_exprs)
        )

    def _in_one_part(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        if self._hot is None:
            return rows
        salt = F.zeroifnull(
            1 + F.pmod(F.xxhash64(*(salt_cols or rows.columns)), "_parts")
        )
        return self._with_parts(rows).withColumn(PARTITION_COLUMN, salt).drop("_parts")

    def _in_every_part(self, lookup: DataFrame) -> DataFrame:
        if self._hot is None:
            return lookup
        salts = F.coalesce(F.sequence(F.lit(1), "_parts"), F.array(F.lit(0)))
        return (
            self._with_parts(lookup)
            .withColumn(PARTITION_COLUMN, F.explode(salts))
            .drop("_parts")
        )

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            self._hot, F.col(self._key).eqNullSafe(F.col("_hot")), "left"
        ).drop("_hot")
