"""Parquet tables partitioned by one column, with support for single-partition overwrites."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the whole table, partitioned by `partition_col`.

    The rebalance hint produces well-sized files for each partition while still splitting very
    large partitions across tasks.
    """
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str) -> None:
    """Overwrite the partition `partition_col=value` with `df`, leaving the others unchanged.

    Existing data stays in place until the new files are fully written.
    """
    observation = Observation()
    partition_df = df.drop(partition_col).hint("rebalance")
    (
        partition_df.withColumn(partition_col, F.lit(value))
        .observe(observation, F.count("*").alias("rows"))
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=partition_col)
    )
    # Dynamic overwrite skips partitions with no incoming rows, which would leave stale data.
    if observation.get["rows"] == 0:
        partition_df.limit(0).write.parquet(
            f"{path}/{partition_col}={value}", mode="overwrite"
        )
