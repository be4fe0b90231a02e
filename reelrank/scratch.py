"""Scratch space on the cluster's shared storage.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. Unlike cached blocks,
they survive executor loss, and their accurate size statistics let Spark choose the right join
strategy. Each application gets its own directory, which is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from reelrank.errors import ConfigurationError
from reelrank.session import is_single_machine, preferring
from reelrank.storage import hadoop_path

# A checkpoint costs about as much as one iteration, but planning slows down as the lineage grows.
CHECKPOINT_INTERVAL = 3

# Shuffle files are no longer needed once a result is written, but by default they occupy executor
# disks until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_application_folders: dict[tuple[str, str], str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that remains valid until the application exits."""
    root = get_scratch_root(spark)
    app_key = (spark.sparkContext.applicationId, root)
    if app_key not in _application_folders:
        app_dir = f"{root}/reelrank-{uuid.uuid4().hex}"
        fs, fs_path = hadoop_path(spark, app_dir)
        fs.mkdirs(fs_path)
        fs.deleteOnExit(fs_path)
        _application_folders[app_key] = app_dir
    return f"{_application_folders[app_key]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, truncating its lineage."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, label))


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize `df` and compute the aggregate `metrics` in the same pass."""
    return _store_with_metrics(
        df, lambda observed_df: materialize(observed_df, label), metrics
    )


class Workspace:
    """Context manager that stores a job's intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        for path in self._folders:
            _delete_folder(self._spark, path)

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df`. The result is only readable inside the `with` block."""
        self._folders.append(new_scratch_path(self._spark, label))
        return _write_and_read_back(df, self._folders[-1])


class LoopState:
    """Checkpointed state of an iterative job. Each save replaces this instance's previous one."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state. DataFrames returned by earlier calls become unreadable."""
        spark = df.sparkSession
        previous_path, self._folder = self._folder, new_scratch_path(spark, self._label)
        checkpointed_df = _write_and_read_back(df, self._folder)
        if previous_path:
            _delete_folder(spark, previous_path)
        return checkpointed_df

    def discard(self, spark: SparkSession) -> None:
        """Delete the last checkpoint. Call only after all reads of it have finished."""
        if self._folder:
            _delete_folder(spark, self._folder)
        self._folder = None

    def save_and_measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, Row]:
        """Checkpoint `df` with `save` and compute the aggregate `metrics` in the same pass."""
        return _store_with_metrics(df, self.save, metrics)


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply `step` repeatedly and materialize the result, periodically truncating the lineage."""
    loop = LoopState("iteration")
    for i in range(iterations):
        if i and i % CHECKPOINT_INTERVAL == 0:
            state = loop.save(state)
        state = step(state)
    return loop.save(state)


def _store_with_metrics(
    df: DataFrame,
    store_fn: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> tuple[DataFrame, Row]:
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return store_fn(df.observe(observation, *metric_cols)), Row(**observation.get)


def _delete_folder(spark: SparkSession, path: str) -> None:
    fs, fs_path = hadoop_path(spark, path)
    fs.delete(fs_path, True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
