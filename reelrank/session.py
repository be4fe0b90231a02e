"""SparkSession setup for command-line runs, and scoped config defaults for individual steps."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings do not affect results. UTC only makes displayed timestamps match the data, and the
# two adaptive query execution settings, on by default in Spark, handle skewed join keys.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def get_session(app_name: str = "reelrank") -> SparkSession:
    """Get or create a session. Settings passed to `spark-submit` override `SQL_DEFAULTS`.

    The master, executor sizes and object-store credentials are deployment-specific and are
    passed at submit time. Jobs run unattended, so the Spark UI is disabled; enable Spark's
    event log to debug a run.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark list many small directories with one task per core, not one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )
