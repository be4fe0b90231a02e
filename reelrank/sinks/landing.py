"""Idempotent writes that are skipped if the target is already complete."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from reelrank.storage import is_complete

log = logging.getLogger(__name__)


def write_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Call `write_fn(path)` unless `path` is already complete, and return whether it was called.

    Spark's `ignore` save mode skips any existing directory, even partial output from a failed
    job. Here a directory must have a success marker, so a rerun retries an incomplete write.
    """
    if is_complete(spark, path):
        log.info("%s is present", path)
        return False
    write_fn(path)
    log.info("landed %s", path)
    return True
