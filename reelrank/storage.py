"""Path utilities for any file system that Spark can read.

Driver-side job setup uses the session's Hadoop client. Executor tasks have no such client, so
they access the same paths through Arrow.
"""

import re

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI that resolves identically on every node."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toUri().toASCIIString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file or a directory with a success marker."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.isFile(fs_path) or fs.exists(fs_path.suffix(f"/{SUCCESS_MARKER}"))


def list_complete_subfolders(
    spark: SparkSession, path: str, prefix: str = ""
) -> list[str]:
    """Return sorted names of completed directories directly under `path` starting with `prefix`."""
    glob_prefix = escape_glob(f"{path}/{prefix}")
    fs, pattern = hadoop_path(spark, f"{glob_prefix}*/{SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI produced by `qualified_uri`."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
