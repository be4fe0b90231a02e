"""Utilities for Arrow batches within tasks and variable-length lists stored as flat NumPy arrays.

Lists share one `values` array with offsets `bounds`: list `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.functions.arrays import lengths_to_bounds, ranges
from reelrank.session import preferring

# Text per chunk, sized to keep a task's working arrays in the CPU cache.
CHUNK_BYTES = 512 << 10

# Batches are held off-heap by both the executor JVM and the Python worker, and cannot spill.
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Lists = tuple[np.ndarray, np.ndarray]


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to workers to about `BATCH_BYTES`."""
    return preferring(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield batches that match `schema`."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func`, which returns a dict of columns, to chunks of about `chunk_bytes` of `text`."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return map_batches(df, process_partition, schema)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Slice non-null strings or binaries into chunks of about `chunk_bytes`, keeping values whole."""
    chunk_ids = (
        lengths_to_bounds(pc.binary_length(values).to_numpy())[:-1] // chunk_bytes
    )
    return [slice(*endpoints) for endpoints in pairwise(run_bounds(chunk_ids).tolist())]


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def take_lists(values: np.ndarray, bounds: np.ndarray, indices: np.ndarray) -> Lists:
    """Return the values and bounds of the lists at `indices`."""
    lengths = np.diff(bounds)[indices]
    return values[ranges(bounds[indices], lengths)], lengths_to_bounds(lengths)


def expand_lists(outer: Lists, inner: Lists) -> Lists:
    """Replace each index in the `outer` lists with the values of the `inner` list at that index."""
    values, bounds = from_binary(to_binary(*inner).take(outer[0]), inner[0].dtype)
    return values, bounds[outer[1]]


def interleave(mask: np.ndarray, first: Lists, second: Lists) -> Lists:
    """Interleave lists, taking the next from `first` where `mask` is true, else from `second`."""
    values = np.concatenate([first[0], second[0]])
    bounds = np.concatenate([first[1], first[1][-1] + second[1][1:]])
    positions = np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask))
    return take_lists(values, bounds, positions - 1)


def list_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][is_nonempty], dtype=dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any of `columns`."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list column from values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and bounds of an Arrow list column, treating null lists as empty."""
    return lists.flatten(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack lists into an Arrow binary column, which avoids per-element processing in Spark."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def from_binary(column: pa.Array, dtype: np.dtype = np.uint8) -> Lists:
    """Return the values (zero-copy) and bounds of a non-null string or binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
