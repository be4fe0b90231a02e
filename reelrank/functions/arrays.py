"""NumPy utilities for processing Arrow batches within a task."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_COUNT_AND_WIDTH = "<IB"
_SIZE = "<I"


class PairTotals(NamedTuple):
    """Count and sum for each distinct pair, sorted by `left` and then `right`, ascending."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    sums: np.ndarray


def aggregate_by_pair(
    left: np.ndarray, right: np.ndarray, values: np.ndarray
) -> PairTotals:
    """Count and sum `values`, grouped by pairs of non-negative 32-bit codes."""
    pairs, pair_indices, counts = np.unique(
        left.astype(np.int64) << 32 | right, return_inverse=True, return_counts=True
    )
    sums = np.bincount(pair_indices, values).astype(np.float64, copy=False)
    return PairTotals(pairs >> 32, pairs & 0xFFFF_FFFF, counts, sums)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by the numeric column `key` so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or buffered and buffered[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list `lengths` to bounds (cumulative offsets starting at 0)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_bounds(lengths)
    indices = np.repeat(starts - bounds[:-1], lengths)
    indices += np.arange(bounds[-1])
    return indices


def chunk_by_group(
    order: np.ndarray, groups: np.ndarray, sizes: np.ndarray, chunk_size: int
) -> list[np.ndarray]:
    """Split the grouped row indices `order` into chunks of about `chunk_size` at group boundaries."""
    group_starts = np.flatnonzero(np.diff(groups[order])) + 1
    chunk_ids = lengths_to_bounds(sizes[order])[group_starts] // chunk_size
    return np.split(order, group_starts[np.diff(chunk_ids, prepend=0) > 0])


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that can hold them."""
    lower_bound = min(int(values.min(initial=-1)), ~int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(lower_bound), copy=False)


def deflate(values: np.ndarray) -> bytes:
    """Serialize signed integers, compressing each byte plane separately with zstd."""
    values = downcast_integers(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return b"".join(
        [struct.pack(_COUNT_AND_WIDTH, len(values), values.itemsize), *frames]
    )


def inflate(content: bytes) -> np.ndarray:
    """Decompress integers serialized by `deflate`."""
    count, width = struct.unpack_from(_COUNT_AND_WIDTH, content)
    planes = pa.decompress(
        content[struct.calcsize(_COUNT_AND_WIDTH) :], count * width, "zstd"
    )
    planes = np.frombuffer(planes, np.uint8).reshape(width, count)
    return np.stack(planes, axis=1).ravel().view(f"i{width}")


def deflate_doubles(values: np.ndarray) -> bytes:
    """Compress doubles losslessly by passing their bit patterns to `deflate`."""
    return deflate(np.ascontiguousarray(values, np.float64).view(np.int64))


def inflate_doubles(content: bytes) -> np.ndarray:
    """Decompress doubles serialized by `deflate_doubles`."""
    return inflate(content).astype(np.int64, copy=False).view(np.float64)


def deflate_texts(texts: pa.Array) -> bytes:
    """Serialize non-null strings, compressing their lengths and bytes separately."""
    single_list = pa.LargeListArray.from_arrays(
        [0, len(texts)], texts.cast(pa.binary())
    )
    text_bytes = np.frombuffer(pc.binary_join(single_list, b"")[0].as_py(), np.int8)
    lengths = deflate(pc.binary_length(texts).to_numpy())
    return b"".join([struct.pack(_SIZE, len(lengths)), lengths, deflate(text_bytes)])


def inflate_texts(content: bytes) -> pa.Array:
    """Decompress strings serialized by `deflate_texts`."""
    start = struct.calcsize(_SIZE)
    end = start + struct.unpack_from(_SIZE, content)[0]
    lengths = inflate(content[start:end])
    text_bytes = inflate(content[end:])
    buffers = map(
        pa.py_buffer, (lengths_to_bounds(lengths).astype(np.int32), text_bytes)
    )
    return pa.StringArray.from_buffers(len(lengths), *buffers)
