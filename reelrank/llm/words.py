"""Vectorised whitespace tokenisation and 64-bit hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelrank.llm.batches import lengths_to_bounds, from_binary, ranges

LINE_FEED = 10

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_SHORT_BYTES = 32

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words:
    """The UTF-8 byte offsets of the words in a batch of non-null texts.

    `data` holds the newline-terminated texts, and `byte_bounds` their byte offsets. Word `i` is
    `data[starts[i]:ends[i]]`, and `bounds` gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        data, self.byte_bounds = from_binary(terminated)
        self.data = np.append(data, np.full(_LANE_BYTES, ord(" "), np.uint8))
        self.in_word = (self.data != ord(" ")) & ~in_ascii_range(self.data, "\t", "\r")
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.hash_bytes(self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `width`-word window within a text, and per-text bounds."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)

    def passages(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """Return the text of each word range from `start` (inclusive) to `end` (exclusive)."""
        data = self.data.tobytes()
        byte_offsets = (self.starts[start], self.ends[end - 1])
        passages = (data[lo:hi] for lo, hi in zip(*byte_offsets))
        return pa.array(passages, pa.binary(), size=len(start)).view(pa.string())

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range of `data`. Short ranges are read eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)])
        hashes = combine(hashes, lengths.view(np.uint64))
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _SHORT_BYTES, _LANE_BYTES):
            remaining = lengths[pending] - offset
            lane = (
                lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)]
            )
            hashes[pending] = combine(hashes[pending], lane)
            pending = pending[remaining > _LANE_BYTES]
        view = memoryview(self.data)
        byte_ranges = zip(starts[pending].tolist(), ends[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(view[start:end]) for start, end in byte_ranges
        )
        hashes[pending] = np.fromiter(digests, np.uint64, len(pending))
        return hashes


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range `first` to `last`."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit integers."""
    return mix64(left * _GOLDEN + right)


def rolling_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling; merged ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values
