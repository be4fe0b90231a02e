"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import lengths_to_bounds, is_run_start, parent_indices, ranges
from reelrank.llm.words import Words, combine, mix64, rolling_reduce

_PAIR_BATCH_SIZE = 8_192
_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    Two texts are similar if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `threshold`. Signatures have `n_hashes` values, compared `step` at a time.
    `tolerance` bounds the probability that a similar pair shares no LSH band, and is also the
    posterior probability below which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 192
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.step) < 1:
            raise ValueError("shingle_words and step must be positive")
        if not self.band_width():
            raise ValueError("n_hashes is too small for this threshold and tolerance")

    def band_width(self) -> int:
        """Return the largest band width whose miss rate at the threshold is within `tolerance`."""
        t = self.threshold
        widths = range(1, self.n_hashes + 1)
        miss_rates = {
            width: (1 - t**width) ** (self.n_hashes // width) for width in widths
        }
        return max(
            (width for width in widths if miss_rates[width] <= self.tolerance),
            default=0,
        )

    def required_matches(self) -> dict[int, int]:
        """Map each number of hashes compared to the minimum matches needed to avoid pruning.

        Under a uniform prior, `m` matches out of `n` give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass at or above the threshold `t` equals P(Binomial(n + 1, t) <= m).
        """
        t, min_matches = self.threshold, {}
        for n in range(self.step, self.n_hashes + 1, self.step):
            binomial_pmf = (
                comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                posterior < self.tolerance for posterior in accumulate(binomial_pmf)
            )
        return min_matches

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with per-text bounds.

        Texts shorter than the shingle size, including empty ones, are padded to a single shingle.
        """
        words = Words(texts)
        shingle_counts = np.maximum(words.counts() - self.shingle_words + 1, 1)
        word_offsets = lengths_to_bounds(shingle_counts + self.shingle_words - 1)
        padded_hashes = np.zeros(word_offsets[-1], np.uint64)
        padded_hashes[ranges(word_offsets[:-1], words.counts())] = words.hashes()
        shingles = rolling_reduce(padded_hashes, self.shingle_words)[
            ranges(word_offsets[:-1], shingle_counts)
        ]

        bounds = lengths_to_bounds(shingle_counts)
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        distinct_indices = np.flatnonzero(
            is_run_start(shingles, parent_indices(bounds))
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures, one row per shingle set.

        Each odd multiplier defines a permutation of the already mixed 32-bit hashes.
        """
        multipliers = (
            mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        hashes = shingles.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes * multiplier, bounds[:-1])
            for multiplier in multipliers
        ]
        return np.column_stack(min_hashes)


def band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band's index and `band_width` values into an LSH key, one row per signature."""
    n_bands = signatures.shape[1] // band_width
    keys = mix64(np.arange(n_bands, dtype=np.uint64))
    for offset in range(band_width):
        keys = combine(keys, signatures[:, offset : n_bands * band_width : band_width])
    return keys


def prune_pairs(
    signatures: np.ndarray, pairs: np.ndarray, required_matches: dict[int, int]
) -> np.ndarray:
    """Compare signatures incrementally and return the `pairs` with enough matches at every step."""
    filtered_batches = [pairs[:0]]
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        candidates = pairs[start : start + _PAIR_BATCH_SIZE]
        n_matches = 0
        n_compared = 0
        for prefix_length, min_matches in required_matches.items():
            hashes = signatures[:, n_compared:prefix_length]
            n_compared = prefix_length
            n_matches = n_matches + (
                hashes[candidates[:, 0]] == hashes[candidates[:, 1]]
            ).sum(1, np.int16)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        filtered_batches.append(candidates)
    return np.concatenate(filtered_batches)


def exact_jaccard(
    shingles: np.ndarray, bounds: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of shingle sets.

    Intersection sizes are computed by multiplying indicator matrices of the shared shingles.
    """
    set_sizes = np.diff(bounds)
    set_indices = parent_indices(bounds)
    side_masks = [
        np.bincount(indices, minlength=len(set_sizes)) > 0 for indices in pairs.T
    ]
    in_paired_set = (side_masks[0] | side_masks[1])[set_indices]
    _, inverse, counts = np.unique(
        shingles[in_paired_set], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_indices = set_indices[in_paired_set][is_shared[inverse]]
    col_indices = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]

    n_shared = int(is_shared.sum())
    intersection_matrix = np.zeros([mask.sum() for mask in side_masks])
    for start in range(0, n_shared, _SHINGLE_BATCH_SIZE):
        indicators = np.zeros(
            (len(set_sizes), min(_SHINGLE_BATCH_SIZE, n_shared - start)), np.float32
        )
        in_batch = (col_indices >= start) & (col_indices < start + _SHINGLE_BATCH_SIZE)
        indicators[set_indices[in_batch], col_indices[in_batch] - start] = 1
        intersection_matrix += indicators[side_masks[0]] @ indicators[side_masks[1]].T

    left, right = (
        (np.cumsum(mask) - 1)[indices] for mask, indices in zip(side_masks, pairs.T)
    )
    intersection_sizes = intersection_matrix[left, right]
    return intersection_sizes / (
        set_sizes[pairs[:, 0]] + set_sizes[pairs[:, 1]] - intersection_sizes
    )
