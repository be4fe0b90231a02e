"""Executor-side functions for `cooccurrence`: encode stripes and aggregate them per partition."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrays import (
    Batches,
    lengths_to_bounds,
    deflate,
    chunk_by_group,
    inflate,
    downcast_integers,
    ranges,
    aggregate_by_pair,
)

# Similarities equal to nine decimal places are treated as ties, to absorb floating-point error.
TIE_SCALE = 1e9

MESSAGES_SCHEMA = "lane int, parcel array<binary>"
PAIRS_SCHEMA = (
    "item int, partner int, common_users bigint, product_sum bigint, is_complete boolean, "
    "norms double, serves_item boolean, serves_partner boolean"
)

_PAIR_DIRECTIONS = [("item", "partner"), ("partner", "item")]

Pairs = dict[str, np.ndarray]


class ItemRanges(NamedTuple):
    """Item index ranges, each starting at `first`, with equal attributes and ascending ids."""

    first: np.ndarray
    norm: np.ndarray
    is_candidate: np.ndarray

    def of(self, items: np.ndarray) -> np.ndarray:
        """Return the index of the range that contains each item."""
        return np.searchsorted(self.first, items, side="right") - 1


class _Stripes(NamedTuple):
    """Columnar stripes; each spans `length` entries of `partners` and `partner_values` from `start`."""

    item: np.ndarray
    value: np.ndarray
    reach: np.ndarray
    start: np.ndarray
    length: np.ndarray
    partners: np.ndarray
    partner_values: np.ndarray


def pack_stripes(at_once: int, batches: Batches) -> Batches:
    """Yield compressed blocks of stripes per target partition, delta-encoding partner indices."""
    batches = list(filter(len, batches))
    if not batches:
        return
    links = pa.concat_batches(batches)
    user_codes = (
        links["user_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    order = np.argsort(user_codes.astype(np.int64) << 32 | links["item"].to_numpy())
    item, value, reach, partition_id = (
        downcast_integers(links[name].to_numpy())[order]
        for name in ("item", "value", "reach", "lane")
    )
    length = np.cumsum(np.bincount(user_codes))[user_codes[order]] - np.arange(
        1, len(user_codes) + 1
    )
    deltas = downcast_integers(np.diff(item, prepend=0))

    order = np.argsort(partition_id.astype(np.int64) << 32 | item)
    is_boundary = np.diff(partition_id[order]) | np.diff(
        np.cumsum(length[order]) // at_once
    )
    for rows in np.split(order, np.flatnonzero(is_boundary) + 1):
        partner_rows = ranges(rows + 1, length[rows])
        header_cols = [
            np.diff(item[rows], prepend=0),
            value[rows],
            reach[rows],
            length[rows],
        ]
        block = [
            deflate(column)
            for column in (*header_cols, deltas[partner_rows], value[partner_rows])
        ]
        yield pa.record_batch(
            {"lane": partition_id[rows[:1]].astype(np.int32), "parcel": [block]}
        )


def sum_stripes(
    min_common: int, kinds: ItemRanges, n: int | None, at_once: int, batches: Batches
) -> Batches:
    """Yield pair totals. If `n` is set, buffer complete pairs and periodically prune to the top `n`."""
    stripes = _concat_stripes(
        [chunk for batch in batches for chunk in _unpack_stripes(batch)]
    )
    if stripes is None:
        return
    buffer, pruned_size = [], 0
    for rows in chunk_by_group(
        np.argsort(stripes.item), stripes.item, stripes.length, at_once
    ):
        pairs = _aggregate_pairs(stripes, rows, min_common, kinds)
        if n is not None:
            buffer.append(_filter_pairs(pairs, pairs["is_complete"]))
            pairs = _filter_pairs(pairs, ~pairs["is_complete"])
            if sum(len(chunk["item"]) for chunk in buffer) > 2 * pruned_size:
                buffer = [_prune_to_top_n(buffer, kinds, n)]
                pruned_size = len(buffer[0]["item"])
        yield pa.record_batch(pairs)
    if buffer:
        yield pa.record_batch(_prune_to_top_n(buffer, kinds, n))


def _unpack_stripes(batch: pa.RecordBatch) -> Iterator[_Stripes]:
    """Decode stripes from each `parcel` block, and build them for each `basket` slice's `senders`."""
    for block in batch["parcel"].drop_null():
        item_deltas, value, reach, length, partner_deltas, partner_values = map(
            inflate, block.as_py()
        )
        item = np.cumsum(item_deltas, dtype=np.int32)
        start = lengths_to_bounds(length)[:-1]
        prefix_sums = lengths_to_bounds(partner_deltas)
        partners = (
            prefix_sums[1:] + np.repeat(item - prefix_sums[start], length)
        ).astype(np.int32)
        yield _Stripes(item, value, reach, start, length, partners, partner_values)
    if "basket" in batch.column_names:
        for senders, basket in zip(
            batch["senders"].drop_null(), batch["basket"].drop_null()
        ):
            item, value, reach = map(np.array, senders.values.flatten())
            partners, values = (
                downcast_integers(np.array(field)) for field in basket.values.flatten()
            )
            start = np.searchsorted(partners, item, side="right")
            yield _Stripes(
                item, value, reach, start, len(partners) - start, partners, values
            )


def _concat_stripes(chunks: list[_Stripes]) -> _Stripes | None:
    offsets = lengths_to_bounds([len(chunk.partners) for chunk in chunks])
    shifted = [
        chunk._replace(start=chunk.start + offset)
        for chunk, offset in zip(chunks, offsets)
    ]
    return _Stripes(*map(np.concatenate, zip(*shifted))) if chunks else None


def _aggregate_pairs(
    stripes: _Stripes, rows: np.ndarray, min_common: int, kinds: ItemRanges
) -> Pairs:
    """Aggregate stripes into pair totals, keeping the pairs that can still reach `min_common`.

    A pair is complete if its item has no contributions outside these stripes.
    """
    items, first_indices, item_codes, stripe_count = np.unique_all(stripes.item[rows])
    unseen_count = stripes.reach[rows[first_indices]] - stripe_count
    length = stripes.length[rows]
    partner_rows = ranges(stripes.start[rows], length)
    products = np.repeat(stripes.value[rows].astype(np.int64), length)
    products *= stripes.partner_values[partner_rows]
    totals = aggregate_by_pair(
        np.repeat(item_codes, length), stripes.partners[partner_rows], products
    )
    candidate_rows = np.flatnonzero(
        totals.counts + unseen_count[totals.left] >= min_common
    )
    item = items[totals.left[candidate_rows]]
    partner = totals.right[candidate_rows].astype(np.int32)
    item_range = kinds.of(item)
    partner_range = kinds.of(partner)
    pairs = {
        "item": item,
        "partner": partner,
        "common_users": totals.counts[candidate_rows],
        "product_sum": totals.sums[candidate_rows].astype(np.int64),
        "is_complete": unseen_count[totals.left[candidate_rows]] == 0,
        "norms": kinds.norm[item_range] * kinds.norm[partner_range],
        "serves_item": kinds.is_candidate[partner_range],
        "serves_partner": kinds.is_candidate[item_range],
    }
    return _filter_pairs(pairs, pairs["serves_item"] | pairs["serves_partner"])


def _prune_to_top_n(chunks: list[Pairs], kinds: ItemRanges, n: int) -> Pairs:
    """Keep a pair as a candidate for an item only if fewer than `n` pairs are known to outrank it.

    It is outranked by more similar pairs, and by tied pairs whose neighbour has a lower index in
    the same item range.
    """
    pairs = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    distance = -np.rint(pairs["product_sum"] / pairs["norms"] * TIE_SCALE)
    for source, target in _PAIR_DIRECTIONS:
        rows = np.flatnonzero(pairs[f"serves_{source}"])
        rows = rows[
            np.lexsort([pairs[target][rows], distance[rows], pairs[source][rows]])
        ]
        positions = np.arange(len(rows))
        is_group_start = np.zeros(len(rows), bool)
        group_starts = []
        for column in (
            pairs[source][rows],
            distance[rows],
            kinds.of(pairs[target][rows]),
        ):
            is_group_start[1:] |= column[1:] != column[:-1]
            group_starts.append(np.maximum.accumulate(positions * is_group_start))
        source_start, tie_start, range_start = group_starts
        pairs[f"serves_{source}"][rows] = (tie_start - source_start) + (
            positions - range_start
        ) < n
    return _filter_pairs(pairs, pairs["serves_item"] | pairs["serves_partner"])


def _filter_pairs(pairs: Pairs, mask: np.ndarray) -> Pairs:
    return {name: column[mask] for name, column in pairs.items()}
