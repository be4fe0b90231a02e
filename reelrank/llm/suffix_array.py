"""Detect long duplicate passages with a sparse suffix array.

Only suffixes at minimiser positions are indexed, each truncated to the words its windows cover.
Spark partitions the suffixes by anchor. Each task sorts them to get the longest common prefix
(LCP) of adjacent suffixes, then sorts their reversed left contexts to get the match length to the
left. Two suffixes share a window if their left and right matches together cover it. Matches are
transitive across adjacent rows, so this finds every earlier occurrence, not just the adjacent one
in sort order.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import rebatch_by_key
from reelrank.llm.batches import (
    Batches,
    from_lists,
    map_batches,
    map_chunks,
    parent_indices,
    limit_batch_size,
)
from reelrank.llm.corpus import KEY_COLUMNS, WHITESPACE_PATTERN, select_keyed_text
from reelrank.llm.passages import (
    SPANS_SCHEMA,
    take_keys,
    find_duplicate_spans,
    shared_anchors,
)
from reelrank.llm.words import Words, combine
from reelrank.operators.joins import skew_join
from reelrank.scratch import Workspace, materialize

_SUFFIXES_SCHEMA = pa.schema(
    [
        *SPANS_SCHEMA,
        ("anchor", pa.int64()),
        ("position", pa.int32()),
        ("copies", pa.int64()),
        ("context", pa.string()),
    ]
)
_NO_WORD = -1


def repeated_spans(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int = 10,
    task_suffixes: int = 20_000,
) -> DataFrame:
    """Return spans of at least `min_words` words that exactly duplicate an earlier passage.

    Spans may overlap; `passages.remove_spans` merges and removes them. The earlier passage may be
    in the same document. Null texts, empty texts and texts shorter than `min_words` produce no
    spans, and duplicate input rows do not match each other.

    Anchors with more than `task_suffixes` suffixes are hot keys, too large for a single task.
    Their suffixes are exploded into windows and compared by digest, which gives the same result.
    """
    spark = documents.sparkSession
    texts = select_keyed_text(documents)
    with limit_batch_size(spark), Workspace(spark) as workspace:
        fields = ("anchor", "position", "copies")
        anchors = shared_anchors(texts, min_words, anchor_words, workspace, *fields)
        suffixes = map_chunks(
            skew_join(texts, anchors, KEY_COLUMNS), _extract_suffixes, _SUFFIXES_SCHEMA
        )
        suffixes = workspace.store(suffixes, "sparse-suffixes")

        intra_doc_spans = suffixes.filter(F.col("context").isNull()).select(
            SPANS_SCHEMA.names
        )
        suffixes, is_hot_key = (
            suffixes.dropna(subset="context"),
            F.col("copies") > task_suffixes,
        )
        buckets = (
            suffixes.filter(~is_hot_key)
            .repartition("anchor")
            .sortWithinPartitions("anchor", *KEY_COLUMNS, "position")
        )
        spans = map_batches(buckets, partial(_match_buckets, min_words), SPANS_SCHEMA)
        hot_key_spans = find_duplicate_spans(
            _explode_windows(suffixes.filter(is_hot_key), min_words), "digest"
        )
        return materialize(
            spans.unionByName(hot_key_spans).unionByName(intra_doc_spans),
            "repeated-spans",
        )


class _SortedContexts:
    """The sort ranks and LCP array of a matrix with one sequence of word ids per row."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(rows.view(f"S{rows.strides[0]}").ravel())
        sorted_rows = rows[order]
        prefix_mask = np.logical_and.accumulate(
            sorted_rows[1:] == sorted_rows[:-1], axis=1
        )
        self._matches = np.append(0, prefix_mask.sum(axis=1))
        self._places = np.argsort(order)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a class id per row, shared by rows whose first `prefix_length` words match."""
        return np.cumsum(self._matches < prefix_length)[self._places]


def _extract_suffixes(chunk: pa.RecordBatch) -> dict:
    """Extract each anchor's `context`, or null if it already occurred in the same text.

    Periodic text has an anchor in every repetition, and only the first needs to be sorted.
    """
    words = Words(chunk["text"])
    anchors, bounds = from_lists(chunk["anchors"])
    rows = parent_indices(bounds)
    anchors = anchors.take(np.lexsort([anchors.field("start"), rows]))
    fields = dict(zip(anchors.type.names, anchors.flatten()))
    start, end = (
        words.bounds[rows] + fields[name].to_numpy() for name in ("start", "end")
    )
    hashes = words.hash_bytes(words.starts[start], words.ends[end - 1])
    _, unique_indices = np.unique(
        combine(hashes, rows.view(np.uint64)), return_index=True
    )
    context_indices = np.ma.masked_all(len(rows), np.int64)
    context_indices[unique_indices] = np.arange(len(unique_indices))
    contexts = words.passages(start[unique_indices], end[unique_indices]).take(
        pa.array(context_indices)
    )
    return {**take_keys(chunk, rows), **fields, "context": contexts}


def _match_buckets(window: int, batches: Batches) -> Batches:
    for suffixes in rebatch_by_key(batches, "anchor"):
        yield pa.RecordBatch.from_pydict(
            _extend_matches(window, suffixes), SPANS_SCHEMA
        )


def _extend_matches(window: int, suffixes: pa.RecordBatch) -> dict:
    """Extend matches with earlier suffixes both ways; return spans of at least `window` words."""
    words, bounds = from_lists(pc.ascii_split_whitespace(suffixes["context"]))
    word_ids = words.dictionary_encode().indices.to_numpy()
    start, position, end = (
        suffixes[name].to_numpy() for name in ("start", "position", "end")
    )
    n_before = position - start
    n_after = end - position
    anchor_indices = (bounds[:-1] + n_before)[:, None]
    offsets = np.arange(window)

    def sort_contexts(indices: np.ndarray, lengths: np.ndarray) -> _SortedContexts:
        in_bounds = offsets < lengths[:, None]
        return _SortedContexts(
            np.where(in_bounds, word_ids.take(indices, mode="clip"), _NO_WORD)
        )

    right = sort_contexts(anchor_indices + offsets, n_after)
    left = sort_contexts(anchor_indices - 1 - offsets, n_before)
    locations = np.column_stack(
        [*(suffixes[name].to_numpy() for name in KEY_COLUMNS), position]
    )
    left_extent = np.zeros_like(position)
    right_extent = np.zeros_like(position)
    for n_left in range(n_before.max() + 1):
        rows = np.flatnonzero((n_before >= n_left) & (n_after >= window - n_left))
        classes = (
            right.classes(window - n_left)[rows] << 32 | left.classes(n_left)[rows]
        )
        _, first_indices, inverse = np.unique(
            classes, return_index=True, return_inverse=True
        )
        duplicates = rows[
            (locations[rows] != locations[rows[first_indices[inverse]]]).any(axis=1)
        ]
        left_extent[duplicates] = n_left
        right_extent[duplicates] = np.maximum(right_extent[duplicates], window - n_left)

    rows = np.flatnonzero(right_extent)
    return {
        **take_keys(suffixes, rows),
        "start": (position - left_extent)[rows],
        "end": (position + right_extent)[rows],
    }


def _explode_windows(suffixes: DataFrame, window: int) -> DataFrame:
    offset = F.col("offset")
    window_text = F.array_join(F.slice("words", offset + 1, window), " ")
    return (
        suffixes.withColumn("words", F.split("context", f"{WHITESPACE_PATTERN}+"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
        .select(
            *KEY_COLUMNS,
            (F.col("start") + offset).alias("start"),
            (F.col("start") + offset + window).alias("end"),
            F.unhex(F.sha2(window_text, 256)).alias("digest"),
        )
    )
