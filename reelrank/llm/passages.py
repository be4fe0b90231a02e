"""Shared utilities for the two passage deduplication algorithms.

Both remove every word covered by a word window that also starts earlier in the corpus, using the
ordering defined in `corpus`. Both start from minimisers (Roberts et al., 2004): a window's anchor
is the short n-gram within it that has the smallest hash. Identical windows have identical anchors
and adjacent windows usually share one, so a small fraction of positions represents all windows
without missing any duplicates.

A span consists of a document's `KEY_COLUMNS` and a half-open word range [`start`, `end`).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelrank.llm.batches import (
    lengths_to_bounds,
    chunk_slices,
    from_lists,
    list_sums,
    map_chunks,
    parent_indices,
    ranges,
    run_bounds,
    to_binary,
    to_lists,
)
from reelrank.llm.corpus import KEY_COLUMNS
from reelrank.llm.words import Words, rolling_reduce
from reelrank.operators.joins import skew_join
from reelrank.scratch import Workspace

SPANS_SCHEMA = pa.schema(
    {**dict.fromkeys(KEY_COLUMNS, pa.int64()), "start": pa.int32(), "end": pa.int32()}
)

_ANCHORS_SCHEMA = pa.schema(
    [*SPANS_SCHEMA, ("anchor", pa.int64()), ("position", pa.int32())]
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(_SPAN_TYPE),
    }
)
_LOW_32_MASK = 0xFFFF_FFFF


def shared_anchors(
    texts: DataFrame,
    window: int,
    anchor_words: int,
    workspace: Workspace,
    *extra_fields: str,
) -> DataFrame:
    """Return each document's `anchors` that are shared by at least two windows in the corpus.

    Each entry has the `start` and `end` of the windows that selected the anchor, plus any requested
    `extra_fields`: `anchor` (its hash), `position` and `copies` (its occurrence count).
    """
    if not 1 <= anchor_words <= window:
        raise ValueError("anchor_words must lie between 1 and the length of a window")
    with Workspace(texts.sparkSession) as temp_workspace:
        anchors = map_chunks(
            texts, partial(_extract_anchors, window, anchor_words), _ANCHORS_SCHEMA
        )
        anchors = temp_workspace.store(anchors, "anchors")
        anchor_counts = anchors.groupBy("anchor").agg(F.count("*").alias("copies"))
        shared = (
            skew_join(anchors, anchor_counts.filter(F.col("copies") > 1), "anchor")
            .groupBy(*KEY_COLUMNS)
            .agg(
                F.collect_set(F.struct("start", "end", *extra_fields)).alias("anchors")
            )
        )
        return workspace.store(shared, "shared-anchors")


def find_duplicate_spans(spans: DataFrame, *content_columns: str) -> DataFrame:
    """Return the `spans` that duplicate an earlier span on `content_columns`."""
    location = F.struct(*KEY_COLUMNS, "start")
    first_occurrences = (
        spans.groupBy(*content_columns)
        .agg(F.min(location).alias("first"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return (
        skew_join(spans, first_occurrences, content_columns)
        .filter(location != F.col("first"))
        .select(*SPANS_SCHEMA.names)
    )


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the words covered by `spans` from the `text` of each `select_keyed_text` row.

    Adds `n_words` (before removal), `n_removed` and the merged `removed_spans`. Whitespace after a
    span is removed with it; the remaining text is preserved byte for byte.
    """
    by_document = spans.groupBy(*KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    # Mark as nondeterministic, or filter pushdown duplicates the UDF and reruns it in a second worker.
    remove_udf = F.arrow_udf(
        _remove_spans_from_batch, from_arrow_type(_REMOVAL_RESULT_TYPE)
    ).asNondeterministic()
    return (
        skew_join(texts, by_document, KEY_COLUMNS, "left")
        .withColumn("cut", remove_udf("text", "spans"))
        .drop("text", "spans")
        .select("*", "cut.*")
        .drop("cut")
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them sorted."""
    starts = np.sort(rows << 32 | starts)
    ends = np.sort(rows << 32 | ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] >> 32,
        starts[is_new_span] & _LOW_32_MASK,
        ends[np.roll(is_new_span, -1)] & _LOW_32_MASK,
    )


def take_keys(chunk: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    """Return the `KEY_COLUMNS` for the given `rows` of a batch."""
    return {name: chunk[name].take(rows) for name in KEY_COLUMNS}


def _extract_anchors(window: int, anchor_words: int, chunk: pa.RecordBatch) -> dict:
    words = Words(chunk["text"])
    ngram_hashes = rolling_reduce(words.hashes(), anchor_words)
    # Pack the position into the low 32 bits so the minimum identifies the leftmost smallest hash.
    packed = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    window_starts, bounds = words.windows(window)
    anchor_positions = (
        rolling_reduce(packed, window - anchor_words + 1, np.minimum)[
            window_starts
        ].view(np.int64)
        & _LOW_32_MASK
    )

    runs = run_bounds(anchor_positions)
    first_in_run = runs[:-1]
    last_in_run = runs[1:] - 1
    rows = parent_indices(bounds)[first_in_run]
    doc_offsets = words.bounds[rows]
    return {
        **take_keys(chunk, rows),
        "start": window_starts[first_in_run] - doc_offsets,
        "end": window_starts[last_in_run] + window - doc_offsets,
        "anchor": ngram_hashes[anchor_positions[first_in_run]].view(np.int64),
        "position": anchor_positions[first_in_run] - doc_offsets,
    }


def _remove_spans_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [
        _remove_spans_from_chunk(texts[rows], spans[rows])
        for rows in chunk_slices(texts)
    ]
    return pa.chunked_array(chunks, _REMOVAL_RESULT_TYPE).combine_chunks()


def _remove_spans_from_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    spans, bounds = from_lists(spans)
    rows, starts, ends = merge_spans(
        parent_indices(bounds), *(column.to_numpy() for column in spans.flatten())
    )
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    doc_offsets = words.bounds[rows]

    text_ends = words.byte_bounds[1:] - 1
    byte_starts = words.starts[doc_offsets + starts]
    byte_ends = np.minimum(
        np.append(words.starts, text_ends[-1])[doc_offsets + ends], text_ends[rows]
    )
    keep_mask = np.ones(words.byte_bounds[-1], bool)
    keep_mask[text_ends] = False
    keep_mask[ranges(byte_starts, byte_ends - byte_starts)] = False
    output_lengths = (
        np.diff(words.byte_bounds) - 1 - list_sums(byte_ends - byte_starts, bounds)
    )

    merged = [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
    columns = [
        to_binary(
            words.data[: len(keep_mask)][keep_mask], lengths_to_bounds(output_lengths)
        ).view(pa.string()),
        words.counts(),
        list_sums(ends - starts, bounds),
        to_lists(pa.StructArray.from_arrays(merged, type=_SPAN_TYPE), bounds),
    ]
    return pa.StructArray.from_arrays(columns, type=_REMOVAL_RESULT_TYPE)
