"""Duplicate passage detection using repeated paths in a compacted de Bruijn graph.

Each k-gram of words is an edge from the node for its first `k - 1` words to the node for its last
`k - 1`, and a text is a walk along these edges. A node is a junction if the walks through it differ
in their incoming or outgoing edge. Joining junctions to walks splits the walks into the graph's
maximal nonbranching paths (Minkin, Pham and Medvedev, 2017) in one step, regardless of length.
Each edge lies on exactly one path, so the first visit to a path contains the first occurrence of
all its edges and every later visit is a duplicate.

Edges and nodes are 64-bit hashes. To guard against collisions, a visit counts as a duplicate only
if the words in its source span have the same SHA-256 digest as those of the first visit. Edges with
a unique anchor cannot repeat and are excluded from the graph.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.batches import from_lists, map_chunks, parent_indices
from reelrank.llm.corpus import KEY_COLUMNS, select_keyed_text, normalise_whitespace
from reelrank.llm.passages import (
    SPANS_SCHEMA,
    take_keys,
    find_duplicate_spans,
    merge_spans,
    shared_anchors,
)
from reelrank.llm.words import Words, combine, rolling_reduce
from reelrank.operators.joins import skew_join
from reelrank.scratch import Workspace, materialize

_WALKS_SCHEMA = pa.schema([*SPANS_SCHEMA, ("text", pa.string())])
_NODE_VISITS_SCHEMA = pa.schema(
    {
        "walk": pa.int64(),
        "step": pa.int32(),
        "node": pa.int64(),
        "edge_pair": pa.int64(),
    }
)
_SEGMENTS_SCHEMA = pa.schema(
    [*SPANS_SCHEMA, ("path", pa.int64()), ("text", pa.string())]
)
_NO_EDGE = 0


def repeated_spans(
    documents: DataFrame, k: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return the spans covered by word k-grams that also start earlier in the corpus.

    Spans may overlap; `passages.remove_spans` merges and removes them. A k-gram may duplicate
    another in the same document, even one it overlaps. Texts with fewer than `k` words, including
    null and empty texts, have no spans, and duplicate rows do not count as repeats of each other.
    """
    with Workspace(documents.sparkSession) as workspace:
        visits_df = path_visits(documents, workspace, k, anchor_words)
        return materialize(
            find_duplicate_spans(visits_df, "path", "digest"), "repeated-spans"
        )


def path_visits(
    documents: DataFrame, workspace: Workspace, k: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Return a span and `digest` per visit to a nonbranching `path`, keyed by its first edge."""
    if k < 2:
        raise ValueError("an edge needs at least two words")
    texts_df = select_keyed_text(documents)
    anchored_df = skew_join(
        texts_df, shared_anchors(texts_df, k, anchor_words, workspace), KEY_COLUMNS
    )
    walks_df = map_chunks(anchored_df, partial(_extract_walks, k), _WALKS_SCHEMA)
    walks_df = workspace.store(
        walks_df.withColumn("walk", F.monotonically_increasing_id()), "walks"
    )

    node_visits_df = map_chunks(
        walks_df.select("walk", "text"),
        partial(_extract_node_visits, k),
        _NODE_VISITS_SCHEMA,
    )
    junctions_df = (
        node_visits_df.groupBy("node")
        .agg((F.min("edge_pair") != F.max("edge_pair")).alias("branches"))
        .filter("branches")
    )
    split_points_df = (
        skew_join(
            node_visits_df,
            workspace.store(junctions_df, "junctions"),
            "node",
            "left_semi",
        )
        .groupBy("walk")
        .agg(F.collect_list("step").alias("stops"))
    )
    visits_df = map_chunks(
        walks_df.join(split_points_df, "walk", "left"),
        partial(_split_walks_at_junctions, k),
        _SEGMENTS_SCHEMA,
    )
    digest = F.unhex(F.sha2(normalise_whitespace(F.col("text")), 256))
    return workspace.store(
        visits_df.withColumn("digest", digest).drop("text"), "path-visits"
    )


def _extract_walks(k: int, chunk: pa.RecordBatch) -> dict:
    """Extract contiguous runs of edges that have a shared anchor."""
    words = Words(chunk["text"])
    anchors, bounds = from_lists(chunk["anchors"])
    starts, ends = (field.to_numpy() for field in anchors.flatten())
    rows, starts, last_nodes = merge_spans(parent_indices(bounds), starts, ends - k + 1)
    ends = last_nodes + k - 1
    row_offsets = words.bounds[rows]
    text = words.passages(row_offsets + starts, row_offsets + ends)
    return {**take_keys(chunk, rows), "start": starts, "end": ends, "text": text}


def _build_nodes_and_edges(
    words: Words, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node hashes, each node's outgoing edge and the bounds of each walk."""
    window_starts, bounds = words.windows(k - 1)
    nodes = rolling_reduce(words.hashes(), k - 1)[window_starts]
    out_edges = combine(nodes, np.roll(nodes, -1))
    out_edges[bounds[1:] - 1] = _NO_EDGE
    return nodes, out_edges, bounds


def _extract_node_visits(k: int, chunk: pa.RecordBatch) -> dict:
    """Return one row per node visit in each walk, with a hash of its incoming and outgoing edges."""
    nodes, out_edges, bounds = _build_nodes_and_edges(Words(chunk["text"]), k)
    rows = parent_indices(bounds)
    return {
        "walk": chunk["walk"].take(rows),
        "step": np.arange(len(nodes)) - bounds[rows],
        "node": nodes.view(np.int64),
        "edge_pair": combine(np.roll(out_edges, 1), out_edges).view(np.int64),
    }


def _split_walks_at_junctions(k: int, chunk: pa.RecordBatch) -> dict:
    """Split each walk into segments at the junction positions listed in `stops`."""
    words = Words(chunk["text"])
    _, out_edges, bounds = _build_nodes_and_edges(words, k)
    split_points, split_bounds = from_lists(chunk["stops"])
    junctions = bounds[parent_indices(split_bounds)] + split_points.to_numpy()
    is_boundary = np.zeros(len(out_edges), bool)
    is_boundary[np.concatenate([bounds[:-1], bounds[1:] - 1, junctions])] = True

    boundaries = np.flatnonzero(is_boundary)
    walk_indices = parent_indices(bounds)
    is_same_walk = walk_indices[boundaries[:-1]] == walk_indices[boundaries[1:]]
    first_nodes = boundaries[:-1][is_same_walk]
    last_nodes = boundaries[1:][is_same_walk]
    rows = walk_indices[first_nodes]
    starts = first_nodes - bounds[rows]
    ends = last_nodes - bounds[rows] + k - 1
    walk_offsets = chunk["start"].to_numpy()[rows]
    return {
        **take_keys(chunk, rows),
        "start": walk_offsets + starts,
        "end": walk_offsets + ends,
        "path": out_edges[first_nodes].view(np.int64),
        "text": words.passages(words.bounds[rows] + starts, words.bounds[rows] + ends),
    }
