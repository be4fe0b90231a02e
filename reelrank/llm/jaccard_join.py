"""A Jaccard self-join on word shingles, with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Rows with identical shingle sets are deduplicated, so exact duplicates add no further work.
2. Sets that share a band of their MinHash signatures are candidates. The full list of candidate
   pairs is never materialized. Each set is assigned to one size-bounded block based on its
   largest LSH bucket, and two blocks form a tile if they share a bucket. Every candidate pair
   therefore belongs to exactly one tile, and a large group of near-duplicates spans many tiles.
3. Within a tile, signatures are compared incrementally, and a pair is pruned once the posterior
   probability that it reaches the threshold falls below the tolerance. The remaining pairs are
   verified by computing their exact Jaccard similarity.
4. Each tile emits only a link count per set and one edge towards its local cluster. Spark then
   computes connected components from these edges.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.batches import (
    Batches,
    from_binary,
    from_lists,
    map_batches,
    map_chunks,
    limit_batch_size,
    to_binary,
    to_lists,
)
from reelrank.llm.corpus import (
    KEY_COLUMNS,
    document_id,
    select_keyed_text,
    pack_fields,
    unpack_fields,
)
from reelrank.llm.minhash import SimilarityConfig, band_keys, exact_jaccard, prune_pairs
from reelrank.operators.graphs import find_connected_components
from reelrank.operators.joins import skew_join, generate_tiled_pairs
from reelrank.scratch import Workspace, materialize

# Fixed overhead added to each set's shingle count, which also bounds the number of sets per block.
_SET_WEIGHT = 300

_LABEL_FIELDS = dict.fromkeys([*KEY_COLUMNS, "doc_id"], pa.int64())
_SKETCHES_SCHEMA = pa.schema(
    {
        **_LABEL_FIELDS,
        "content": pa.binary(),
        "n_shingles": pa.int64(),
        "buckets": pa.list_(pa.int64()),
    }
)
_MEMBER_LABEL_FIELDS = dict.fromkeys(["block", "set_id", "copies"], pa.int64())
_MEMBERS_SCHEMA = pa.schema(
    {**_MEMBER_LABEL_FIELDS, "signature": pa.binary(), "shingles": pa.binary()}
)
_LINKS_SCHEMA = pa.schema(dict.fromkeys(["set_id", "n_links", "lowest"], pa.int64()))


def similarity_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 400_000,
) -> DataFrame:
    """Assign each row of `documents` to a near-duplicate cluster.

    Returns one row per input row with `KEY_COLUMNS`, `doc_id`, `class_id`, `n_links` and
    `is_first`. `n_links` counts the other similar rows, including exact duplicates and repeated
    rows. A cluster is a connected component of these links. Its `class_id` is the id of its first
    document, which is null only if all its ids are null. Texts shorter than the shingle size match
    only if their words are identical, so null and empty texts form one cluster. `block_weight` is
    the approximate number of shingles per block.
    """
    spark = documents.sparkSession
    with limit_batch_size(spark), Workspace(spark) as workspace:
        keyed_texts = select_keyed_text(documents, document_id())
        sketches = map_chunks(
            keyed_texts, partial(_compute_sketches, similarity), _SKETCHES_SCHEMA
        )
        sketches = workspace.store(sketches, "sketches")
        shingle_sets = workspace.store(_deduplicate_sets(sketches), "shingle-sets")
        candidates = workspace.store(
            _assign_blocks(shingle_sets, block_weight, workspace), "candidates"
        )

        candidate_texts = skew_join(
            select_keyed_text(documents), candidates.drop("buckets"), KEY_COLUMNS
        )
        members = map_chunks(
            candidate_texts.dropDuplicates(["set_id"]),
            partial(_build_members, similarity),
            _MEMBERS_SCHEMA,
        )
        tiles = _build_tiles(candidates, workspace.store(members, "block-members"))
        links = workspace.store(
            map_batches(tiles, partial(_join_tiles, similarity), _LINKS_SCHEMA), "links"
        )
        clusters = _assign_clusters(shingle_sets, links)
        assignments = skew_join(sketches, clusters, "content").select(
            *_LABEL_FIELDS,
            F.col("class.doc_id").alias("class_id"),
            "n_links",
            (F.struct(*_LABEL_FIELDS) == F.col("class")).alias("is_first"),
        )
        return materialize(assignments, "similarity-classes")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row for the first document in each cluster, treating null text as empty."""
    canonical_keys = (
        similarity_classes(documents, similarity)
        .filter("is_first")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    dedup_window = Window.partitionBy(*KEY_COLUMNS).orderBy(F.to_json("fields"))
    return unpack_fields(
        select_keyed_text(documents, pack_fields())
        .withColumn("turn", F.row_number().over(dedup_window))
        .filter(F.col("turn") == 1)
        .join(canonical_keys, list(KEY_COLUMNS), "left_semi")
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.groupBy("content", "n_shingles")
        .agg(
            F.min(F.struct(*_LABEL_FIELDS)).alias("first"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _assign_blocks(
    shingle_sets: DataFrame, block_weight: int, workspace: Workspace
) -> DataFrame:
    """Return the sets that share an LSH bucket, with their shared `buckets` and assigned `block`."""
    set_buckets = shingle_sets.select("set_id", F.explode("buckets").alias("bucket"))
    shared_buckets = set_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    candidates = (
        skew_join(set_buckets, shared_buckets, "bucket")
        .groupBy("set_id")
        .agg(
            F.max(F.struct("count", "bucket"))["bucket"].alias("home"),
            F.collect_set("bucket").alias("buckets"),
        )
        .join(
            shingle_sets.select("set_id", "first.*", "copies", "n_shingles"), "set_id"
        )
    )
    candidates = workspace.store(candidates, "placed-sets")
    block_counts = candidates.groupBy("home").agg(
        F.ceil(F.sum(F.col("n_shingles") + _SET_WEIGHT) / block_weight).alias("parts")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64(*KEY_COLUMNS), F.col("parts")))
    return skew_join(candidates, block_counts, "home").select(
        *KEY_COLUMNS, block_id.alias("block"), "set_id", "copies", "buckets"
    )


def _build_tiles(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Build one tile per block, and one per block pair from the `members` in their shared buckets.

    The first `n_left` members of a tile are compared with the rest. If `n_left` is 0, all members
    are compared with each other.
    """
    blocks = members.groupBy("block").agg(
        F.collect_list(F.struct("set_id", "copies", "signature", "shingles")).alias(
            "members"
        )
    )
    bucket_blocks = (
        candidates.select(F.explode("buckets").alias("bucket"), "block", "set_id")
        .groupBy("bucket", "block")
        .agg(F.collect_list("set_id").alias("sets"))
    )

    def collect_distinct_ids(sets_col: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(sets_col))).alias(sets_col)

    def join_members(tiles: DataFrame, side: str) -> DataFrame:
        block_col = f"block_{side}"
        sets_col = f"sets_{side}"
        tile_members = F.filter(
            "members", lambda member: F.array_contains(sets_col, member["set_id"])
        )
        joined = skew_join(
            tiles, blocks.withColumnRenamed("block", block_col), block_col
        )
        return joined.withColumn(sets_col, tile_members).drop("members")

    by_block_pair = generate_tiled_pairs(bucket_blocks, "bucket", "block").groupBy(
        "block_a", "block_b"
    )
    cross_block_tiles = by_block_pair.agg(
        collect_distinct_ids("sets_a"), collect_distinct_ids("sets_b")
    )
    return (
        join_members(join_members(cross_block_tiles, "a"), "b")
        .repartition("block_a", "block_b")
        .select(
            F.concat("sets_a", "sets_b").alias("members"),
            F.size("sets_a").alias("n_left"),
        )
        .unionByName(blocks.select("members", F.lit(0).alias("n_left")))
    )


def _assign_clusters(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Map each `content` hash to its cluster's first document (`class`) and per-row link count."""
    edges = links.select(F.col("set_id").alias("high"), F.col("lowest").alias("low"))
    components = find_connected_components(edges.filter(F.col("high") != F.col("low")))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    clustered = (
        shingle_sets.join(
            components.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        .join(link_counts, "set_id", "left")
        .select(
            "content",
            "first",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        )
    )
    return skew_join(
        clustered, clustered.groupBy("root").agg(F.min("first").alias("class")), "root"
    )


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingles, bounds = similarity.shingle_sets(chunk["text"])
    buckets = band_keys(
        similarity.signatures(shingles, bounds), similarity.band_width()
    )
    return {
        **{name: chunk[name] for name in _LABEL_FIELDS},
        "content": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, bounds[1:-1])
        ],
        "n_shingles": np.diff(bounds),
        "buckets": to_lists(buckets.ravel().view(np.int64), _row_bounds(buckets)),
    }


def _build_members(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingles, bounds = similarity.shingle_sets(chunk["text"])
    signatures = similarity.signatures(shingles, bounds)
    return {
        **{name: chunk[name] for name in _MEMBER_LABEL_FIELDS},
        "signature": to_binary(signatures.ravel(), _row_bounds(signatures)),
        "shingles": to_binary(shingles, bounds),
    }


def _row_bounds(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1) * matrix.shape[1]


def _join_tiles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    band_width = similarity.band_width()
    required_matches = similarity.required_matches()
    for batch in batches:
        members, tile_bounds = from_lists(batch["members"])
        set_ids, row_counts = (
            members.field(name).to_numpy() for name in ("set_id", "copies")
        )
        shingles, set_bounds = from_binary(members.field("shingles"), np.uint64)
        signatures, _ = from_binary(members.field("signature"), np.uint32)
        signatures = signatures.reshape(-1, similarity.n_hashes)
        buckets = band_keys(signatures, band_width)

        n_links = np.zeros_like(row_counts)
        min_labels = set_ids.copy()
        for (start, end), n_left in zip(
            pairwise(tile_bounds), batch["n_left"].to_pylist()
        ):
            tile = slice(start, end)
            bounds = set_bounds[start : end + 1]
            pairs = prune_pairs(
                signatures[tile],
                _find_candidate_pairs(buckets[tile], n_left),
                required_matches,
            )
            if len(pairs):
                scores = exact_jaccard(
                    shingles[bounds[0] : bounds[-1]], bounds - bounds[0], pairs
                )
                left, right = pairs[scores >= similarity.threshold].T
                np.add.at(n_links[tile], left, row_counts[tile][right])
                np.add.at(n_links[tile], right, row_counts[tile][left])
                _propagate_min_labels(min_labels[tile], left, right)
        has_links = n_links > 0
        yield pa.record_batch(
            [set_ids[has_links], n_links[has_links], min_labels[has_links]],
            schema=_LINKS_SCHEMA,
        )


def _find_candidate_pairs(buckets: np.ndarray, n_left: int) -> np.ndarray:
    """Return the index pairs of tile members that share an LSH bucket.

    If `n_left` is non-zero, only pairs between the first `n_left` members and the rest qualify.
    """
    left = buckets[: n_left or None]
    right = buckets[n_left:]
    shares_bucket = (left.T[:, :, None] == right.T[:, None, :].copy()).any(axis=0)
    return np.argwhere(shares_bucket if n_left else np.triu(shares_bucket, 1)) + [
        0,
        n_left,
    ]


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Set each label, in place, to the minimum label in its connected component."""
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
