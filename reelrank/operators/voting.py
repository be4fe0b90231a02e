"""Per-user top-N recommendations from weighted votes.

Many ballots reference the same slate, a short list of movies with their weights. Ballots are first
co-partitioned with their slate, then shuffled by user into blocks of bounded size as compressed
messages. A message stores each slate once, truncated to the prefix that its ballots vote for, so
the shuffle never carries more entries than there are votes, whatever the number of blocks. Within a
block, each user's votes are summed and their top N selected in one step. Only the votes of heavy
users are exploded into rows and distributed across tasks.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    Batches,
    lengths_to_bounds,
    deflate,
    deflate_doubles,
    deflate_texts,
    chunk_by_group,
    inflate,
    inflate_doubles,
    inflate_texts,
    ranges,
    aggregate_by_pair,
)
from reelrank.operators.cooccurrence import HEAVY_BASKET_THRESHOLD
from reelrank.operators.joins import skew_join
from reelrank.operators.ranking import top_n_per_group
from reelrank.operators.spread import KeyPartitioner, estimate_task_count
from reelrank.scratch import materialize

# Excludes a movie from a user's recommendations, regardless of its other votes.
EXCLUSION_WEIGHT = float("-inf")

BALLOTS_PER_BLOCK = 3_000_000
VOTES_AT_ONCE = 100_000

_POSITIONS_PER_BALLOT = 32
_WHOLE_SLATE = 2**31 - 1
_MESSAGES_SCHEMA = "block int, parcel array<binary>"
_RECOMMENDATIONS_SCHEMA = "user_id string, position int, item_id string, score double"


@dataclass(frozen=True)
class Ballots:
    """In each row of `cast`, a `user_id` votes for the first `length` movies of a `slate`.

    `slates` maps each `slate` name to its `items` and `weights` arrays.
    """

    cast: DataFrame
    slates: DataFrame

    def union(self, other: "Ballots") -> "Ballots":
        """Union two sets of ballots, prefixing slate names to avoid collisions."""

        def union_with_prefixes(*dfs: DataFrame) -> DataFrame:
            first, second = (
                df.withColumn("slate", F.concat(F.lit(prefix), "slate"))
                for prefix, df in zip("ab", dfs)
            )
            return first.unionByName(second)

        return Ballots(
            union_with_prefixes(self.cast, other.cast),
            union_with_prefixes(self.slates, other.slates),
        )


def build_neighbour_ballots(
    links: DataFrame, neighbours: DataFrame, is_seed: Column
) -> Ballots:
    """Build one ballot per link, excluding its movie and, if `is_seed`, voting for its neighbours.

    `neighbours` maps each `item_id` to a bounded number of `partner_id`s with their `weight`.
    `links` is read several times.
    """
    exclusions = (
        links.select("item_id")
        .distinct()
        .select("item_id", "item_id", F.lit(EXCLUSION_WEIGHT))
    )
    # Sorting by weight puts the exclusion first.
    votes = F.sort_array(F.collect_list(F.struct("weight", "partner_id")))
    slates = (
        neighbours.select("item_id", "partner_id", F.col("weight").cast("double"))
        .union(exclusions)
        .groupBy(F.col("item_id").alias("slate"))
        .agg(votes.partner_id.alias("items"), votes.weight.alias("weights"))
    )
    length = F.when(is_seed, _WHOLE_SLATE).otherwise(1).alias("length")
    return Ballots(
        links.select("user_id", F.col("item_id").alias("slate"), length), slates
    )


def build_chart_ballots(users: DataFrame, chart: DataFrame, n: int) -> Ballots:
    """Build ballots covering enough of a chart to find `n` movies outside each user's basket.

    `users` has `user_id` and `basket_size`. `chart` has each `item_id` with its 1-based rank in
    `place` and its `weight`.
    """
    page = (
        F.floor((F.col("place") - 1) / _POSITIONS_PER_BALLOT)
        .cast("string")
        .alias("slate")
    )
    votes = F.sort_array(F.collect_list(F.struct("place", "item_id", "weight")))
    pages = chart.groupBy(page).agg(
        votes.item_id.alias("items"), votes.weight.alias("weights")
    )

    depth = F.col("basket_size") + n
    required_pages = F.explode(
        F.sequence(F.lit(0), F.floor((depth - 1) / _POSITIONS_PER_BALLOT))
    )
    length = (depth - F.col("page") * _POSITIONS_PER_BALLOT).cast("int").alias("length")
    slate = F.col("page").cast("string").alias("slate")
    return Ballots(
        users.withColumn("page", required_pages).select("user_id", slate, length), pages
    )


def top_n_by_votes(
    ballots: Ballots,
    users: DataFrame,
    n: int,
    heavy_basket: int = HEAVY_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each user's top `n` movies by `score`, the sum of their vote weights.

    Ties are broken by ascending id. `users` has each `user_id` with a `basket_size` that is
    proportional to their number of ballots.
    """
    is_heavy = F.col("basket_size") > heavy_basket
    total_size, has_heavy_users = users.agg(
        F.zeroifnull(F.sum("basket_size")), F.bool_or(is_heavy)
    ).first()
    block_count = estimate_task_count(users.sparkSession, total_size, BALLOTS_PER_BLOCK)
    slates = materialize(ballots.slates, "slates")
    by_slate = KeyPartitioner(ballots.cast, "slate", total_size)
    if not has_heavy_users:
        return _score_by_block(ballots.cast, slates, by_slate, block_count, n)
    heavy_users = materialize(users.filter(is_heavy), "heavy-users")
    light_ballots, heavy_ballots = (
        skew_join(ballots.cast, heavy_users, "user_id", how) for how in ("anti", "semi")
    )
    light_top_n = _score_by_block(light_ballots, slates, by_slate, block_count, n)
    return light_top_n.unionByName(_score_by_vote(heavy_ballots, slates, n))


def _score_by_vote(ballots: DataFrame, slates: DataFrame, n: int) -> DataFrame:
    votes = F.slice(
        F.arrays_zip("items", "weights"), 1, F.least("length", F.size("items"))
    )
    scores = (
        skew_join(ballots, slates, "slate")
        .select("user_id", F.inline(votes).alias("item_id", "weight"))
        .groupBy("user_id", "item_id")
        .agg(F.sum("weight").alias("score"))
        .filter(F.col("score") > EXCLUSION_WEIGHT)
    )
    return top_n_per_group(scores, ["user_id"], [F.desc("score"), "item_id"], n)


def _score_by_block(
    ballots: DataFrame,
    slates: DataFrame,
    by_slate: KeyPartitioner,
    block_count: int,
    n: int,
) -> DataFrame:
    # Spark takes quadratic time to convert consecutive null arrays to Arrow, so use empty arrays.
    arrays = {name: F.coalesce(name, F.array()) for name in ("items", "weights")}
    block = F.pmod(F.hash("user_id"), F.lit(block_count))
    copartitioned = by_slate.deal_beside(ballots, slates).withColumns(
        {**arrays, "block": block}
    )
    blocks = copartitioned.mapInArrow(_pack_ballots, _MESSAGES_SCHEMA).repartitionById(
        block_count, "block"
    )
    return blocks.mapInArrow(
        partial(_compute_top_n, n, VOTES_AT_ONCE), _RECOMMENDATIONS_SCHEMA
    )


class _BallotMessage(NamedTuple):
    """Slates and their ballots in columnar form.

    Each slate has a `name`, `size` entries in `items` and `weights`, and `voters` entries in
    `user_id` and `length`.
    """

    name: pa.Array
    size: np.ndarray
    voters: np.ndarray
    items: pa.Array
    weights: np.ndarray
    user_id: pa.Array
    length: np.ndarray


_TEXTS = (deflate_texts, inflate_texts)
_DOUBLES = (deflate_doubles, inflate_doubles)
_INTEGER_CODEC = (deflate, inflate)
_CODECS = _BallotMessage(
    _TEXTS, _INTEGER_CODEC, _INTEGER_CODEC, _TEXTS, _DOUBLES, _TEXTS, _INTEGER_CODEC
)


def _pack_ballots(batches: Batches) -> Batches:
    ballots, slates = [], []
    for batch in batches:
        is_ballot = batch["length"].is_valid()
        ballots.append(
            batch.select(["block", "user_id", "slate", "length"]).filter(is_ballot)
        )
        slates.append(
            batch.select(["slate", "items", "weights"]).filter(pc.invert(is_ballot))
        )
    if not any(map(len, slates)):
        return
    ballots = pa.concat_batches(ballots)
    slates = pa.concat_batches(slates).sort_by("slate")
    slate_idx = pc.index_in(ballots["slate"], slates["slate"])
    ballots = ballots.drop_columns("slate").filter(slate_idx.is_valid())
    slate_idx = slate_idx.drop_null().to_numpy()

    items = slates["items"].flatten()
    weights = slates["weights"].flatten().to_numpy()
    slate_sizes = slates["items"].value_lengths().to_numpy()
    offsets = lengths_to_bounds(slate_sizes)
    lengths = np.minimum(slate_sizes[slate_idx], ballots["length"].to_numpy())
    block_ids = ballots["block"].to_numpy()
    # Sort the longest ballot first within each block and slate.
    order = np.lexsort((-lengths, slate_idx, block_ids))
    for rows in filter(
        len, np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1)
    ):
        used_slates, first_idx, voter_counts = np.unique(
            slate_idx[rows], return_index=True, return_counts=True
        )
        max_lengths = lengths[rows[first_idx]]
        vote_idx = ranges(offsets[used_slates], max_lengths)
        slate_columns = (
            slates["slate"].take(used_slates),
            max_lengths,
            voter_counts,
            items.take(vote_idx),
            weights[vote_idx],
        )
        message = _BallotMessage(
            *slate_columns, ballots["user_id"].take(rows), lengths[rows]
        )
        payload = [encode(column) for (encode, _), column in zip(_CODECS, message)]
        yield pa.record_batch({"block": block_ids[rows[:1]], "parcel": [payload]})


def _unpack_ballots(payloads: list[list[bytes]]) -> _BallotMessage:
    """Decode and concatenate payloads into one message, in which a slate may appear repeatedly."""
    columns = []
    for (_, decode), chunks in zip(_CODECS, zip(*payloads)):
        concat = pa.concat_arrays if decode is inflate_texts else np.concatenate
        columns.append(concat(list(map(decode, chunks))))
    return _BallotMessage(*columns)


def _compute_top_n(n: int, at_once: int, batches: Batches) -> Batches:
    payloads = [payload for batch in batches for payload in batch["parcel"].to_pylist()]
    if not payloads:
        return
    message = _unpack_ballots(payloads)
    slate_idx = np.repeat(np.arange(len(message.voters)), message.voters)
    users = message.user_id.dictionary_encode()
    items = message.items.dictionary_encode()
    item_order = pc.sort_indices(items.dictionary).to_numpy()
    user_codes = users.indices.to_numpy()
    item_codes = np.argsort(item_order).astype(np.int32)[items.indices.to_numpy()]
    offsets = lengths_to_bounds(message.size)
    lengths = message.length
    weights = message.weights
    # Sum votes in slate-name order so that floating-point results do not depend on shuffle order.
    order = np.argsort(
        user_codes.astype(np.uint64) << 32 | pc.rank(message.name).to_numpy()[slate_idx]
    )
    for rows in chunk_by_group(order, user_codes, lengths, at_once):
        vote_idx = ranges(offsets[slate_idx[rows]], lengths[rows])
        totals = aggregate_by_pair(
            np.repeat(user_codes[rows], lengths[rows]),
            item_codes[vote_idx],
            weights[vote_idx],
        )
        # The sort is stable, so tied scores stay in item id order.
        ranked_idx = np.lexsort((-totals.sums, totals.left))
        positions = np.arange(1, len(ranked_idx) + 1) - np.searchsorted(
            totals.left, totals.left
        )
        is_top_n = (positions <= n) & (totals.sums[ranked_idx] > EXCLUSION_WEIGHT)
        top_idx = ranked_idx[is_top_n]
        yield pa.record_batch(
            {
                "user_id": users.dictionary.take(totals.left[top_idx]),
                "position": positions[is_top_n].astype(np.int32),
                "item_id": items.dictionary.take(item_order[totals.right[top_idx]]),
                "score": totals.sums[top_idx],
            }
        )
