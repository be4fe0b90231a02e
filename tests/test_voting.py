"""Tests for the voting operator's shuffle size, skew and serialization, using synthetic ballots."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.functions.arrays import (
    deflate_doubles,
    deflate_texts,
    inflate_doubles,
    inflate_texts,
)
from reelrank.operators.totals import count_by
from reelrank.operators.voting import top_n_by_votes, build_neighbour_ballots
from reelrank.scratch import materialize
from tests.support import assert_rows_equal, max_task_shuffle_rows, task_totals

LINK_COUNT = 20_000


def make_voting_inputs(spark, item_expr):
    """Build ballots and users with 10 interactions per user and 20 neighbours per movie."""
    interactions = spark.range(LINK_COUNT).selectExpr(
        "string(id div 10) user_id", f"string({item_expr}) item_id"
    )
    neighbours = spark.range(20_000).selectExpr(
        "string(id div 20) item_id",
        "string(pmod(hash(id), 1000)) partner_id",
        "3 + id % 7 weight",
    )
    users = materialize(count_by(interactions, "user_id", "basket_size"), "users")
    return build_neighbour_ballots(interactions, neighbours, F.lit(True)), users


def test_shuffle_bytes_per_vote_stay_low_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    monkeypatch.setattr("reelrank.operators.voting.BALLOTS_PER_BLOCK", 1000)
    ballots, users = make_voting_inputs(spark, "pmod(xxhash64(id), 1000)")
    with task_totals(spark) as metrics:
        assert len(top_n_by_votes(ballots, users, 5).toArrow()) == LINK_COUNT // 2
    assert metrics["shuffleWriteBytes"] / (20 * LINK_COUNT) < 4


def test_skewed_item_join_is_distributed_across_tasks(spark, monkeypatch):
    ballots, users = make_voting_inputs(
        spark, "if(id % 2 = 0, 0, pmod(xxhash64(id), 1000))"
    )
    expected = top_n_by_votes(ballots, users, 5, heavy_basket=0).toArrow()
    monkeypatch.setattr("reelrank.operators.spread.ROWS_PER_TASK", 2000)
    result = top_n_by_votes(ballots, users, 5)
    assert (
        0
        < max_task_shuffle_rows(spark, lambda: assert_rows_equal(result, expected))
        < LINK_COUNT / 4
    )


@pytest.mark.parametrize(
    "texts", [[], [""], ["1", "01", "1 ", "", "\0", "\U0001f3ac", "x" * 300]]
)
def test_text_compression_round_trip(texts):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert inflate_texts(deflate_texts(sliced)).to_pylist() == texts


@pytest.mark.parametrize("values", [[], [0.0], [-0.0, 1 / 3, 5e-324, -np.inf, np.nan]])
def test_double_compression_round_trip(values):
    assert (
        inflate_doubles(deflate_doubles(values)).tobytes()
        == np.float64(values).tobytes()
    )
