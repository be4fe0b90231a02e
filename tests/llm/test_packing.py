"""Tests that sequence packing preserves all tokens, respects capacity and packs efficiently."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from reelrank.llm.packing_plan import best_fit, plan_bins, round_up_in_groups
from tests.support import assert_rows_equal

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint, turn string, offset string"


def count_bins(plan):
    return sum(bins.count for bins in plan)


def assert_gapless(packed_rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 100), st.integers(1, 20) | st.integers(1, 10**11))
)
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for bins in plan_bins(histogram, 100, n_groups=8, small_share=0.125):
        assert 100 - sum(bins.lengths) == bins.free >= 0 and bins.count > 0
        for length in bins.lengths:
            assigned_counts[length] += bins.count
    assert assigned_counts == Counter(histogram)


def test_rounds_lengths_up_in_equal_sized_groups():
    sizes, demands = round_up_in_groups({10: 1, 11: 2, 12: 1, 15: 7, 20: 1}, 4)
    assert (sizes.tolist(), demands.tolist()) == ([11, 15, 20], [3, 6, 3])


def test_plan_uses_fewer_bins_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_bins(best_fit([], histogram, 100)) == 1100
    assert count_bins(plan_bins(histogram, 100, n_groups=10, small_share=0.125)) == 900


def test_packs_all_rows_into_nearly_full_sequences_without_overlap(spark, as_if_large):
    rng = random.Random(1)
    lengths = [min(1 + int(rng.lognormvariate(6.5, 1.2)), 2048) for _ in range(15_000)]
    rows = [(n, 0, length, "kept", "replaced") for n, length in enumerate(lengths)]
    rows += [(None, None, 700, None, None)] * 5
    packed_rows = pack_pieces(spark.createDataFrame(rows, PIECES_SCHEMA)).collect()
    assert_rows_equal([row[:4] for row in packed_rows], [row[:4] for row in rows])
    assert (
        assert_gapless(packed_rows, 2048) <= 1.002 * sum(row[2] for row in rows) / 2048
    )


def test_splits_only_long_documents_and_preserves_tokens(spark):
    tokens_by_doc = {1: [1, 2, 3], 2: [4, 5, 6, 7], 3: [8] * 9, 4: []}
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes())
        for doc_id, ids in tokens_by_doc.items()
    ]
    encoded_df = spark.createDataFrame(
        [*rows, (None, None)], "doc_id bigint, token_ids binary"
    )
    packed_df = pack_pieces(split_into_pieces(encoded_df, capacity=4), capacity=4)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }

    def get_tokens(row):
        return np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ].tolist()

    assert {
        (row.doc_id, row.piece, row.start): get_tokens(row)
        for row in packed_df.collect()
    } == {
        (1, 0, 0): [1, 2, 3, 0],
        (2, 0, 0): [4, 5, 6, 7],
        (2, 1, 4): [0],
        (3, 0, 0): [8, 8, 8, 8],
        (3, 1, 4): [8, 8, 8, 8],
        (3, 2, 8): [8, 0],
        (4, 0, 0): [0],
        (None, 0, 0): [0],
    }
    assert len(sequences) == 6


def test_handles_empty_input(spark):
    assert pack_pieces(spark.createDataFrame([], PIECES_SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [None, 2049])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        pack_pieces(spark.createDataFrame([(1, 0, length, "", "")], PIECES_SCHEMA))
