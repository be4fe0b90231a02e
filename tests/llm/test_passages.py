"""Tests for suffix array and de Bruijn passage deduplication against a brute-force reference."""

from functools import partial

import pytest

from reelrank.llm import de_bruijn, suffix_array
from reelrank.llm.corpus import document_id, select_keyed_text
from reelrank.llm.passages import remove_spans
from reelrank.scratch import Workspace
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    reference_deduplicate_passages,
    split_words,
)
from tests.support import assert_rows_equal

SEARCH_IMPLEMENTATIONS = {
    "suffix_array": suffix_array.repeated_spans,
    "crowded_suffix_array": partial(suffix_array.repeated_spans, task_suffixes=3),
    "de_bruijn": de_bruijn.repeated_spans,
}


@pytest.fixture(params=SEARCH_IMPLEMENTATIONS)
def search(request):
    return SEARCH_IMPLEMENTATIONS[request.param]


def cut(spark, rows, search, *search_args):
    documents_df = make_documents(spark, rows)
    return remove_spans(
        select_keyed_text(documents_df, document_id()),
        search(documents_df, *search_args),
    ).collect()


def assert_matches_reference(spark, rows, search, window, anchor_words):
    actual = cut(spark, rows, search, window, anchor_words)
    assert_rows_equal(
        [
            (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
            for row in actual
        ],
        [
            (doc_id, n_words, n_words - len(retained_words), " ".join(retained_words))
            for doc_id, n_words, retained_words in reference_deduplicate_passages(
                rows, window
            )
        ],
    )
    assert any(row.n_removed for row in actual)


def test_matches_reference_on_duplicate_passages_and_edge_cases(
    spark, search, as_if_large
):
    passage = generate_text(1, 70)
    short_passage = generate_text(2, 49)
    rows = [
        *(
            (
                n,
                f"{generate_text(10 + n, n * 7)} {passage} {generate_text(30 + n, 60 - n * 5)}",
            )
            for n in range(12)
        ),
        (20, f"{generate_text(3, 30)} {short_passage} {generate_text(4, 30)}"),
        (21, f"{generate_text(5, 30)} {short_passage} {generate_text(6, 30)}"),
        (22, " ".join(split_words(passage)[15:])),
        (23, "la " * 300),
        (24, f"{generate_text(7, 13)} " * 20),
        (25, generate_text(8, 120_000)),
        (26, " ".join(split_words(generate_text(8, 120_000))[-90:])),
        *[(27, generate_text(9, 80))] * 2,
        (None, passage),
        (-5, " ".join(split_words(passage)[:55])),
        *make_edge_case_rows(100),
    ]
    assert_matches_reference(spark, rows, search, 50, 10)


@pytest.mark.parametrize(
    ("vocabulary", "window", "anchor_words"), [(2, 13, 3), (9, 4, 4)]
)
def test_matches_reference_on_small_vocabulary(
    spark, settings, search, vocabulary, window, anchor_words
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = [(n, generate_text(n, n * 3 % 110, vocabulary)) for n in range(90)]
    assert_matches_reference(spark, rows, search, window, anchor_words)


def test_preserves_whitespace_in_remaining_text(spark, search):
    rows = [(1, "a b c d"), (2, " x\ty\n\na  b\nc d \tz\n"), (3, "q a b c d ")]
    rows_by_id = {row.doc_id: row for row in cut(spark, rows, search, 4, 2)}
    assert [rows_by_id[n].text for n in (1, 2, 3)] == ["a b c d", " x\ty\n\nz\n", "q "]
    assert [tuple(span) for span in rows_by_id[2].removed_spans] == [(2, 6)]


def test_keeps_one_occurrence_when_documents_share_an_id(spark, search):
    actual = cut(spark, [(None, "x a b c d"), (None, "a b c d y")], search, 4, 2)
    assert sorted(row.n_removed for row in actual) == [0, 4]


def test_handles_empty_input(spark, search):
    assert cut(spark, [], search) == []


def test_de_bruijn_paths_split_at_junctions(spark):
    documents_df = make_documents(
        spark, [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "c d e")]
    )
    with Workspace(spark) as workspace:
        visits = de_bruijn.path_visits(
            documents_df, workspace, k=3, anchor_words=3
        ).collect()
    spans_by_path = {}
    for visit in visits:
        spans_by_path.setdefault(visit.path, set()).add(
            (visit.doc_rank, visit.start, visit.end)
        )
    assert sorted(map(sorted, spans_by_path.values())) == [
        [(1, 0, 4), (2, 0, 4)],
        [(1, 2, 5), (2, 2, 5), (3, 0, 3)],
        [(1, 3, 7), (2, 3, 7)],
    ]
