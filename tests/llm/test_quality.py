"""Tests for quality ledger metrics and the filtering policies applied to them."""

from collections import Counter

import pytest

from reelrank.llm import quality
from reelrank.llm.corpus import read_documents
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan

# Synthetic low-quality texts, keyed by the rule each is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 19),
    "repeated_phrases": f"{generate_text(2, 9)} " * 5,
    "many_symbols": " | ".join(split_words(generate_text(3, 40))),
    "repeated_lines": "".join(
        f"buy our great product now\n{word}\n" for word in "abcdefgh"
    ),
    "mostly_capitals": generate_text(4, 40).upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(40)),
    "tiny_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "huge_words": " ".join(word * 9 for word in split_words(generate_text(5, 30))),
    "many_digits": " ".join(f"{word}12" for word in split_words(generate_text(6, 30))),
    "no_sentences": generate_text(7, 100),
    "too_many_words": generate_text(8, 100_001) + ".",
}
ROWS = [
    *enumerate(LOW_QUALITY_TEXTS.values()),
    *((20 + n, generate_text(n, n * 4, vocabulary=2)) for n in range(30)),
    (60, "a\n\n \n \na\na \na\r\n" + f"{'long line ' * 9}\n" * 2),
    *[(61, generate_text(9, 20))] * 2,
    (None, generate_text(10, 50)),
    *make_edge_case_rows(70),
]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.write_ledger(make_documents(spark, ROWS))


def test_metrics_match_reference(ledger):
    assert_rows_equal(
        ledger.select("doc_id", *quality.MEASUREMENTS[:5]),
        [(doc_id, *reference_metrics(text)) for doc_id, text in ROWS],
    )


def test_each_rule_rejects_violations_without_reprocessing_text(ledger):
    result_df = quality.apply_policy(ledger, quality.STRICT_POLICY)
    assert "Python" not in get_physical_plan(result_df)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, rule in enumerate(LOW_QUALITY_TEXTS):
        assert rule in rows_by_id[doc_id].rejected_by and not rows_by_id[doc_id].kept
    assert (
        rows_by_id[61].kept
        and rows_by_id[None].kept
        and rows_by_id[70].rejected_by == ["too_few_words"]
    )


def test_ablations_match_toggling_each_rule(ledger):
    rows = ledger.collect()
    mask = quality.STANDARD_POLICY.mask
    expected = []
    for rule, bit in quality.RULE_BITS.items():
        toggled_mask = mask ^ bit
        changed_rows = [
            row
            for row in rows
            if bool(row.failures & mask) != bool(row.failures & toggled_mask)
        ]
        n_failed = sum(bool(row.failures & bit) for row in rows)
        n_words = sum(row.n_words for row in changed_rows)
        expected.append((rule, bool(mask & bit), n_failed, len(changed_rows), n_words))
    assert_rows_equal(quality.compute_ablations(ledger).drop("always_with"), expected)


def test_filter_documents_matches_policy_applied_to_ledger(spark, ledger):
    accepted_ids = {
        row.doc_id for row in quality.apply_policy(ledger).filter("kept").collect()
    }
    accepted_df = quality.filter_documents(make_documents(spark, ROWS))
    assert_rows_equal(
        accepted_df,
        make_documents(spark, [row for row in ROWS if row[0] in accepted_ids]),
    )


def test_policy_results_agree_with_labels(spark, data_dir):
    result_df = quality.apply_policy(
        quality.write_ledger(read_documents(spark, data_dir))
    )
    labelled_df = result_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    rows = labelled_df.filter(quality.BASE_POLICY.keeps()).collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.98 * len(rows) > 0


def test_handles_empty_input(spark):
    assert (
        quality.compute_ablations(
            quality.write_ledger(make_documents(spark, []))
        ).count()
        == 0
    )
