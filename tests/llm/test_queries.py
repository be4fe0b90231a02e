"""Tests for the queries over stored tables and the end-to-end corpus pipeline."""

import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import queries
from reelrank.llm.corpus import read_documents
from tests.llm.support import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows_equal

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def token_ids(spark, tiny_dir, tokenizer):
    rows = read_documents(spark, tiny_dir).collect()
    return {
        row.doc_id: tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in rows
    }


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_warc_round_trip(spark, tiny_dir):
    result_df = queries.run_warc_round_trip(spark, tiny_dir)
    assert_matches_sql(result_df, queries.WARC_ROUND_TRIP_SQL, tiny_dir)


def test_substring_dedup(spark, data_dir):
    result_df = queries.run_substring_dedup(spark, data_dir)
    assert_matches_sql(result_df, queries.SUBSTRING_DEDUP_SQL, data_dir)


def test_bpe_round_trip(spark, tiny_dir, tokenizer, token_ids):
    def compute_digests(ids):
        payloads = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [
        (doc_id, len(ids), *compute_digests(ids)) for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(queries.run_bpe_round_trip(spark, tiny_dir), expected)


def test_sequence_packing(spark, tiny_dir, token_ids):
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(pack_token_ids(piece)))
        for doc_id, ids in token_ids.items()
        for start in range(0, len(ids) + 1, 2048)
        for piece in [[*ids, 0][start : start + 2048]]
    ]
    pieces_df = queries.run_sequence_packing(spark, tiny_dir).drop(
        "sequence_id", "offset"
    )
    assert_rows_equal(pieces_df, expected)


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    rows = queries.run_suffix_tree_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer):
    passage = generate_text(1, 60)
    first_text = generate_text(2, 300)
    second_text = generate_text(3, 300)
    rows = [
        (1, f"{first_text} {passage}"),
        (2, f"{first_text} {passage} and more"),
        (3, f"{passage}\n{second_text}"),
        (4, passage),
        (5, " | ".join(split_words(generate_text(4, 90)))),
        *[(6, generate_text(5, 30))] * 2,
        *make_edge_case_rows(10),
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected_texts = {1: rows[0][1], 3: second_text, 6: generate_text(5, 30)}
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "token_ids"),
        [
            (doc_id, pack_token_ids([*tokenizer.encode(text).ids, 0]))
            for doc_id, text in expected_texts.items()
        ],
    )


def test_passage_dedup_preserves_schema_and_updates_n_chars(spark):
    def make_documents_with_lengths(rows):
        return make_documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    passage = generate_text(1, 50)
    documents_df = make_documents_with_lengths(
        [(1, passage), (None, f"{passage} énd"), (3, None)]
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, documents_df, "")
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df,
        make_documents_with_lengths([(1, passage), (None, "énd"), (3, "")]),
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, make_documents(spark, []), "").count() == 0
