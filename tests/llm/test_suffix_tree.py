"""Tests for the suffix tree model against a dictionary-based reference and on held-out text."""

import random
from collections import Counter, defaultdict
from math import log, log10

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelrank.llm import ngram_walk
from reelrank.llm.suffix_tree import TreeSettings, fit_suffix_tree
from reelrank.scratch import Workspace
from tests.llm.support import make_documents, make_edge_case_rows, split_words
from tests.support import assert_rows_equal

START, END = " start", " end"
SETTINGS = TreeSettings(
    min_context_count=8, min_count=3, prior_weight=2.0, min_gain=2.0
)


def tokens_of(text):
    return (START, *(word.encode().lower().decode() for word in split_words(text)), END)


class ReferenceTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for depth in range(min(i, settings.max_depth) + 1):
                    self.after[tokens[i - depth : i]][tokens[i]] += 1
        self.words = [*self.after[()], " unseen"]
        self.states = {
            context[start:end]
            for context in list(self.after)
            if context and self.diverges(context)
            for end in range(len(context) + 1)
            for start in range(end + 1)
        } | {()}

    def successors(self, context):
        counts = self.after[context]
        if counts.total() < self.settings.min_context_count:
            return []
        return [
            word for word, count in counts.items() if count >= self.settings.min_count
        ]

    def prediction(self, context):
        counts = self.after[context]
        prior_weight = self.settings.prior_weight
        if not context:
            smoothed_total = counts.total() + len(self.words)
            return {word: (counts[word] + 1) / smoothed_total for word in self.words}
        parent_probs = self.prediction(context[1:])
        probs = {
            word: (
                counts[word]
                - self.settings.discount
                + prior_weight * parent_probs[word]
            )
            / (counts.total() + prior_weight)
            for word in self.successors(context)
        }
        backoff = (1 - sum(probs.values())) / (
            1 - sum(parent_probs[word] for word in probs)
        )
        return {
            word: probs.get(word, backoff * parent_probs[word]) for word in self.words
        }

    def diverges(self, context):
        if not self.successors(context):
            return False
        probs = self.prediction(context)
        parent_probs = self.prediction(context[1:])
        assert sum(probs.values()) == pytest.approx(1)
        gain = self.after[context].total() * sum(
            p * log(p / parent_probs[w]) for w, p in probs.items()
        )
        return gain >= self.settings.min_gain * len(self.successors(context))

    def scores(self, text):
        predictions = {state: self.prediction(state) for state in self.states}
        tokens = tokens_of(text)
        base_score = 0.0
        score = 0.0
        for i in range(1, len(tokens)):
            word = tokens[i] if tokens[i] in self.after[()] else " unseen"
            suffixes = (tokens[start:i] for start in range(max(i - 3, 0), i + 1))
            base_score += log10(predictions[()][word])
            score += log10(
                predictions[next(filter(self.states.__contains__, suffixes))][word]
            )
        return (
            len(tokens) - 1,
            sum(token in self.after[()] for token in tokens),
            base_score,
            score,
        )


def generate_text_with_phrases(seed, n_parts):
    """Mix random words with fixed phrases whose last word depends on up to three previous words."""
    parts = [*"abcdefg", "A", "É", "x y z 1", "w y z 2", "u z 3"]
    return " ".join(random.Random(seed).choices(parts, k=n_parts))


def test_scores_match_reference_and_outperform_unigram_baseline_on_held_out_text(spark):
    train_rows = [
        *((n, generate_text_with_phrases(n, 40)) for n in range(40)),
        *make_edge_case_rows(50),
        *[(None, "a b")] * 2,
    ]
    held_out_rows = [
        (100, generate_text_with_phrases(100, 50_000)),
        (101, "never seen x y z 2"),
        (101, "é É"),
    ]
    tree = fit_suffix_tree(make_documents(spark, train_rows), SETTINGS)
    reference = ReferenceTree([text for _, text in train_rows], SETTINGS)
    assert ("x", "y", "z") in reference.states and (
        "y",
        "z",
        "1",
    ) not in reference.states

    scores_df = tree.score(make_documents(spark, train_rows + held_out_rows))
    assert_rows_equal(
        scores_df,
        [
            (doc_id, *reference.scores(text))
            for doc_id, text in train_rows + held_out_rows
        ],
    )
    held_out_result = scores_df.filter(F.col("doc_id") == 100).first()
    assert held_out_result.score > 0.7 * held_out_result.base_score


def test_block_finds_ngrams_without_argsort(monkeypatch):
    def spy_unique(*args, original_unique=np.unique, **kwargs):
        inverse_flags.append(kwargs.get("return_inverse"))
        return original_unique(*args, **kwargs)

    inverse_flags = []
    codes = np.array([1, 2, 1, 2, 0, 1, 1, 2], np.int32)
    nodes = np.array([ngram_walk.ROOT, 10, 20])
    extends = np.array([False, True, False])
    block = ngram_walk._Block(0, [1, 2], [6, 2], [], codes, nodes, extends)
    monkeypatch.setattr(np, "unique", spy_unique)
    assert block.ahead(3)[0].tolist() == [(10, 20, 3)]
    assert block.codes_ahead(np.array([0]), 3).tolist() == [0, 1, 0, 1, 0, 0, 0, 1]
    assert not any(inverse_flags)


@pytest.mark.parametrize("largest", [9, 2**61 - 1, 2**61, 2**63 - 1])
def test_sorts_keys_and_positions_for_any_bit_width(largest):
    keys, positions = ngram_walk._sort_by_key(
        np.array([largest, 0, 5, 0]), np.arange(4)
    )
    assert (keys.tolist(), positions.tolist()) == ([0, 0, 5, largest], [1, 3, 2, 0])


def test_task_writes_one_row_group_per_block(spark):
    text_expr = "concat_ws(' ', sequence(id * 1000, id * 1000 + 999)) text"
    documents_df = spark.range(1500, numPartitions=1).selectExpr("id doc_id", text_expr)
    original_conf = spark.conf.getAll
    with ngram_walk.Walk(documents_df) as walk:
        (metadata,) = map(pq.read_metadata, walk.blocks.inputFiles())
        assert metadata.num_row_groups == metadata.num_rows > 2
        assert walk.blocks.select(F.explode("doc_id")).count() == 1500
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("positions_per_shard", "files_per_core"), [(200, 1), (30, 2)])
def test_step_file_count_depends_on_corpus_size_not_shuffle_partitions(
    spark, as_if_large, settings, monkeypatch, positions_per_shard, files_per_core
):
    monkeypatch.setattr(ngram_walk, "_POSITIONS_PER_SHARD", positions_per_shard)
    n_cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": 5 * n_cores})
    text_expr = "concat_ws(' ', sequence(id * 100, id * 100 + 99)) text"
    documents_df = spark.range(8 * n_cores, numPartitions=8 * n_cores).selectExpr(
        "id doc_id", text_expr
    )
    with Workspace(spark) as workspace, ngram_walk.Walk(
        documents_df, n_shards=8 * n_cores
    ) as walk:
        unigrams_df = walk.count_ahead(1, workspace)
        walk.step(unigrams_df.withColumn("extends", F.lit(True)))
        for materialized_df in (unigrams_df, walk.blocks):
            assert (
                files_per_core - 1
                < len(materialized_df.inputFiles()) / n_cores
                <= files_per_core
            )
        assert unigrams_df.count() == 800 * n_cores + 2
        assert walk.blocks.select(F.explode("doc_id")).count() == 8 * n_cores


def test_fit_shuffles_ngrams_once_per_order(spark, monkeypatch):
    def spy_lookup_requests(walk, original_method=ngram_walk.Walk._questions):
        calls.append(walk)
        return original_method(walk)

    calls = []
    monkeypatch.setattr(ngram_walk.Walk, "_questions", spy_lookup_requests)
    fit_suffix_tree(
        make_documents(spark, [(1, generate_text_with_phrases(1, 400))]), SETTINGS
    )
    assert len(calls) == SETTINGS.max_depth + 1


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(make_documents(spark, []), TreeSettings(max_depth=1))
    assert tree.train_tokens == 0
    assert_rows_equal(
        tree.score(make_documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert tree.score(make_documents(spark, [])).count() == 0
