"""Score text with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are the ASCII-lowercased words of a text plus an end-of-text marker. The root is a unigram
model with add-one smoothing that reserves one count for all out-of-vocabulary words. A longer
context predicts its frequent successors from discounted counts interpolated with its parent (the
context without its oldest word), and backs off to the parent to distribute the remaining
probability mass. A context becomes a state if its distribution diverges enough from its parent's,
or if a longer state depends on it.

Each token is predicted by the longest state that is a suffix of the preceding words. For each
n-gram, the tree stores the change in log probability relative to the next lower order, so a text's
score is a sum over its matching n-grams. The tree is stored in sharded tables and is never
broadcast.
"""

from dataclasses import dataclass
from math import log10

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.ngram_walk import TEXT_START, Walk
from reelrank.operators.joins import skew_join
from reelrank.scratch import Workspace, materialize

# Quantise weights to multiples of this step because the low-order bits compress poorly.
_WEIGHT_STEP = 2.0**-32


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a suffix tree.

    Contexts have at most `max_depth` words and occur at least `min_context_count` times.
    Successors with at least `min_count` occurrences get their own estimate: `discount` is
    subtracted from the count, and the parent's distribution acts as a prior with `prior_weight`
    pseudo-counts. To pass the divergence test, a context's log-likelihood gain (its count times
    its Kullback-Leibler divergence from its parent) must reach `min_gain` nats per such successor.
    """

    max_depth: int = 3
    min_context_count: int = 30
    min_count: int = 6
    discount: float = 0.75
    prior_weight: float = 20.0
    min_gain: float = 4.0

    def __post_init__(self):
        if (
            not 0 < self.discount < self.min_count
            or min(self.max_depth, self.prior_weight) < 0
        ):
            raise ValueError(
                "discount must lie between 0 and min_count, and nothing be negative"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model: one n-gram table per order, starting with unigrams, and training totals."""

    levels: tuple[DataFrame, ...]
    n_shards: int
    train_tokens: int
    vocabulary_size: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` and two log10 probabilities for each row.

        `base_score` uses only the root and `score` uses the full tree. A null or empty text
        contains only the end-of-text marker. Null and duplicate ids are passed through. A tree
        fitted on empty input has no known tokens and scores every text as 0.
        """
        log_normaliser = log10(self.train_tokens + self.vocabulary_size + 1)
        n_known = F.col("sums")[0]
        log_counts = F.col("sums")[1]
        weights = F.col("sums")[2]
        for order in range(1, len(self.levels)):
            weights = F.zip_with(weights, F.col("sums")[2 + order], lambda a, b: a + b)
        totals = F.arrays_zip(
            "doc_id",
            "n_positions",
            n_known.alias("known"),
            log_counts.alias("log_count"),
            weights.alias("weight"),
        )
        token_count = F.when(F.col("suffix") != TEXT_START, F.col("count")).otherwise(0)
        unigrams = self.levels[0].withColumn("count", token_count)
        with Walk(documents, self.n_shards) as walk:
            walk.step(unigrams, ["count", "weight"], _word_terms)
            for level in self.levels[1:]:
                walk.step(level, ["weight"], lambda matches: [matches["weight"]])
            doc_totals = materialize(walk.blocks.select(F.inline(totals)), "scores")

        n_tokens = F.col("n_positions") - 1
        base_score = F.col("log_count") - n_tokens * log_normaliser
        return doc_totals.select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            F.col("known").cast("long").alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("weight")).alias("score"),
        )


def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree on all rows of `documents`, without deduplicating them."""
    with Workspace(documents.sparkSession) as workspace:
        n_shards, (unigrams, *higher_orders) = _find_frequent_ngrams(
            documents, settings, workspace
        )
        tokens = unigrams.filter(F.col("suffix") != TEXT_START)
        n_tokens, n_distinct = tokens.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()

        ngram_tables = [
            unigrams.withColumn("p", (F.col("count") + 1) / (n_tokens + n_distinct + 1))
        ]
        for ngrams in higher_orders:
            ngram_tables.append(
                workspace.store(
                    _with_smoothed_probabilities(ngrams, ngram_tables[-1], settings),
                    "predictions",
                )
            )

        levels, longer_states = [], None
        for ngrams in reversed(ngram_tables[1:]):
            states = workspace.store(
                _select_states(ngrams, longer_states, settings), "states"
            )
            levels.append(
                _apply_backoff_weights(
                    _compute_prediction_weights(states, ngrams), longer_states
                )
            )
            longer_states = states
        levels.append(
            _apply_backoff_weights(
                unigrams.withColumn("weight", F.lit(0.0)), longer_states
            )
        )
        root, *deeper_levels = (
            materialize(level, "suffix-tree") for level in reversed(levels)
        )
    non_empty_levels = [level for level in deeper_levels if not level.isEmpty()]
    return SuffixTree((root, *non_empty_levels), n_shards, n_tokens, n_distinct)


def _word_terms(words: np.ndarray) -> list[np.ndarray]:
    return [words["count"] > 0, np.log10(words["count"] + 1), words["weight"]]


def _find_frequent_ngrams(
    documents: DataFrame, settings: TreeSettings, workspace: Workspace
) -> tuple[int, list[DataFrame]]:
    """Return the shard count and tables of all unigrams and the frequent n-grams of each order.

    Only frequent n-grams need extending, since infrequent ones cannot be part of a frequent one.
    """
    min_counts = [1] + [settings.min_count] * settings.max_depth
    with Walk(documents) as walk:
        ngram_tables = [
            walk.count_and_step(
                min_count, settings.min_count, settings.min_context_count, workspace
            )
            for min_count in min_counts[:-1]
        ]
        ngram_tables.append(walk.count_ahead(min_counts[-1], workspace))
    return walk.n_shards, ngram_tables


def _with_smoothed_probabilities(
    ngrams: DataFrame, lower_order: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Add the last word's probability given its context (`p`) and the parent context (`q`)."""
    context_counts = lower_order.select(
        F.col("node").alias("context"), F.col("count").alias("total")
    )
    parent_probs = lower_order.filter(F.col("count") >= settings.min_count).select(
        F.col("node").alias("suffix"), F.col("p").alias("q")
    )
    context_counts = context_counts.filter(F.col("total") >= settings.min_context_count)
    smoothed_count = (
        F.col("count") - settings.discount + settings.prior_weight * F.col("q")
    )
    return skew_join(
        skew_join(ngrams, context_counts, "context"), parent_probs, "suffix"
    ).withColumn("p", smoothed_count / (F.col("total") + settings.prior_weight))


def _select_states(
    ngrams: DataFrame, longer_states: DataFrame | None, settings: TreeSettings
) -> DataFrame:
    """Select the contexts of `ngrams` to retain, returning each `state` and its `backoff` factor.

    Retains contexts that pass the divergence test and the prefixes and suffixes of `longer_states`.
    """
    p, q = F.col("p"), F.col("q")
    backoff = (1 - F.sum(p)) / (1 - F.sum(q))
    divergence = F.sum(p * F.ln(p / q)) + (1 - F.sum(p)) * F.ln(backoff)
    candidates = ngrams.groupBy(F.col("context").alias("state")).agg(
        backoff.alias("backoff"),
        (F.max("total") * divergence >= settings.min_gain * F.count("*")).alias(
            "diverges"
        ),
    )
    if longer_states is None:
        return candidates.filter("diverges").select("state", "backoff")
    required = (
        ngrams.join(
            longer_states.withColumnRenamed("state", "node"), "node", "left_semi"
        )
        .select(
            F.explode(F.array("context", "suffix")).alias("state"),
            F.lit(True).alias("needed"),
        )
        .distinct()
    )
    retained = candidates.join(required, "state", "left").filter(
        F.col("diverges") | F.col("needed")
    )
    return retained.select("state", "backoff")


def _compute_prediction_weights(states: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return n-grams whose context is a state, with their log10 gain over backoff as `weight`."""
    state_ngrams = skew_join(
        ngrams, states.withColumnRenamed("state", "context"), "context"
    )
    gain = F.log10(F.col("p") / F.col("q") / F.col("backoff"))
    return state_ngrams.select(
        "shard", "node", "context", "suffix", "count", gain.alias("weight")
    )


def _apply_backoff_weights(ngrams: DataFrame, states: DataFrame | None) -> DataFrame:
    """Add the next token's log10 backoff to the weight of each n-gram that is also in `states`."""
    if states is None:
        ngrams = ngrams.withColumn("backoff", F.lit(None).cast("double"))
    else:
        ngrams = ngrams.join(states.withColumnRenamed("state", "node"), "node", "left")
    backoff = F.col("backoff")
    quantised = F.rint(
        (F.col("weight") + F.zeroifnull(F.log10(backoff))) / _WEIGHT_STEP
    )
    weighted = ngrams.withColumns(
        {"weight": quantised * _WEIGHT_STEP, "extends": backoff.isNotNull()}
    )
    return weighted.drop("backoff")
