"""Document quality rules, with failures recorded as a bitmask.

The corpus is scanned once to build the ledger, a table of each document's metrics and a bitmask of
the rules it fails. A policy is a mask over those bits, so new policies and rule ablations can be
evaluated from the ledger without rescanning the corpus.

Every input row produces one ledger row, even if its ID is null or duplicated. A null or empty text
has 0 for every metric and fails `too_few_words`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reelrank.llm.batches import chunk_slices, list_sums, is_run_start, parent_indices
from reelrank.llm.corpus import document_id, text_or_empty
from reelrank.llm.words import LINE_FEED, Words, combine, rolling_reduce, in_ascii_range
from reelrank.scratch import new_scratch_path

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?"
REPEAT_WINDOW = 8

# Maps each rule to its SQL failure condition on the metrics. A rule's position determines its
# bit in stored ledgers, so new rules must be appended at the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_phrases": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_line_words > 40 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "tiny_words": "word_chars < 2 * n_words",
    "huge_words": "word_chars > 25 * n_words",
    "many_digits": "100 * n_digits > 15 * word_chars",
    "no_sentences": "n_words >= 100 AND n_sentence_marks = 0",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_sentence_marks",
)
_MEASUREMENTS_TYPE = pa.struct({name: pa.int64() for name in MEASUREMENTS})


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate for ledger rows that pass all of the policy's rules."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "mostly_capitals",
        "few_letters",
        "tiny_words",
        "huge_words",
    ),
)
STRICT_POLICY = Policy(
    3, (*STANDARD_POLICY.rules, "many_digits", "no_sentences", "too_many_words")
)


def write_ledger(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write `doc_id`, `MEASUREMENTS` and the `failures` bitmask to Parquet and read them back.

    `path` must not already exist. It defaults to a scratch path kept until the application ends.
    """
    spark = documents.sparkSession
    ledger = _evaluate_rules(documents, document_id())
    path = path or new_scratch_path(spark, "quality-ledger")
    ledger.write.parquet(path)
    return spark.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `policy_version`, `kept` and `rejected_by` (the failed policy rules) to the ledger."""
    failed_rules = [F.when(_fails_rule(RULE_BITS[name]), name) for name in policy.rules]
    return ledger.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(),
            "rejected_by": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
        }
    )


def filter_documents(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows of `documents` that pass `policy`, unchanged and without a shuffle."""
    evaluated = _evaluate_rules(documents, F.struct("*").alias("row"))
    return evaluated.filter(policy.keeps()).select("row.*")


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Compute the effect of toggling each rule individually under `policy`.

    `n_changed` and `changed_words` count the documents and words that would be recovered by
    disabling an `enforced` rule, or rejected by enabling any other rule. `always_with` is a bitmask
    of the other rules that fail whenever this one does. An empty ledger produces no rows.
    """
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    bit = F.col("bit")
    is_sole_failure = F.col("failures").bitwiseAND(bit.bitwiseOR(policy.mask)) == bit
    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("enforced"))
        .agg(
            F.sum(F.when(_fails_rule(bit), F.col("documents")).otherwise(0)).alias(
                "n_failed"
            ),
            F.sum(F.when(is_sole_failure, F.col("documents")).otherwise(0)).alias(
                "n_changed"
            ),
            F.sum(F.when(is_sole_failure, F.col("words")).otherwise(0)).alias(
                "changed_words"
            ),
            F.bit_and(
                F.when(_fails_rule(bit), F.col("failures").bitwiseXOR(bit))
            ).alias("always_with"),
        )
    )


def _fails_rule(bit: Column | int) -> Column:
    return F.col("failures").bitwiseAND(bit) != 0


def _evaluate_rules(documents: DataFrame, passthrough_column: Column) -> DataFrame:
    measure_udf = F.arrow_udf(_measure_texts, from_arrow_type(_MEASUREMENTS_TYPE))
    failure_bits = [
        F.when(F.expr(RULES[name]), bit).otherwise(0) for name, bit in RULE_BITS.items()
    ]
    return (
        documents.select(
            passthrough_column, measure_udf(text_or_empty()).alias("measured")
        )
        .select("*", "measured.*")
        .drop("measured")
        .withColumn("failures", sum(failure_bits).cast("long"))
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    chunks = []
    for rows in chunk_slices(texts):
        words = Words(texts[rows])
        metrics = {
            "n_words": words.counts(),
            "n_repeat_words": _count_repeated_words(words),
            **_count_characters(words),
            **_count_duplicate_lines(words),
        }
        columns = [metrics[name].astype(np.int64) for name in MEASUREMENTS]
        chunks.append(pa.StructArray.from_arrays(columns, MEASUREMENTS))
    return pa.chunked_array(chunks, _MEASUREMENTS_TYPE).combine_chunks()


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    """Count each text's code points by character class.

    All non-ASCII code points count as letters to avoid penalising non-Latin scripts.
    """
    data = words.data
    is_uppercase = in_ascii_range(data, "A", "Z")
    is_non_ascii = data >= 0xC0

    def matches_any(characters: str) -> np.ndarray:
        return np.logical_or.reduce([data == code for code in characters.encode()])

    class_masks = {
        "word_chars": words.in_word & ((data < 0x80) | is_non_ascii),
        "n_symbols": matches_any(SYMBOLS),
        "n_letters": is_uppercase | in_ascii_range(data, "a", "z") | is_non_ascii,
        "n_capitals": is_uppercase,
        "n_digits": in_ascii_range(data, "0", "9"),
        "n_sentence_marks": matches_any(SENTENCE_MARKS),
    }
    return {
        name: list_sums(mask, words.byte_bounds, np.int32)
        for name, mask in class_masks.items()
    }


def _count_duplicate_lines(words: Words) -> dict[str, np.ndarray]:
    """Count non-blank lines that duplicate an earlier line in the same text, and their words."""
    ends = np.flatnonzero(words.data == LINE_FEED)
    starts = np.append(0, ends[:-1] + 1)
    bounds = np.searchsorted(ends, words.byte_bounds)
    line_hashes = combine(
        words.hash_bytes(starts, ends), parent_indices(bounds).view(np.uint64)
    )
    duplicate_word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
    duplicate_word_counts[np.unique(line_hashes, return_index=True)[1]] = 0
    return {
        "n_dup_lines": list_sums(duplicate_word_counts > 0, bounds),
        "n_dup_line_words": list_sums(duplicate_word_counts, bounds),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by windows that occur more than once in the same text."""
    window_starts, bounds = words.windows(REPEAT_WINDOW)
    window_hashes = combine(
        rolling_reduce(words.hashes(), REPEAT_WINDOW)[window_starts],
        parent_indices(bounds).view(np.uint64),
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(window_hashes[order]))
    repeated_starts = window_starts[
        order[np.append(duplicate_indices - 1, duplicate_indices)]
    ]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return list_sums(is_covered, words.bounds)
