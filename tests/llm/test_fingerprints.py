"""Tests for MinHash fingerprints against a reference implementation and exact Jaccard similarity."""

import re
from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.fingerprints import OnePermutationMinHash, with_fingerprints
from tests.llm.support import (
    make_documents,
    jaccard,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan


def spark_hash(parts):
    """Reproduce Spark's `xxhash64`: each part's hash seeds the next, and the result is signed."""
    value = 42
    for part in parts:
        data = (
            part.encode()
            if isinstance(part, str)
            else part.to_bytes(8, "little", signed=True)
        )
        value = xxh64_intdigest(data, value)
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    bin_minima = {
        value >> 57: value for value in sorted(map(spark_hash, shingles_of(text)))[::-1]
    }

    def densify_bin(bin_id):
        probes = sorted(range(-64, 64), key=lambda probe: spark_hash([bin_id, probe]))
        return next(
            bin_minima[probe] for probe in [bin_id, *probes] if probe in bin_minima
        )

    low_bytes = bytes(densify_bin(bin_id) & 0xFF for bin_id in range(-64, 64))
    return b"".join(low_bytes[i : i + 4][::-1] for i in range(0, 128, 4))


def reference_similarity(left, right):
    return max(
        (mean(a == b for a, b in zip(left, right)) - 1 / 256) / (1 - 1 / 256), 0.0
    )


def test_fingerprints_and_similarities_match_reference(spark):
    rows = (
        [(n, generate_text(1, n**2)) for n in range(30)]
        + [(None, generate_text(1, 30_000))] * 2
        + make_edge_case_rows(0)
    )
    query_fp = reference_fingerprint(generate_text(1, 100))
    similarity = OnePermutationMinHash().likeness(
        F.col("fingerprint"), F.lit(query_fp.hex())
    )
    actual = with_fingerprints(make_documents(spark, rows)).select(
        "doc_id", "fingerprint", similarity
    )
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert_rows_equal(
        actual,
        [
            (doc_id, fp.hex(), reference_similarity(fp, query_fp))
            for doc_id, fp in expected
        ],
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(actual))


@pytest.mark.parametrize("bits, n_words", [(1, 400), (2, 24), (8, 400)])
def test_similarity_is_unbiased_with_few_bits_and_empty_bins(spark, bits, n_words):
    minhash = OnePermutationMinHash(bits=bits)
    shift = n_words // 4
    word_lists = (
        split_words(generate_text(seed, n_words + shift)) for seed in range(150)
    )
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[shift:])) for words in word_lists
    ]
    similarity = minhash.likeness(
        minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
    )
    estimate = (
        spark.createDataFrame(pairs, ["a", "b"]).agg(F.avg(similarity)).first()[0]
    )
    assert estimate == pytest.approx(jaccard(*map(shingles_of, pairs[0])), abs=0.02)


def test_empty_input(spark):
    assert with_fingerprints(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("options", [{"bins": 100}, {"bits": 3}, {"shingle_words": 0}])
def test_rejects_invalid_sizes(options):
    with pytest.raises(ValueError):
        OnePermutationMinHash(**options)
