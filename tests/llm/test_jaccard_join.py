"""Tests for the similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm.jaccard_join import drop_near_duplicates, similarity_classes
from reelrank.llm.minhash import SimilarityConfig, prune_pairs
from tests.llm.support import (
    make_documents,
    jaccard,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    split_words,
)
from tests.support import assert_rows_equal


def apply_random_edits(text, seed, n_edits):
    rng = random.Random(seed)
    words = split_words(text)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def corpus():
    chain_words = split_words(generate_text(2, 400))
    return [
        *((n, apply_random_edits(generate_text(1, 200), n, n % 7)) for n in range(80)),
        *((100 + n, " ".join(chain_words[n * 9 : n * 9 + 100])) for n in range(25)),
        *(
            (200 + n, f"{generate_text(3, 60)} {generate_text(50 + n, 25)}")
            for n in range(30)
        ),
        # 300 and 301 have Jaccard similarity 4/5, exactly the threshold; 302 scores 3/5 and 3/4.
        (300, "a b c d e f g h i"),
        (301, "a b c d e f g h"),
        (302, "a b c d e f g"),
        (310, generate_text(4, 60_000)),
        (311, apply_random_edits(generate_text(4, 60_000), 0, 500)),
        *[(320, generate_text(5, 40))] * 3,
        (None, generate_text(5, 40)),
        *make_edge_case_rows(400),
    ]


def compare_all_pairs(rows):
    shingle_sets = [shingles_of(text) for _, text in rows]
    adjacency = [
        {j for j, right in enumerate(shingle_sets) if jaccard(left, right) >= 0.8} - {i}
        for i, left in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        component_doc_ids = (rows[node][0] for node in visited)
        yield doc_id, min(n for n in component_doc_ids if n is not None), len(
            adjacency[i]
        )


@pytest.mark.parametrize("block_weight", [400_000, 3_000])
def test_classes_and_link_counts_match_brute_force(spark, as_if_large, block_weight):
    rows = corpus()
    classes = similarity_classes(make_documents(spark, rows), block_weight=block_weight)
    assert_rows_equal(
        classes.select("doc_id", "class_id", "n_links"), list(compare_all_pairs(rows))
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (None, text),
        *[(4, "alone")] * 2,
        (None, "other"),
    ]
    documents = make_documents(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated, make_documents(spark, [rows[1], (4, "alone"), (None, "other")])
    )


def test_empty_input(spark):
    assert similarity_classes(make_documents(spark, [])).count() == 0


def test_required_matches_follow_beta_posterior():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)
    for n_compared, min_matches in config.required_matches().items():
        densities = [
            grid**m * (1 - grid) ** (n_compared - m)
            for m in (min_matches - 1, min_matches)
        ]
        prob_below_min, prob_at_min = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below_min < config.tolerance <= prob_at_min


def test_pruning_keeps_only_similar_pairs():
    config = SimilarityConfig()
    words = split_words(generate_text(1, 20_000))
    texts = [
        " ".join(words[start + shift : start + shift + 104])
        for start in range(0, 18_000, 150)
        for shift in (0, 11, 40)
    ]
    signatures = config.signatures(*config.shingle_sets(pa.array(texts)))
    similar_pairs, dissimilar_pairs = (
        [[n, n + step] for n in range(0, len(texts), 3)] for step in (1, 2)
    )
    actual = prune_pairs(
        signatures,
        np.array(similar_pairs + dissimilar_pairs),
        config.required_matches(),
    )
    assert actual.tolist() == similar_pairs


def test_rejects_too_few_hashes_for_tolerance():
    with pytest.raises(ValueError, match="n_hashes"):
        SimilarityConfig(threshold=0.1, n_hashes=32)
