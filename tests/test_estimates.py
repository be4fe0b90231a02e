"""Compare sketch-based estimates and approximate similarity search with exact results."""

import itertools
import random

import pytest

from reelrank.plans.insights import estimates
from reelrank.plans.network.lookalikes import (
    approx_lookalike_raters,
    run_approx_lookalike_raters,
)
from tests.support import (
    ITEM_GENRES_SQL,
    VALID_RATINGS_SQL,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
    table,
)


def test_approx_rater_counts_are_within_tolerance(spark, any_dir):
    exact = run_sql(
        f"""
        SELECT genre, coalesce(month, 'all'), count(*), count(DISTINCT user_id)
        FROM (SELECT *, strftime(make_timestamp(timestamp * 1000000), '%Y-%m') AS month
              FROM {VALID_RATINGS_SQL} WHERE timestamp BETWEEN 0 AND 253402300799)
        JOIN {ITEM_GENRES_SQL} USING (item_id) GROUP BY genre, ROLLUP (month)
        """,
        any_dir,
    )
    actual = collect_sorted_rows(estimates.run_approx_raters_by_genre(spark, any_dir))
    for (*keys, estimate), (*exact_keys, exact_count) in zip(
        actual, collect_sorted_rows(exact), strict=True
    ):
        assert keys == exact_keys
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_percentiles_are_within_rank_tolerance(spark, any_dir):
    exact = run_sql(
        f"""
        SELECT genre, list(n ORDER BY n)
        FROM (SELECT item_id, count(rating) AS n FROM ratings GROUP BY item_id HAVING n > 0)
        JOIN {ITEM_GENRES_SQL} USING (item_id) GROUP BY genre
        """,
        any_dir,
    )
    counts = dict(collect_sorted_rows(exact))
    actual = collect_sorted_rows(
        estimates.run_approx_review_count_percentiles(spark, any_dir)
    )
    assert {row[:2] for row in actual} == set(
        itertools.product(counts, estimates.PERCENTILES)
    )
    for genre, percentile, n, estimate in actual:
        ranks = [
            rank for rank, count in enumerate(counts[genre], 1) if count == estimate
        ]
        assert n == len(counts[genre])
        assert any(abs(rank - n * percentile / 100) <= 0.01 * n + 1 for rank in ranks)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_counts = {"third": 100_000, "": 1500, "just below": 1199}
    single_row_users = spark.range(300_000 - sum(row_counts.values())).selectExpr(
        "string(id) AS user_id"
    )
    users = single_row_users
    for user, row_count in row_counts.items():
        users = users.union(spark.range(row_count).selectExpr(f"'{user}'"))
    ratings = users.selectExpr("user_id", "string(NULL) AS item_id").repartition(3)
    actual = {row.id: row for row in estimates.approx_heavy_hitters(ratings).collect()}
    assert actual.keys() == {"third", ""}
    for user, row in actual.items():
        assert (row.kind, row.total_rows) == ("user", 300_000)
        assert abs(row.approx_count - row_counts[user]) <= 300


@pytest.mark.parametrize("kind, column", [("movie", "item_id"), ("user", "user_id")])
def test_heavy_hitter_counts_are_within_tolerance(spark, any_dir, kind, column):
    sql = f"SELECT {column}, count(*) FROM ratings WHERE {column} IS NOT NULL GROUP BY ALL"
    exact = dict(collect_sorted_rows(run_sql(sql, any_dir)))
    total = sum(exact.values())
    heavy_hitters = estimates.run_approx_busiest_keys(spark, any_dir).collect()
    actual = {row.id: row for row in heavy_hitters if row.kind == kind}
    assert (
        actual.keys()
        >= {key for key, count in exact.items() if count >= 0.005 * total}
        != set()
    )
    for key, row in actual.items():
        assert row.total_rows == total and exact[key] >= 0.004 * total
        assert abs(row.approx_count - exact[key]) <= 0.001 * total


def test_lookalikes_have_high_recall_and_no_false_positives(spark, any_dir):
    exact = run_sql(
        f"""
        WITH links AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS n
            FROM (SELECT DISTINCT user_id, item_id FROM {VALID_RATINGS_SQL}) QUALIFY n >= 20
        )
        SELECT a.user_id, b.user_id, count(*), count(*) / (a.n + b.n - count(*)) AS overlap
        FROM links a JOIN links b ON a.item_id = b.item_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n HAVING overlap >= 0.7
        """,
        any_dir,
    )
    actual = collect_sorted_rows(run_approx_lookalike_raters(spark, any_dir))
    expected = set(collect_sorted_rows(exact))
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 0
    assert set(actual) <= expected


@pytest.mark.parametrize("crowded_bucket", [1, 1000])
def test_lookalikes_handle_identical_sets_and_oversized_buckets(spark, crowded_bucket):
    rng = random.Random(5)
    baskets = {f"twin {n}": set(range(20)) for n in range(6)}
    baskets |= {f"cousin {n}": set(range(2, 22)) for n in range(3)}
    baskets |= {
        "narrow": set(range(100, 121)),
        "wide": set(range(100, 130)),
        "few": set(range(19)),
    }
    baskets |= {
        f"fan {n}": {*range(14), *rng.sample(range(200, 900), 8)} for n in range(40)
    }
    expected = [
        (
            a,
            b,
            len(baskets[a] & baskets[b]),
            len(baskets[a] & baskets[b]) / len(baskets[a] | baskets[b]),
        )
        for a, b in itertools.combinations(sorted(baskets.keys() - {"few"}), 2)
    ]
    ratings = table(
        spark,
        "ratings",
        [(user, str(item), 3, 0) for user in baskets for item in baskets[user]],
    )
    assert_rows_equal(
        approx_lookalike_raters(ratings, crowded_bucket=crowded_bucket),
        [pair for pair in expected if pair[3] >= 0.7],
    )
