"""Test per-task row counts and total shuffle volume on synthetic data with a hot movie key."""

import random

import pytest

from reelrank.catalog import jobs, sql_statements
from reelrank.plans.learning import suspicion
from reelrank.plans.learning.clusters import build_taste_profiles
from reelrank.sources.tables import read_tables
from tests.odd_tables import write_table
from tests.support import (
    assert_rows_equal,
    max_task_shuffle_rows,
    movie,
    run_sql,
    task_totals,
)

JOBS, STATEMENTS = jobs(), sql_statements()
FANS, REGULARS, BASKET = 6000, 400, 25
RATING_COUNT = FANS + REGULARS * BASKET


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write tables with a hot movie key, ten taste clusters, a shared account and null user IDs."""
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("skewed")
    links = [(f"f{n}", "hit") for n in range(FANS)]
    for n in range(REGULARS):
        items = [
            *rng.sample(range(n % 10, 40, 10), 3),
            *rng.sample(range(40, 150), BASKET - 3),
        ]
        links += [(f"r{n}", str(item)) for item in items]
    links += [(user, str(rng.randrange(150))) for user in ["shared", None] * 600]
    ratings = [(*link, rng.randint(1, 5), rng.randrange(10**6)) for link in links]
    ratings += [(f"f{n}", item, 5, 0) for n in range(25) for item in ["hit", "1", "2"]]
    ratings += [("shared", item, 5, 0) for item in ["hit", "1", "2"]]
    rng.shuffle(ratings)
    write_table(folder, "ratings", ratings)
    movies = [
        movie(str(n), "", rng.choice(["war", "drama", "crime"])) for n in range(140)
    ]
    write_table(folder, "movies", [*movies, movie("hit", "Hit", "drama")])
    write_table(
        folder, "users", [(f"r{n}", 30, "MF"[n % 2], "artist", "1") for n in range(300)]
    )
    return str(folder)


def patch_task_sizes(monkeypatch):
    sizes = {
        "spread.ROWS_PER_TASK": 1000,
        "link_graph.LINKS_PER_BLOCK": 2000,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(f"reelrank.operators.{name}", size)


@pytest.fixture
def assert_spread(spark, skewed_dir, as_if_large, monkeypatch):
    """Assert that smaller tasks give the same result and no task gets most of the hot key's rows."""

    def check(job, sql=None):
        expected = run_sql(sql, skewed_dir) if sql else job(spark, skewed_dir).toArrow()
        patch_task_sizes(monkeypatch)
        max_rows = max_task_shuffle_rows(
            spark, lambda: assert_rows_equal(job(spark, skewed_dir), expected)
        )
        assert 0 < max_rows < FANS * 2 / 3

    return check


@pytest.fixture
def shuffled(spark, skewed_dir, as_if_large):
    """Measure a job's shuffle bytes per rating and check it against its reference SQL, if any."""

    def measure(job_name):
        with task_totals(spark) as metrics:
            result = JOBS[job_name](spark, skewed_dir).toArrow()
        assert len(result)
        if job_name in STATEMENTS:
            assert_rows_equal(result, run_sql(STATEMENTS[job_name], skewed_dir))
        return metrics["shuffleWriteBytes"] / RATING_COUNT

    return measure


def test_similar_movies_shuffle_compact_stripes(shuffled, monkeypatch):
    monkeypatch.setattr("reelrank.operators.cooccurrence.PARTNERS_PER_LANE", 20_000)
    monkeypatch.setattr("reelrank.operators.cooccurrence.PARTNERS_AT_ONCE", 1000)
    assert shuffled("similar_movies") < 150


def test_recommendations_shuffle_each_candidate_list_once_per_block(shuffled):
    assert shuffled("recommend_movies") < 150


def test_dense_core_prunes_edges_in_the_iteration_that_eliminates_them(shuffled):
    assert shuffled("dense_rating_core") < 90


def test_audience_totals_handle_skew(assert_spread):
    assert_spread(JOBS["genre_audience_totals"], STATEMENTS["genre_audience_totals"])


def test_unseen_top_movies_handle_skew(assert_spread):
    assert_spread(JOBS["unseen_top_movies"], STATEMENTS["unseen_top_movies"])


def test_also_liked_shuffles_each_candidate_list_once_per_block(shuffled, monkeypatch):
    monkeypatch.setattr("reelrank.operators.voting.BALLOTS_PER_BLOCK", 1800)
    monkeypatch.setattr("reelrank.operators.voting.VOTES_AT_ONCE", 300)
    assert shuffled("also_liked_recommendations") < 135


def test_liked_sets_shuffle_each_user_once_for_all_candidates(shuffled):
    assert shuffled("liked_together_sets") < 55


def test_liked_sets_count_users_split_across_tasks(spark, skewed_dir, monkeypatch):
    monkeypatch.setattr("reelrank.operators.spread.ROWS_PER_TASK", 1000)
    expected = run_sql(STATEMENTS["liked_together_sets"], skewed_dir)
    assert_rows_equal(JOBS["liked_together_sets"](spark, skewed_dir), expected)


def test_taste_profiles_handle_skew(assert_spread):
    assert_spread(
        lambda *args: build_taste_profiles(*read_tables(*args, "ratings", "movies"))
    )


def test_burst_detection_runs_once_for_accounts_and_floods(
    spark, skewed_dir, monkeypatch
):
    def rating_bursts_spy(ratings, find_bursts=suspicion.rating_bursts):
        calls.append(ratings)
        return find_bursts(ratings)

    calls = []
    monkeypatch.setattr(suspicion, "rating_bursts", rating_bursts_spy)
    assert suspicion.run_suspicious_raters(spark, skewed_dir).count()
    assert len(calls) == 1


def test_account_signals_handle_skew(assert_spread):
    assert_spread(
        lambda *args: suspicion.compute_account_signals(
            *read_tables(*args, "ratings", "users")
        )
    )


def test_genre_profiles_handle_skew(assert_spread):
    assert_spread(JOBS["user_genre_profile"], STATEMENTS["user_genre_profile"])


def test_rating_facts_table_handles_skew(assert_spread):
    assert_spread(JOBS["rating_facts_table"], STATEMENTS["rating_facts_table"])
