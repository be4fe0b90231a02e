"""Tests that compare each job's output with its reference SQL statement."""

import re

import pytest

from reelrank.catalog import jobs, sql_statements
from reelrank.plans.recommend.unseen import unseen_top_movies
from reelrank.sources.tables import read_tables
from tests.support import assert_matches_sql

JOBS, STATEMENTS = jobs(), sql_statements()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], empty_dir)
    else:
        assert result.count() == 0


def test_recommends_to_users_who_rated_all_top_ranked_movies(spark, odd_dir):
    result = unseen_top_movies(
        *read_tables(spark, odd_dir, "ratings", "movies"), first_places=4
    )
    assert_matches_sql(result, STATEMENTS["unseen_top_movies"], odd_dir)


def test_rejects_first_places_exceeding_bitmask_width(spark, odd_dir):
    with pytest.raises(ValueError, match="first_places"):
        unseen_top_movies(
            *read_tables(spark, odd_dir, "ratings", "movies"), first_places=64
        )
