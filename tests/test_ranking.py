"""Test genre rankings against hand-computed results and check the physical plan."""

import re

import pytest
from pyspark.sql import functions as F

from reelrank.operators.genres import unpivot_genre_flags
from reelrank.plans.ranking.charts import (
    genre_leader_history,
    recompute_monthly_chart,
    top_movies_by_month,
)
from reelrank.plans.ranking.explanations import ranking_outcomes, winner_margins
from reelrank.plans.ranking.top_movies import (
    genre_rankings,
    run_top_rated_by_genre,
    top_k_per_genre,
    top_rated_by_genre,
)
from reelrank.sinks.partitioned import write_partitioned
from tests.support import (
    assert_rows_equal,
    read_folder_files,
    get_final_plan,
    movie,
    seconds,
    table,
)

RATINGS_BY_MOVIE = {
    "10": [5, 4],
    "11": [4, 5],
    "12": [5],
    "13": [1, 2, 2],
    "15": [None, 5],
    "16": [None],
    "17": [5, 4],
    "18": [5, 5],
    "99": [5, 5],
}


@pytest.fixture
def ratings(spark):
    rows = [
        ("1", item, stars, 0)
        for item in RATINGS_BY_MOVIE
        for stars in RATINGS_BY_MOVIE[item]
    ]
    return table(spark, "ratings", rows)


@pytest.fixture
def movies(spark):
    return table(
        spark,
        "movies",
        [
            movie("10", "A", "action", "drama"),
            movie("11", "B", "action"),
            movie("12", "C", "action"),
            movie("13", "D|E", "drama", "western"),
            movie("14", "F", "western"),
            movie("15", "G", "war"),
            movie("16", "H", "horror"),
            movie("17", "A", "action"),
            movie("18", "I", comedy=2, crime=None),
            movie("010", "Padded id", "comedy"),
        ],
    )


@pytest.mark.parametrize(
    "min_reviews, precision, expected",
    [
        (
            2,
            4,
            "A action 4.5, A action 4.5, B action 4.5, A drama 4.5, D|E western 1.6667",
        ),
        (1, 4, "C action 5, A drama 4.5, D|E western 1.6667, G war 5"),
        (2, 0, "A action 5, A action 5, B action 5, A drama 5, D|E western 2"),
        (3, -1, "D|E drama 0, D|E western 0"),
    ],
)
def test_top_rated_by_genre(ratings, movies, min_reviews, precision, expected):
    fields = map(str.split, expected.split(","))
    expected_rows = [(title, genre, float(mean)) for title, genre, mean in fields]
    assert_rows_equal(
        top_rated_by_genre(ratings, movies, min_reviews, precision), expected_rows
    )


def test_movie_with_only_null_ratings_ranks_first_when_alone_in_genre(ratings, movies):
    is_horror = F.col("genre") == "horror"
    assert_rows_equal(
        top_rated_by_genre(ratings, movies, 0).filter(is_horror),
        [("H", "horror", None)],
    )
    ranked = genre_rankings(ratings, movies, 0).filter(is_horror)
    assert_rows_equal(ranked, [("horror", 1, "16", "H", None, 0)])


def test_ranking_uses_unrounded_means(spark):
    stars = {"1": [4, 4, 5], "2": [4, 4, 4, 5]}
    ratings = table(
        spark, "ratings", [("1", item, s, 0) for item in stars for s in stars[item]]
    )
    movies = table(
        spark, "movies", [movie("1", "High", "war"), movie("2", "Low", "war")]
    )
    assert_rows_equal(top_rated_by_genre(ratings, movies, 1, 1), [("High", "war", 4.3)])


def test_top_k_uses_dense_rank(ratings, movies):
    action_ranking = top_k_per_genre(ratings, movies, k=2, min_reviews=1).filter(
        "genre = 'action'"
    )
    ranks = action_ranking.select("genre_rank", "item_id")
    assert_rows_equal(ranks, [(1, "12"), (2, "10"), (2, "11"), (2, "17")])


def test_ranking_outcomes_report_first_exclusion_reason(ratings, movies):
    outcomes = {
        "not_catalogued": ["99"],
        "no_genre": ["18"],
        "too_few_ratings": ["14", "16", "010"],
        "outranked": ["11", "17"],
        "winner": ["10", "12", "13", "15"],
    }
    assert_rows_equal(
        ranking_outcomes(ratings, movies, min_reviews=1).select("outcome", "item_id"),
        [(outcome, item) for outcome in outcomes for item in outcomes[outcome]],
    )


def test_ratings_to_overturn_is_minimum_needed_to_change_winner(spark, movies):
    def get_war_margin(one_star_count):
        stars = {"12": [5] * 6 + [1] * one_star_count, "15": [4, 4]}
        ratings = table(
            spark, "ratings", [("1", id_, s, 0) for id_ in stars for s in stars[id_]]
        )
        margins = winner_margins(
            ratings, movies.withColumn("war", F.lit(1)), min_reviews=1
        )
        return margins.filter("genre = 'war'").first()

    assert get_war_margin(0).ratings_to_overturn == 3
    assert [get_war_margin(one_star_count).item_id for one_star_count in (2, 3)] == [
        "12",
        "15",
    ]


def test_supports_custom_genre_list(spark, ratings):
    movies = spark.createDataFrame(
        [("12", "C", 1, 0)], ["id", "title", "silent", "epic"]
    )
    winners = top_rated_by_genre(ratings, movies, 1, genres=["silent", "epic"])
    assert_rows_equal(winners, [("C", "silent", 5.0)])


def test_unpivot_genre_flags_matches_stack_expression(movies):
    stacked = movies.selectExpr("id", "stack(2, 'comedy', comedy, 'crime', crime)")
    assert_rows_equal(unpivot_genre_flags(movies, ["id"], ["comedy", "crime"]), stacked)


def test_leader_carries_forward_through_months_without_new_ratings(spark, movies):
    monthly_ratings = [
        ("10", 4, 1),
        ("11", 3, 2),
        ("11", 5, 5),
        ("11", 5, 7),
        ("99", 1, 9),
    ]
    rows = [
        ("1", item, stars, seconds(2024, month, 1))
        for item, stars, month in monthly_ratings
    ]
    history = genre_leader_history(table(spark, "ratings", rows), movies, min_reviews=1)
    expected_leaders = [
        (1, "10"),
        (2, "10"),
        (5, "10"),
        (5, "11"),
        (7, "11"),
        (9, "11"),
    ]
    assert_rows_equal(
        history.filter("genre = 'action'").select("as_of_month", "item_id"),
        [(f"2024-0{month}", item) for month, item in expected_leaders],
    )


def test_recompute_monthly_chart_overwrites_only_target_partition(
    spark, movies, tmp_path
):
    def make_ratings(*item_months):
        rows = [("1", item, 5, seconds(2024, month, 1)) for item, month in item_months]
        return table(spark, "ratings", rows)

    def read_charts():
        return spark.read.schema("item_id string, rating_month string").parquet(
            str(tmp_path)
        )

    charts = top_movies_by_month(
        make_ratings(("11", 1), ("11", 2)), movies, min_reviews=1
    )
    write_partitioned(charts, str(tmp_path), "rating_month")
    january_files = read_folder_files(tmp_path / "rating_month=2024-01")

    recompute_monthly_chart(
        make_ratings(("12", 1), ("12", 2)), movies, str(tmp_path), "2024-02", 1
    )
    assert_rows_equal(read_charts(), [("11", "2024-01"), ("12", "2024-02")])
    recompute_monthly_chart(
        make_ratings(("12", 1)), movies, str(tmp_path), "2024-02", 1
    )
    assert_rows_equal(read_charts(), [("11", "2024-01")])
    assert read_folder_files(tmp_path / "rating_month=2024-01") == january_files


def test_plan_prunes_columns_and_reduces_rows_before_each_shuffle(spark, data_dir):
    plan = get_final_plan(run_top_rated_by_genre(spark, data_dir))
    assert "ReadSchema: struct<item_id:string,rating:int>" in plan
    assert "PushedFilters: [IsNotNull(item_id)]" in plan
    assert "partial_count" in plan
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "Python" not in plan
