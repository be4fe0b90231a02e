"""Test model accuracy on held-out data and check for data leakage."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.plans.learning.clusters import run_taste_clusters
from reelrank.plans.learning.genres import LABELS, run_predict_genres
from reelrank.plans.learning.new_users import run_predict_new_user_likes
from reelrank.plans.learning.suspicion import (
    rank_excluding_suspicious_ratings,
    score_rater_suspicion,
    run_suspicious_raters,
)
from reelrank.plans.ranking.top_movies import top_k_per_genre
from reelrank.plans.recommend.next_movies import run_recommend_movies
from reelrank.schemas import GENRES
from reelrank.sources.tables import read_tables
from tests.odd_tables import write_table
from tests.support import (
    ITEM_GENRES_SQL,
    VALID_RATINGS_SQL,
    assert_rows_equal,
    read_folder_files,
    movie,
    run_sql,
    seconds,
    table,
)

PAIR_KEY = ["user_id", "item_id"]
PAIRS_SQL = f"""
    SELECT user_id, item_id, avg(rating) AS mean,
           coalesce((max(timestamp) % 5 + 5) % 5, 0) + 1 AS k,
           count(*) OVER (PARTITION BY user_id) >= 20 AND row_number() OVER (
               PARTITION BY user_id ORDER BY max(timestamp) DESC NULLS LAST, item_id
           ) <= 10 AS held
    FROM {VALID_RATINGS_SQL} GROUP BY user_id, item_id
"""


@pytest.fixture
def pairs(any_dir):
    return run_sql(PAIRS_SQL, any_dir).to_pandas()


@pytest.fixture
def has_signal(any_dir, data_dir):
    """Return False for the edge-case tables, whose random ratings allow only structural checks."""
    return any_dir == data_dir


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def join_with_expected(result, expected):
    joined = result.toPandas().merge(expected, on=PAIR_KEY, how="outer", validate="1:1")
    assert joined.notna().all(axis=None)
    return joined


def read_json_report(folder):
    return [
        json.loads(line)
        for part in read_folder_files(folder).values()
        for line in part.splitlines()
    ]


def invert_ratings(ratings, condition):
    rating = F.col("rating")
    return ratings.withColumn("rating", F.when(condition, 6 - rating).otherwise(rating))


def test_recommendations_beat_popularity_baseline(spark, any_dir, pairs, has_signal):
    recs = (
        run_recommend_movies(spark, any_dir)
        .toPandas()
        .sort_values(["user_id", "position"])
    )
    training = pairs[~pairs.held]
    rater_counts = training.item_id.value_counts()
    popular_items = sorted(
        rater_counts.index[rater_counts >= 50],
        key=lambda item: (-rater_counts[item], item),
    )
    held_out = set(pairs[pairs.held][PAIR_KEY].itertuples(index=False, name=None))
    recs_by_user = recs.groupby("user_id").agg(list).to_dict("index")

    hits = baseline_hits = 0
    for user, seen in training.groupby("user_id").item_id.agg(set).items():
        candidates = [item for item in popular_items if item not in seen]
        user_recs = recs_by_user.get(user, {"position": [], "item_id": [], "score": []})
        assert user_recs["position"] == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(user_recs["item_id"]) & set(candidates)) == len(
            user_recs["item_id"]
        )
        assert user_recs["score"] == sorted(user_recs["score"], reverse=True)
        hits += sum((user, item) in held_out for item in user_recs["item_id"])
        baseline_hits += sum((user, item) in held_out for item in candidates[:10])
    assert hits > 1.15 * baseline_hits or not has_signal


def test_new_user_like_predictions_meet_auc_threshold(
    spark, any_dir, pairs, has_signal
):
    new_user_pairs = pairs[pairs.user_id.str.endswith(("0", "5"))]
    rows = join_with_expected(
        run_predict_new_user_likes(spark, any_dir), new_user_pairs
    )
    assert (rows.liked == (rows["mean"] >= 4)).all() and rows.probability.between(
        0, 1
    ).all()
    positives = rows.liked.sum()
    negatives = (~rows.liked).sum()
    u_statistic = (
        rows.probability.rank()[rows.liked].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.7 or not has_signal


def test_genre_predictions_beat_majority_class_baseline(spark, any_dir, has_signal):
    labels = run_sql(
        f"SELECT * FROM {ITEM_GENRES_SQL} WHERE genre <> 'unknown'", any_dir
    ).to_pandas()
    movie_ids = set(
        run_sql("SELECT id FROM movies WHERE id IS NOT NULL", any_dir)["id"].to_pylist()
    )
    is_held_out = labels.item_id.str.endswith(("0", "5"))
    true_genres = labels[is_held_out].groupby("item_id").genre.agg(set)

    predictions = (
        run_predict_genres(spark, any_dir)
        .toPandas()
        .set_index("id", verify_integrity=True)
    )
    assert set(predictions.index[predictions.held_out]) == set(true_genres.index)
    assert set(predictions.index[~predictions.held_out]) == movie_ids - set(
        labels.item_id
    )
    assert predictions.predicted_genre.isin(LABELS).all()
    majority_genre = labels[~is_held_out].genre.mode()[0]
    accuracy = np.mean(
        [
            predictions.predicted_genre[id_] in genres
            for id_, genres in true_genres.items()
        ]
    )
    assert (
        accuracy >= np.mean([majority_genre in genres for genres in true_genres]) + 0.3
        or not has_signal
    )


def test_taste_clusters(spark, any_dir, pairs, has_signal, tmp_path):
    genres = run_sql(f"SELECT * FROM {ITEM_GENRES_SQL}", any_dir).to_pandas()
    genre_flags = pd.crosstab(genres.item_id, genres.genre).reindex(
        pairs.item_id, columns=GENRES
    )
    item_counts = pairs.user_id.value_counts()
    profiles = genre_flags.fillna(0).groupby(pairs.user_id.to_numpy()).mean()

    assignments = (
        run_taste_clusters(spark, any_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    assert assignments.item_count.to_dict() == item_counts[item_counts >= 20].to_dict()
    assert set(assignments.cluster) == set(range(8))
    profiles = profiles.loc[assignments.index]
    residuals = profiles - profiles.groupby(assignments.cluster).transform("mean")
    assert np.allclose(assignments.distance, np.linalg.norm(residuals, axis=1))
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        assignments.distance**2
    ).sum() <= 0.5 * total_sum_of_squares or not has_signal

    summary = (
        spark.read.parquet(str(tmp_path)).toPandas().set_index("cluster").sort_index()
    )
    assert summary.user_count.to_dict() == assignments.cluster.value_counts().to_dict()
    assert np.allclose(
        summary[list(GENRES)], profiles.groupby(assignments.cluster).mean()
    )


def test_flags_injected_attackers_but_few_normal_accounts(spark, data_dir):
    ratings, users = read_tables(spark, data_dir, "ratings", "users")
    timestamps = [seconds(2024, 1, 1) + day * 86_400 for day in range(200)]
    # Synthetic attacker accounts.
    attack_ratings = [
        *(
            (f"ring {n}", str(item), 4, timestamps[item])
            for n in range(3)
            for item in range(n, n + 25)
        ),
        *(("script", "2", 4, timestamp) for timestamp in timestamps),
        *(
            ("vandal", str(item), 1, timestamp)
            for item, timestamp in enumerate(timestamps[:60], 1)
        ),
    ]
    scores = score_rater_suspicion(
        ratings.union(table(spark, "ratings", attack_ratings)), users
    )
    rows = scores.toPandas().set_index("user_id", verify_integrity=True)
    expected_reasons = {"ring 0": "lookalike", "script": "repeats", "vandal": "dissent"}
    for account, reason in expected_reasons.items():
        assert rows.is_suspicious[account] and reason in rows.reasons[account].split(
            ","
        )
    assert np.isfinite(rows.surprise).all()
    assert rows.is_suspicious.mean() < 0.02


def test_excluding_accounts_matches_ranking_prefiltered_ratings(spark, odd_dir):
    ratings, movies = read_tables(spark, odd_dir, "ratings", "movies")
    ranking = rank_excluding_suspicious_ratings(
        ratings, movies, spark.createDataFrame([("1",)], ["user_id"]), k=2
    )
    filtered_ratings = ratings.filter(~F.col("user_id").eqNullSafe("1"))
    for rank_col, input_ratings in {
        "genre_rank": filtered_ratings,
        "former_rank": ratings,
    }.items():
        expected = top_k_per_genre(input_ratings, movies, k=2).select(
            "genre", "genre_rank", "item_id"
        )
        assert_rows_equal(
            ranking.select("genre", rank_col, "item_id").dropna(), expected.distinct()
        )


def test_excluding_collusion_and_rating_floods_restores_winners(spark, tmp_path):
    def make_rating_rows(item, stars, day=None, prefix="fan"):
        day_offsets = range(len(stars)) if day is None else [day] * len(stars)
        timestamps = (seconds(2024, 1, 1) + offset * 86_400 for offset in day_offsets)
        return [
            (f"{prefix} {item} {n}", item, *fields)
            for n, fields in enumerate(zip(stars, timestamps))
        ]

    # Synthetic attacks: colluding accounts boost a war movie, and a rating flood boosts a western.
    filler_items = [f"cover {n}" for n in range(24)]
    ratings = [
        *make_rating_rows("good war", [4] * 60),
        *make_rating_rows("ring war", [4] * 50 + [3] * 5),
        *(
            (f"ring {n}", item, 5, seconds(2024, 1 + n, 1 + day))
            for n in range(8)
            for day, item in enumerate(["ring war", *filler_items])
        ),
        *make_rating_rows("good western", [4] * 60),
        *make_rating_rows("good western", [3, 4, 4, 5] * 10, day=200, prefix="viewer"),
        *make_rating_rows("flooded western", [3, 4] * 30),
        *make_rating_rows("flooded western", [5] * 50 + [3], day=200, prefix="flood"),
    ]
    movie_names = ["good war", "ring war", "good western", "flooded western"]
    write_table(tmp_path, "ratings", ratings)
    write_table(
        tmp_path, "movies", [movie(name, name, name.split()[1]) for name in movie_names]
    )
    write_table(
        tmp_path, "users", [(row[0], 30, "F", "cook", "01234") for row in ratings]
    )

    ranking = run_suspicious_raters(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows_equal(
        ranking.select("item_id", "former_rank", "genre_rank", "removed_ratings"),
        [
            ("good war", 2, 1, 0),
            ("ring war", 1, 2, 8),
            ("good western", 2, 1, 0),
            ("flooded western", 1, 2, 50),
        ],
    )
    floods = spark.read.parquet(f"{tmp_path}/out/floods")
    assert_rows_equal(floods.select("item_id", "day_count"), [("flooded western", 51)])
