"""Tests for table maintenance with reloads, out-of-order or duplicate batches, and crashes."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelrank.catalog import sql_statements
from reelrank.plans.quality.cleaning import run_clean_dataset
from reelrank.plans.upkeep.history import build_catalogue_history
from reelrank.plans.upkeep.monthly_table import (
    read_ratings_by_month,
    reload_month,
    write_ratings_by_month,
)
from reelrank.plans.upkeep.refresh import IncrementalRanking, run_refresh_top_movies
from reelrank.plans.upkeep.upserts import (
    Catalogue,
    CurrentRatings,
    run_upsert_movies,
    run_upsert_ratings,
)
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import read_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    make_failing_frame,
    read_folder_files,
    movie,
    seconds,
    stop,
    table,
    task_totals,
    utc,
)


def make_overlapping_batches(df, key):
    """Split rows into overlapping batches by key hash rather than time, repeating one batch."""
    bucket = F.pmod(F.hash(key), F.lit(4))
    return [(f"b{n}", df.filter(bucket.isin(n, n + 1))) for n in (2, 0, 1, 0)]


def test_reload_month_overwrites_only_target_partition(spark, tmp_path):
    def make_ratings(rating):
        timestamps = [seconds(2024, 2, 29, 23, 59, 59), seconds(2024, 3, 1), None]
        return table(spark, "ratings", [("1", "1", rating, ts) for ts in timestamps])

    def read_ratings():
        return read_ratings_by_month(spark, str(tmp_path)).select(
            "rating_month", "rating"
        )

    write_ratings_by_month(make_ratings(1), str(tmp_path))
    march_files = read_folder_files(tmp_path / "rating_month=2024-03")
    with pytest.raises(SparkRuntimeException):
        reload_month(make_failing_frame(make_ratings(2)), str(tmp_path), "2024-02")
    assert_rows_equal(read_ratings(), [("2024-02", 1), ("2024-03", 1), ("undated", 1)])

    reload_month(make_ratings(2), str(tmp_path), "2024-02")
    reload_month(make_ratings(3), str(tmp_path), "undated")
    assert_rows_equal(read_ratings(), [("2024-02", 2), ("2024-03", 1), ("undated", 3)])
    assert read_folder_files(tmp_path / "rating_month=2024-03") == march_files
    with pytest.raises(ValueError):
        reload_month(make_ratings(4), str(tmp_path), "../2024-03")


def test_current_ratings_are_independent_of_batching(spark, odd_dir, tmp_path):
    ratings, feed = read_tables(spark, odd_dir, "ratings", "rating_feed")
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.load(ratings)
    initial_count = current_ratings.read().count()
    with pytest.raises(SparkRuntimeException):
        current_ratings.merge("b2", make_failing_frame(feed))
    assert current_ratings.read().count() == initial_count

    for name, batch in make_overlapping_batches(feed, "rating_id"):
        current_ratings.merge(name, batch)
        current_ratings.table.compact()
    assert_matches_sql(
        current_ratings.read(), sql_statements()["upsert_ratings"], odd_dir
    )


def test_late_update_does_not_restore_deleted_row_after_compaction(spark, tmp_path):
    def make_update(update_id, day, movie_id, title):
        row = (update_id, utc(2025, 1, day), title is None, *movie(movie_id, title))
        return table(spark, "movie_updates", [row])

    catalogue = Catalogue(spark, str(tmp_path))
    movies = [
        movie("1", "Old"),
        movie("2", "Old"),
        movie("2", "Older"),
        *[movie(None, "Lost")] * 2,
    ]
    catalogue.load(table(spark, "movies", movies))
    catalogue.merge(
        "newer", make_update(1, 9, "1", None).union(make_update(2, 9, "2", "New"))
    )
    catalogue.table.compact()
    catalogue.merge(
        "older",
        make_update(3, 2, "1", "Revived").union(make_update(4, 2, "2", "Stale")),
    )
    assert_rows_equal(
        catalogue.read().select("id", "title", "update_id"),
        [("2", "New", 2), (None, "Lost", None), (None, "Lost", None)],
    )


def test_point_in_time_history_matches_catalogue_snapshot(spark, odd_dir, tmp_path):
    movies, updates = read_tables(spark, odd_dir, "movies", "movie_updates")
    as_of = F.lit(utc(2025, 1, 1, 12))
    catalogue = Catalogue(spark, str(tmp_path))
    catalogue.load(movies)
    catalogue.merge("until-then", updates.filter(F.col("changed_at") <= as_of))

    out_of_range = (as_of < F.col("valid_from")) | (as_of >= F.col("valid_to"))
    snapshot = build_catalogue_history(movies, updates).filter(
        ~out_of_range.eqNullSafe(True)
    )
    assert_rows_equal(
        snapshot.select(movies.columns), catalogue.read().select(movies.columns)
    )


def test_refresh_does_not_double_count_ratings_after_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    ratings, feed, movies = read_tables(
        spark, odd_dir, "ratings", "rating_feed", "movies"
    )
    ranking = IncrementalRanking(spark, str(tmp_path))
    ranking.load(ratings)
    ranking.publish(movies)
    initial_version = ranking.published_version()

    first_batch, *remaining_batches = make_overlapping_batches(feed, "rating_id")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(BatchTable, "read_batch", stop)
        ranking.take_in(*first_batch)
    ranking.load(make_failing_frame(ratings))
    for name, batch in remaining_batches:
        ranking.take_in(name, batch)
    ranking.publish(movies)
    changes = ranking.changes_since(initial_version)
    assert_matches_sql(changes, sql_statements()["refresh_top_movies"], odd_dir)


def test_refresh_without_new_ratings_leaves_top_movies_unchanged(
    spark, tiny_dir, tmp_path
):
    first_run = run_refresh_top_movies(spark, tiny_dir, str(tmp_path)).filter(
        "change != 'left'"
    )
    second_run = run_refresh_top_movies(spark, tiny_dir, str(tmp_path))
    expected = first_run.withColumns(
        {"change": F.lit("kept"), "old_avg": F.col("new_avg")}
    )
    assert_rows_equal(second_run, expected)


@pytest.fixture
def append(spark, tmp_path):
    """Seed the input tables in tmp_path and return a function that writes one file to a table."""

    def write_file(name, rows, mode="append"):
        table(spark, name, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet", mode
        )

    write_file("movies", [movie("1", "One", "war"), movie("2", "Two", "war")])
    write_file(
        "ratings", [(str(n), item_id, 4, 0) for n in range(50) for item_id in "12"]
    )
    feed = [(n, str(n), "1", 4, n, utc(2025, 1, 10 + n % 9)) for n in range(1, 1000)]
    write_file("rating_feed", feed)
    write_file(
        "movie_updates",
        [(n, ts, False, *movie(user, "Old")) for n, user, *_, ts in feed],
    )
    return write_file


LATE_RATING = ("rating_feed", (0, "late", "2", 5, 0, utc(2025, 1, 1)))
LATE_UPDATE = ("movie_updates", (0, utc(2025, 1, 1), False, *movie("late", "New")))


@pytest.mark.parametrize(
    "job, late_row, its_effect",
    [
        (run_upsert_ratings, LATE_RATING, "user_id = 'late'"),
        (run_upsert_movies, LATE_UPDATE, "id = 'late'"),
        (run_refresh_top_movies, LATE_RATING, "item_id = '1' AND change = 'left'"),
    ],
)
def test_rerun_reads_and_writes_only_new_data(
    spark, tmp_path, append, job, late_row, its_effect
):
    def run_job():
        return job(spark, str(tmp_path), f"{tmp_path}/state")

    assert run_job().filter(its_effect).count() == 0
    append(late_row[0], [late_row[1]])
    with task_totals(spark) as metrics:
        result = run_job()
    assert 0 < metrics["outputRecords"] < 10 and metrics["inputRecords"] < 100
    assert result.filter(its_effect).count() == 1


def test_catalogue_change_alone_republishes_top_movies(spark, tmp_path, append):
    run_refresh_top_movies(spark, str(tmp_path), f"{tmp_path}/state")
    append("movies", [movie("2", "Two", "war")], mode="overwrite")
    changes = run_refresh_top_movies(spark, str(tmp_path), f"{tmp_path}/state")
    assert_rows_equal(
        changes.select("item_id", "change"), [("1", "left"), ("2", "kept")]
    )


def test_clean_dataset_writes_ratings_and_summary_counts(spark, odd_dir, tmp_path):
    cleaned = run_clean_dataset(spark, odd_dir, str(tmp_path))
    expected = cleaned.select("user_no", "item_no", "rating", "timestamp")
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/u.data", expected.schema, sep="\t"), expected
    )
    user_count, item_count = (
        cleaned.select(name).distinct().count() for name in ("user_id", "item_id")
    )
    info = b"".join(read_folder_files(tmp_path / "u.info").values()).decode()
    assert (
        info == f"{user_count} users\n{item_count} items\n{cleaned.count()} ratings\n"
    )
