"""Tests for streaming jobs with out-of-order data, duplicate deliveries and crashes."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelrank.catalog import sql_statements
from reelrank.operators.batches import split_by_time
from reelrank.sinks.batch_table import BatchTable
from reelrank.sources.tables import read_table, read_tables
from reelrank.streaming import follow
from reelrank.streaming.activity import RatingSessions
from reelrank.streaming.feed import read_feed
from reelrank.streaming.loading import read_loaded_ratings, run_stream_load_ratings
from reelrank.streaming.rankings import CurrentAverages, LiveTopMovies, ThresholdAlerts
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    table,
    task_totals,
    utc,
)


@pytest.fixture
def inbox(tmp_path):
    return f"{tmp_path}/inbox"


def append_to_inbox(df, inbox):
    df.write.parquet(inbox, mode="append")


def make_job(spark, name, data_dir, output_dir, **options):
    job_class, static_tables = follow.FEED_JOBS[name]
    return job_class(
        spark, str(output_dir), *read_tables(spark, data_dir, *static_tables), **options
    )


@pytest.mark.parametrize("name", follow.FEED_JOBS)
def test_job_handles_out_of_order_data_and_mid_batch_crash(
    spark, odd_dir, tmp_path, inbox, monkeypatch, name
):
    def run_job():
        dir_args = [
            f"--inbox={inbox}",
            f"--output-dir={tmp_path}",
            f"--data-dir={odd_dir}",
        ]
        follow.main([name, *dir_args], spark)
        return make_job(spark, name, odd_dir, tmp_path)

    def add_then_crash(*args, original_add=BatchTable.add):
        original_add(*args)
        raise SimulatedCrash

    first, second, third = read_table(spark, odd_dir, "rating_feed").randomSplit(
        [1.0] * 3, seed=1
    )
    append_to_inbox(first, inbox)
    run_job()
    append_to_inbox(second, inbox)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "add", add_then_crash)
        run_job()
    append_to_inbox(third.union(first), inbox)
    assert_matches_sql(run_job().result(), sql_statements()[name], odd_dir)


@pytest.mark.parametrize("name", ["stream_route_feed", "stream_trending_movies"])
def test_drops_late_duplicates_with_bounded_state(
    spark, odd_dir, tmp_path, inbox, name
):
    job = make_job(spark, name, odd_dir, tmp_path, max_disorder=0)
    feed = read_table(spark, odd_dir, "rating_feed")
    for batch in split_by_time(feed, "received_at", 3).values():
        append_to_inbox(batch, inbox)
        job.catch_up(inbox)
    for _ in range(2):
        append_to_inbox(feed, inbox)
        query = job.start(read_feed(spark, inbox))
        query.awaitTermination()
    assert_matches_sql(job.result(), sql_statements()[name], odd_dir)
    (dedup_state,) = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedup_state.numRowsTotal < feed.count() / 5


def test_late_rating_merges_two_sessions(spark, tmp_path, inbox):
    start = utc(2025, 1, 1, 12)

    def time_at(offset):
        return start + datetime.timedelta(seconds=offset)

    def ingest_and_sessionize(*offsets):
        rows = [
            (offset, "u", None, 4, int(time_at(offset).timestamp()), time_at(7200))
            for offset in offsets
        ]
        append_to_inbox(table(spark, "rating_feed", rows), inbox)
        sessions = RatingSessions(spark, str(tmp_path)).catch_up(inbox).result()
        return sessions.select("first_at", "last_at", "count_rating")

    assert_rows_equal(
        ingest_and_sessionize(0, 3600, 5401),
        [(time_at(t), time_at(t), 1) for t in (0, 3600, 5401)],
    )
    assert_rows_equal(
        ingest_and_sessionize(1800),
        [(time_at(0), time_at(3600), 3), (time_at(5401), time_at(5401), 1)],
    )
    assert_rows_equal(
        ingest_and_sessionize(10),
        [(time_at(0), time_at(3600), 4), (time_at(5401), time_at(5401), 1)],
    )


def test_running_query_updates_top_movie_when_ranking_changes(
    spark, odd_dir, tmp_path, inbox
):
    def append_ratings(*ratings):
        rows = [
            (id_, "u", item_id, rating, 0, utc(2025, 1, 1))
            for id_, item_id, rating in ratings
        ]
        append_to_inbox(table(spark, "rating_feed", rows).coalesce(1), inbox)

    movies = read_table(spark, odd_dir, "movies").withColumn("war", F.lit(1))
    job = LiveTopMovies(spark, str(tmp_path), movies, min_reviews=1)
    append_ratings((1, "5", 5), (2, "6", 4))
    query = job.start(read_feed(spark, inbox), interval="1 second")
    try:
        top_ids = []
        for new_ratings in ([], [(3, "5", 1)]):
            append_ratings(*new_ratings)
            query.processAllAvailable()
            top_ids.append(
                {row.item_id for row in job.result().filter("genre = 'war'").collect()}
            )
    finally:
        query.stop()
    assert top_ids == [{"5"}, {"6"}]


def test_follow_command_processes_inbox(spark, odd_dir, tmp_path, inbox):
    name = "stream_top_movies"
    args = [name, f"--inbox={inbox}", f"--output-dir={tmp_path}"]
    with pytest.raises(SystemExit):
        follow.main(args, spark)
    append_to_inbox(read_table(spark, odd_dir, "rating_feed"), inbox)
    follow.main([*args, f"--data-dir={odd_dir}"], spark)
    top_movies = make_job(spark, name, odd_dir, tmp_path).result()
    assert_matches_sql(top_movies, sql_statements()[name], odd_dir)


def test_each_alert_is_written_once(spark, odd_dir, tmp_path):
    job = ThresholdAlerts(spark, str(tmp_path), read_table(spark, odd_dir, "ratings"))
    job.replay(read_table(spark, odd_dir, "rating_feed"), batch_count=4)
    batches = map(job.alerts.read_batch, job.alerts.batches())
    alerted_ids = [row.item_id for batch in batches for row in batch.collect()]
    assert alerted_ids == ["near", "new"]


def test_out_of_order_rating_emits_alert_correction(spark, tmp_path, inbox):
    job = ThresholdAlerts(
        spark, str(tmp_path), table(spark, "ratings", []), min_reviews=1
    )
    for day in (10, 2, 11):
        append_to_inbox(
            table(spark, "rating_feed", [(day, "u", "m", 4, 0, utc(2025, 1, day))]),
            inbox,
        )
        job.catch_up(inbox)
    batches = map(job.alerts.read_batch, job.alerts.batches())
    alerts = [
        (row.rating_id, row.is_correction)
        for batch in batches
        for row in batch.collect()
    ]
    assert alerts == [(10, False), (2, True)]
    assert_rows_equal(job.result().select("rating_id"), [(2,)])


def test_small_batch_reads_only_affected_current_ratings(spark, tmp_path, inbox):
    def append_ratings(first_id, user_count, rating):
        rows = [
            (first_id + n, str(n), "m", rating, first_id, utc(2025, 1, 1))
            for n in range(user_count)
        ]
        append_to_inbox(table(spark, "rating_feed", rows), inbox)

    job = CurrentAverages(spark, str(tmp_path))
    append_ratings(0, user_count=500, rating=2)
    job.catch_up(inbox)
    for batch_number, rating in enumerate([5, 1, 4], 1):
        append_ratings(1000 * batch_number, user_count=1, rating=rating)
        with task_totals(spark) as metrics:
            job.catch_up(inbox)
        assert metrics["inputRecords"] < 50
        assert_rows_equal(
            job.result(), [("m", 500, (499 * 2 + rating) / 500, batch_number)]
        )


def test_deliveries_are_staged_and_loaded_once(spark, tmp_path):
    def load_delivery(delivery_id):
        lines = table(spark, "rating_lines", [(delivery_id, delivery_id, "a\tb\t3\t0")])
        append_to_inbox(lines, f"{tmp_path}/rating_lines.parquet")
        totals = run_stream_load_ratings(spark, str(tmp_path), f"{tmp_path}/load")
        return totals.select("delivery_id", "row_count")

    assert_rows_equal(load_delivery(1), [(1, 1)])
    assert_rows_equal(load_delivery(-2), [(1, 1), (-2, 1)])


def test_file_load_resumes_with_new_files_only(spark, tmp_path):
    def write_and_load(delivery_id, filename, content):
        partition_dir = tmp_path / "store" / f"delivery_id={delivery_id}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / filename).write_text(content)
        dir_args = [f"--inbox={tmp_path}/store", f"--output-dir={tmp_path}/load"]
        follow.main(["stream_load_ratings", *dir_args], spark)
        return read_loaded_ratings(spark, f"{tmp_path}/load").select(
            "delivery_id", "rating"
        )

    assert_rows_equal(write_and_load(1, "u.data", "a\tb\t3\t0\n" * 2), [(1, 3), (1, 3)])
    assert_rows_equal(write_and_load(2, "u.user", "a|30\n"), [(1, 3), (1, 3)])
    assert_rows_equal(
        write_and_load(2, "u.data", "a\tb\t5\t0\n"), [(1, 3), (1, 3), (2, 5)]
    )
