"""Tests for sinks: named files, delimited exports, landing writes and batch tables."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelrank.schemas import SCORED_MOVIES
from reelrank.sinks.batch_table import BatchTable
from reelrank.sinks.delimited import write_scored_movies
from reelrank.sinks.landing import write_if_absent
from tests.support import assert_rows_equal, make_failing_frame


def test_scored_movies_are_quoted_only_where_needed(spark, tmp_path):
    expected = {
        (" A|B ", 4.0): '"A|B"|war|4.0',
        ('Say "hi"', 4.25): '"Say \\"hi\\""|war|4.25',
        ("#1", 0.0005): "#1|war|0.0005",
        ("", 2e9): '""|war|2000000000.0',
        (None, None): "|war|",
    }
    scored = spark.createDataFrame(
        [(title, "war", avg) for title, avg in expected], SCORED_MOVIES
    )
    for _ in range(2):
        write_scored_movies(scored.repartition(2), str(tmp_path), precision=4)
    parts = [path.read_text().splitlines() for path in tmp_path.glob("*.csv")]
    assert {part[0] for part in parts} == {"title|genre|avg_rating"}
    assert sorted(line for part in parts for line in part[1:]) == sorted(
        expected.values()
    )


def test_write_if_absent_skips_complete_targets_and_retries_partial_writes(
    spark, tmp_path
):
    def write_target(name, row_count):
        write = spark.range(row_count).write.mode("overwrite").parquet
        return write_if_absent(spark, f"{tmp_path}/{name}", write)

    (tmp_path / "plain file").write_text("kept")
    (tmp_path / "stopped").mkdir()
    (tmp_path / "stopped" / "part-0.parquet").write_text("cut short")
    assert [
        write_target("plain file", 1),
        write_target("stopped", 2),
        write_target("stopped", 3),
    ] == [False, True, False]
    assert spark.read.parquet(f"{tmp_path}/stopped").count() == 2


class TestBatchTable:
    SCHEMA = "key string, amount bigint"

    @pytest.fixture
    def sums(self, spark, tmp_path):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("amount").alias("amount"))

        path = f"{tmp_path}/sums [1]"
        return BatchTable(
            spark, path, self.SCHEMA, ["key"], sum_by_key, compact_every=3
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda **amounts: spark.createDataFrame(
            list(amounts.items()), self.SCHEMA
        )

    def test_is_empty_before_first_batch(self, sums):
        assert sums.read().columns == ["key", "amount"]
        assert (sums.read().count(), sums.version()) == (0, 0)

    def test_add_is_idempotent(self, sums, rows):
        sums.replace("start", rows(a=1, b=1))
        for _ in range(2):
            sums.add("monday", rows(b=2, c=2))
        assert_rows_equal(sums.read(), [("a", 1), ("b", 3), ("c", 2)])
        assert_rows_equal(sums.read_batch("monday"), [("b", 2), ("c", 2)])

    def test_existing_reader_sees_newly_committed_batches(self, spark, sums, rows):
        reader = BatchTable(spark, sums.path, self.SCHEMA)
        sums.add("monday", rows(a=1))
        assert reader.batches() == ["monday"]
        sums.replace("tuesday", rows(b=1))
        sums.add("wednesday", rows(c=1))
        assert_rows_equal(reader.read(), [("b", 1), ("c", 1)])

    def test_failed_batch_is_not_visible_and_can_be_retried(self, sums, rows):
        sums.add(0, rows(a=1))
        with pytest.raises(SparkRuntimeException):
            sums.add(1, make_failing_frame(rows(a=5)))
        assert_rows_equal(sums.read(), [("a", 1)])
        sums.add(1, rows(a=5))
        assert_rows_equal(sums.read(), [("a", 6)])

    def test_compaction_preserves_data_and_history(self, sums, rows):
        sums.add(0, rows(a=1))
        initial_snapshot = sums.read()
        for batch_id in [1, 2, 3, 1]:
            sums.add(batch_id, rows(a=1, b=batch_id))
        assert len(sums.superseded_folders()) == 3
        assert_rows_equal(sums.read(), [("a", 4), ("b", 6)])
        assert_rows_equal(
            sums.read_subset(lambda df: df.filter("key = 'b'")), [("b", 6)]
        )
        assert_rows_equal(initial_snapshot, [("a", 1)])
        assert_rows_equal(sums.read(version=2), [("a", 2), ("b", 1)])

    def test_defers_compaction_of_small_batches_until_pending_limit(
        self, spark, sums, rows, monkeypatch
    ):
        monkeypatch.setattr("reelrank.sinks.batch_table.MOST_PENDING_BATCHES", 6)
        sums.replace(
            "start", spark.range(100_000).selectExpr("string(id) key", "id amount")
        )
        compacted = []
        for batch_id in range(6):
            sums.add(batch_id, rows(a=1))
            compacted.append(bool(sums.superseded_folders()))
        assert compacted == [False] * 5 + [True]

    def test_compacts_appended_batches_to_reduce_directories_read(
        self, spark, tmp_path, rows
    ):
        def open_table():
            return BatchTable(spark, str(tmp_path), self.SCHEMA, compact_every=3)

        for batch_id in [*range(13), 0]:
            open_table().add(batch_id, rows(a=batch_id).coalesce(1))
        assert_rows_equal(
            open_table().read(), [("a", batch_id) for batch_id in range(13)]
        )
        assert (
            len({file.rpartition("/")[0] for file in open_table().read().inputFiles()})
            == 3
        )
        assert open_table().batches() == [str(batch_id) for batch_id in range(13)]
        assert_rows_equal(open_table().read(version=2), [("a", 0), ("a", 1)])

    def test_rejects_path_unsafe_batch_names(self, sums, rows):
        with pytest.raises(ValueError):
            sums.add("../elsewhere", rows(a=1))
