"""Test the output that ingest jobs write to storage. The malformed lines are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException

from reelrank.plans.ingest.deliveries import union_line_tables, list_deliveries
from reelrank.plans.ingest.encoding import repair_movie_encoding
from reelrank.plans.ingest.landing import audit_landed_inputs, land_missing_inputs
from reelrank.plans.ingest.loading import run_land_typed_ratings
from reelrank.plans.ingest.quarantine import quarantine_rating_lines
from tests.support import (
    assert_rows_equal,
    make_failing_frame,
    read_folder_files,
    collect_sorted_rows,
    table,
    utc,
)

LANDED_FILES = {
    "delivery_id=1/u.data": "é\n\nlast\n".encode(),
    "delivery_id=1/u.item": b"Caf\xe9\n",
}


@pytest.fixture
def lines(spark):
    ratings = [(9, 1, "last"), (2, 1, "é"), (5, 1, ""), (3, 2, "stored already")]
    return union_line_tables(
        {
            "u.data": table(spark, "rating_lines", ratings),
            "u.item": table(spark, "movie_lines", [(1, 1, b"Caf\xe9")]),
        }
    )


@pytest.fixture
def inventory(spark):
    stored_objects = [
        (2, "u.data", 1, utc(2025, 1, 1)),
        (1, "U.DATA", 9, utc(2025, 1, 1)),
    ]
    return table(spark, "store_objects", stored_objects)


def test_landing_copies_only_missing_files_and_preserves_content(
    lines, inventory, tmp_path
):
    assert_rows_equal(
        land_missing_inputs(lines, inventory, str(tmp_path)),
        [
            (1, "u.data", "copied", 3, 9),
            (1, "u.item", "copied", 1, 5),
            (2, "u.data", "skipped", None, None),
        ],
    )
    assert read_folder_files(tmp_path) == LANDED_FILES


def test_landing_is_idempotent(lines, inventory, tmp_path):
    def get_mtimes():
        return [(tmp_path / path).stat().st_mtime_ns for path in LANDED_FILES]

    land_missing_inputs(lines, inventory, str(tmp_path))
    original_mtimes = get_mtimes()
    rerun_result = land_missing_inputs(lines, inventory, str(tmp_path))
    assert {row.outcome for row in rerun_result.collect()} == {"skipped"}
    assert (read_folder_files(tmp_path), get_mtimes()) == (
        LANDED_FILES,
        original_mtimes,
    )


def test_rerun_completes_interrupted_landing(spark, lines, inventory, tmp_path):
    with pytest.raises(SparkRuntimeException):
        land_missing_inputs(make_failing_frame(lines), inventory, str(tmp_path))
    (tmp_path / "_drafts-of-a-killed-run").mkdir()
    (tmp_path / "_drafts-of-a-killed-run" / "u.data").write_text("é")
    assert list_deliveries(spark, str(tmp_path)).count() == 0

    land_missing_inputs(lines, inventory, str(tmp_path))
    audit = audit_landed_inputs(lines, list_deliveries(spark, str(tmp_path)))
    assert_rows_equal(
        audit.select("delivery_id", "status"), [(1, "ok"), (1, "ok"), (2, "missing")]
    )


def test_rerun_does_not_overwrite_typed_ratings(spark, tiny_dir, empty_dir, tmp_path):
    initial_rows = collect_sorted_rows(
        run_land_typed_ratings(spark, tiny_dir, str(tmp_path))
    )
    assert (
        initial_rows
        and collect_sorted_rows(run_land_typed_ratings(spark, empty_dir, str(tmp_path)))
        == initial_rows
    )


def test_encoding_repair_converts_to_utf8_losslessly(spark, tmp_path):
    raw_lines = {
        3: "é".encode(),
        1: b"\xe9\x80",
        2: b"",
        4: b"\xed\xa0\x80",
        5: b"\xc0\xaf",
    }
    lines = table(
        spark,
        "movie_lines",
        [(line_id, 7, line) for line_id, line in raw_lines.items()],
    )
    repaired = repair_movie_encoding(lines, str(tmp_path)).collect()
    assert {
        row.line_id: row.line.encode(row.source_encoding) for row in repaired
    } == raw_lines
    assert read_folder_files(tmp_path) == {
        "delivery_id=7/u.item": "é\x80\n\né\ní\xa0\x80\nÀ¯\n".encode()
    }


def test_every_rating_line_is_ignored_accepted_or_rejected(spark, tmp_path):
    rejection_reasons = {
        "1\t2\t3": "field_count",
        "1\t2\t3\t4\t": "field_count",
        "\x0c": "field_count",
        "1\t" * 50_000: "field_count",
        '""\t2\tx\tx': "missing_id",
        "1\t2\t3 \tx": "bad_rating",
        "1\t2\t6\tx": "off_scale",
        "1\t2\t3\t": "bad_timestamp",
        "1\t2\t3\t9223372036854775808": "bad_timestamp",
    }
    raw_lines = [*rejection_reasons, "", " \t", '"a\tb"\t2\t+5\t60']
    lines = table(
        spark,
        "rating_lines",
        [(line_id, 1, line) for line_id, line in enumerate(raw_lines)],
    )
    for _ in range(2):
        rejected = quarantine_rating_lines(
            lines, f"{tmp_path}/ratings", f"{tmp_path}/quarantine"
        )
        assert_rows_equal(rejected.select("line", "reason"), rejection_reasons.items())
        accepted = spark.read.parquet(f"{tmp_path}/ratings")
        assert_rows_equal(accepted, [("a\tb", "2", 5, utc(1970, 1, 1, 0, 1))])
