"""Shared helpers for building test data and comparing results."""

import datetime
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.schemas import GENRES, MOVIE_FIELDS
from reelrank.sources.tables import TABLE_SCHEMAS

VALID_RATINGS_SQL = """(
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""
ITEM_GENRES_SQL = f"""(
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies ON {", ".join(GENRES)} INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
)"""


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def movie(movie_id, title, *genres, release_date=None, **flags):
    """Build a movie row with the given genres set to 1 and any overrides from `flags`."""
    fields = dict.fromkeys(MOVIE_FIELDS) | {
        "id": movie_id,
        "title": title,
        "release_date": release_date,
    }
    return (
        *fields.values(),
        *(flags.get(genre, int(genre in genres)) for genre in GENRES),
    )


def utc(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.UTC)


def seconds(*parts):
    return int(utc(*parts).timestamp())


def _sort_key(row):
    values = [(isinstance(value, float), value) for value in row]
    exact_values = [repr(value) for is_float, value in values if not is_float]
    return exact_values, [round(value, 7) for is_float, value in values if is_float]


def _to_utc(value):
    if not isinstance(value, datetime.datetime):
        return value
    return (
        value.astimezone(datetime.UTC)
        if value.tzinfo
        else value.replace(tzinfo=datetime.UTC)
    )


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list of tuples in canonical order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in (path.stem for path in Path(data_dir).glob("*.parquet")):
            conn.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(expected_field.type):
            assert actual_field.type == expected_field.type, actual_field.name
    assert_rows_equal(actual, expected)


def get_physical_plan(df):
    """Return the current physical plan of `df`."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df):
    """Execute `df` and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def task_totals(spark):
    """Yield input, output and shuffle metric totals for the block's tasks, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield totals
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        for metric in (
            "inputRecords",
            "outputRecords",
            "shuffleWriteRecords",
            "shuffleWriteBytes",
        ):
            totals[metric] += getattr(stage, metric)()


def max_task_shuffle_rows(spark, action):
    """Run `action` and return the maximum number of shuffle records read by a single task."""
    sc = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    first_stage_id = sc.dagScheduler().nextStageId()
    max_rows = 0
    action()
    sc.listenerBus().waitUntilEmpty()
    quantiles = gateway.new_array(gateway.jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        summary = sc.statusStore().taskSummary(stage_id, 0, quantiles)
        if summary.isDefined():
            max_rows = max(
                max_rows, summary.get().shuffleReadMetrics().readRecords().head()
            )
    return max_rows


def read_folder_files(root_dir):
    """Map relative paths to file contents under a local directory, excluding checksum files."""
    files = (
        path
        for path in Path(root_dir).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {str(path.relative_to(root_dir)): path.read_bytes() for path in files}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def make_failing_frame(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.filter(F.raise_error(F.lit("stopped for the test")).isNull())
