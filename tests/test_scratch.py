"""Tests for intermediate result storage and temporary Spark session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelrank.errors import ConfigurationError
from reelrank.scratch import (
    LoopState,
    iterate,
    materialize,
    materialize_with_metrics,
    get_scratch_root,
)
from reelrank.session import preferring


def test_materialize_writes_under_scratch_root(spark):
    root = get_scratch_root(spark).removeprefix("file:")
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(f"file://{root}/") for file in files)


def test_scratch_root_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_with_metrics_handles_statically_empty_dataframe(spark):
    df, metrics = materialize_with_metrics(
        spark.range(3).limit(0), "none", rows=F.count("*")
    )
    assert (df.count(), metrics.rows) == (0, 0)


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState("counter")
    first_df = state.save(spark.range(1))
    first_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    second_df = state.save(first_df.select((F.col("id") + 1).alias("id")))
    assert second_df.first().id == 1
    assert not first_file.exists()


@pytest.mark.parametrize("times", [0, 3, 7])
def test_iterate_runs_all_steps_and_materializes_result(spark, times):
    result = iterate(spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), times)
    assert result.first().id == times and result.inputFiles()


def test_preferred_settings_apply_only_to_unset_keys_and_revert_on_exit(
    spark, settings
):
    settings({"reelrank.test.chosen": "mine"})
    keys = ["reelrank.test.chosen", "reelrank.test.open"]
    with preferring(spark, dict.fromkeys(keys, "preferred")):
        assert [spark.conf.get(key) for key in keys] == ["mine", "preferred"]
    assert [spark.conf.get(key, None) for key in keys] == ["mine", None]
