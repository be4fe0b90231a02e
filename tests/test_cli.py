"""Tests for the generic CLI commands."""

import pytest

from reelrank import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)


def test_job_writes_to_given_output_and_result_dirs(spark, tiny_dir, tmp_path):
    dir_args = [f"--output-dir={tmp_path}/files", f"--result-dir={tmp_path}/result"]
    assert (
        cli.main(["run", "export_scored_movies", f"--data-dir={tiny_dir}", *dir_args])
        == 0
    )
    exported_df = spark.read.csv(f"{tmp_path}/files", sep="|", header=True)
    assert exported_df.count() == spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_job_without_file_output_rejects_output_dir(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "movie_genres", f"--data-dir={tiny_dir}", "--output-dir=unused"]
        )
    assert "unrecognized arguments: --output-dir" in capsys.readouterr().err


def test_job_parameters_are_exposed_as_cli_options(spark, tiny_dir, tmp_path):
    dir_args = [f"--data-dir={tiny_dir}", f"--result-dir={tmp_path}/result"]
    assert (
        cli.main(["run", "min_reviews_sweep", *dir_args, "--thresholds", "3", "7"]) == 0
    )
    assert {
        row.min_reviews for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {3, 7}


def test_does_not_overwrite_existing_result_dir(tiny_dir, tmp_path, capsys):
    (tmp_path / "notes").write_text("kept")
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "movie_genres",
                f"--data-dir={tiny_dir}",
                f"--result-dir={tmp_path}",
            ]
        )
    assert "exists already" in capsys.readouterr().err
    assert (tmp_path / "notes").read_text() == "kept"


@pytest.mark.parametrize("name", ["top_movies_by_month", "ratings_by_month_table"])
def test_month_option_writes_only_requested_partition(tiny_dir, tmp_path, name):
    dir_args = [f"--data-dir={tiny_dir}", f"--output-dir={tmp_path}"]
    assert cli.main(["run", name, *dir_args, "--month=2024-03"]) == 0
    assert [partition.name for partition in tmp_path.glob("*=*")] == [
        "rating_month=2024-03"
    ]
