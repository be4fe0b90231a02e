"""Test the ranking job, the end-to-end publishing flow and working directory handling."""

import pytest

from reelrank import cli
from reelrank.errors import OutputNotReadyError
from reelrank.plans.publishing import flow, job
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    read_folder_files,
    stop,
    table,
)

INPUTS = {
    "u.data": b"1\t1\t5\t0\n2\t1\t4\t0\n3\t1\t4\t0\n1\t2\t5\t0\n",
    "u.item": b'1|"Caf\xc3\xa9|Bar"||||0|1|1\n2|Solo||||0|1\n',
    "u.user": b"1|30|F|cook|01234\n",
}
WINNERS = ['"Café|Bar"|action|4.33', '"Café|Bar"|adventure|4.33']
HEADER = "title|genre|avg_rating"


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for name, content in INPUTS.items():
        (source_dir / name).write_bytes(content)
    return source_dir


@pytest.fixture
def run_flow(spark, source, tmp_path):
    def run(*options, source_dir=source):
        path_args = [f"--source-dir={source_dir}", f"--home-dir={tmp_path}/home"]
        flow.main([*path_args, "--min-reviews=2", "--precision=2", *options], spark)

    return run


def published(tmp_path):
    (content,) = read_folder_files(tmp_path / "home" / "published").values()
    header, *lines = content.decode().splitlines()
    return [header, *sorted(lines)]


def test_job_previews_and_overwrites_output(spark, source, tmp_path, capsys):
    path_args = [f"--input-dir={source}", f"--output-dir={tmp_path}/out"]
    job.main(["2", "2", *path_args, "--preview"], spark)
    assert "4.33" in capsys.readouterr().out
    rerun_result = job.main(["1", "1", *path_args], spark)
    assert capsys.readouterr().out == ""
    assert_rows_equal(
        rerun_result, [("Solo", "action", 5.0), ("Café|Bar", "adventure", 4.3)]
    )


@pytest.mark.parametrize("numbers", [[], ["50"], ["fifty", "4"], ["50", "4.5"]])
def test_invalid_job_arguments_print_usage(numbers, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["top-movies", *numbers, "--input-dir=in", "--output-dir=out"])
    assert exc_info.value.code != 0
    assert "usage: reelrank top-movies" in capsys.readouterr().err


def test_flow_runs_without_source_after_inputs_are_landed(run_flow, tmp_path):
    run_flow()
    assert published(tmp_path) == [HEADER, *WINNERS]
    landed_files = read_folder_files(tmp_path / "home" / "store")
    assert {path.split("/")[0] for path in landed_files} == set(INPUTS)

    run_flow("--min-reviews=1", source_dir=tmp_path / "gone")
    assert published(tmp_path) == [HEADER, WINNERS[1], "Solo|action|5.0"]
    assert read_folder_files(tmp_path / "home" / "store") == landed_files


@pytest.mark.parametrize(
    "stage", ["write_lines", "top_movies_job", "write_named_files"]
)
def test_flow_aborts_on_stage_failure_and_recovers_on_rerun(
    run_flow, tmp_path, monkeypatch, stage
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(flow, stage, stop)
        run_flow()
    assert not (tmp_path / "home" / "published").exists()
    run_flow()
    assert published(tmp_path) == [HEADER, *WINNERS]


def test_empty_ranking_is_published_only_if_allowed(run_flow, tmp_path):
    run_flow()
    with pytest.raises(OutputNotReadyError):
        run_flow("--min-reviews=9", "--require-rows")
    assert published(tmp_path) == [HEADER, *WINNERS]
    run_flow("--min-reviews=9")
    assert published(tmp_path) == [HEADER]


def test_publishing_fails_without_a_csv_file(spark, source, tmp_path):
    (tmp_path / "result.csv").write_text("earlier")
    with pytest.raises(OutputNotReadyError):
        flow.publish(spark, str(source), f"{tmp_path}/result.csv")
    assert (tmp_path / "result.csv").read_text() == "earlier"
