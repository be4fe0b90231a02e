"""Command-line interface."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from reelrank.catalog import jobs
from reelrank.errors import ReelrankError
from reelrank.plans.publishing import flow, folders, job
from reelrank.session import get_session
from reelrank.storage import exists
from reelrank.streaming import follow


def list_jobs(argv: Sequence[str]) -> None:
    """Handle the `jobs` command: print each job's name and summary."""
    argparse.ArgumentParser(
        prog="reelrank jobs", description="List the jobs."
    ).parse_args(argv)
    for name, entry_point in jobs().items():
        print(f"{name:<33}{inspect.getdoc(entry_point).splitlines()[0]}")


def execute_job(argv: Sequence[str]) -> None:
    """Handle the `run` command, exposing each entry point's optional parameters as options."""
    entry_points = jobs()
    parser = argparse.ArgumentParser(
        prog="reelrank run", description="Run one job on the tables."
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="see 'jobs'"
    )
    for name, entry_point in entry_points.items():
        job_parser = subparsers.add_parser(
            name, description=inspect.getdoc(entry_point)
        )
        job_parser.add_argument(
            "--data-dir", required=True, help="folder with the Parquet tables"
        )
        job_parser.add_argument(
            "--result-dir", help="new folder for the result; else it is shown"
        )
        for parameter in inspect.signature(entry_point).parameters.values():
            if parameter.default is not parameter.empty:
                _add_option(job_parser, parameter.name, parameter.default)
    options = vars(parser.parse_args(argv))

    name = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = get_session(f"reelrank-{name}")
    if result_dir and exists(spark, result_dir):
        parser.error(f"{result_dir} exists already")
    result_df = entry_points[name](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(job.PREVIEW_ROWS, truncate=80)


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "output_dir":
        parser.add_argument(flag, required=True, help="folder for what the job stores")
    elif default is None:
        parser.add_argument(flag)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(flag, type=type(default[0]), nargs="+", default=default)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


COMMANDS = {
    "flow": (flow.main, "land the inputs, rank the genres and publish one file"),
    "top-movies": (job.main, "rank the genres from delimited files"),
    "consolidate": (folders.main, "merge the part files of working folders"),
    "follow": (follow.main, "run a streaming job on files as they arrive"),
    "run": (execute_job, "run any job on the stored tables"),
    "jobs": (list_jobs, "list the jobs"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Invalid arguments print usage and exit with 2."""
    parser = argparse.ArgumentParser(
        prog="reelrank",
        description="Jobs for a movie-rating site.",
        epilog="\n".join(
            f"{name:<13}{help_text}" for name, (_, help_text) in COMMANDS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=COMMANDS)
    parser.add_argument(
        "arguments", nargs=argparse.REMAINDER, help="see 'reelrank COMMAND -h'"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    command, _ = COMMANDS[args.command]
    try:
        command(args.arguments)
    except ReelrankError as error:
        print(f"reelrank: {error}", file=sys.stderr)
        return 1
    return 0
