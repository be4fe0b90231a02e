"""Job registry and the reference SQL queries that independently define the expected results."""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from reelrank import plans, streaming

_ENTRY_POINT_PREFIX = "run_"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Map each job name to its `run_<job>(spark, data_dir)` entry point, in package order."""
    entry_points = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, value in vars(importlib.import_module(module.name)).items():
                if name.startswith(_ENTRY_POINT_PREFIX):
                    entry_points[name.removeprefix(_ENTRY_POINT_PREFIX)] = value
    return entry_points


def sql_statements() -> dict[str, str]:
    """Map the name of each job expressible in SQL to a DuckDB query over the site's tables."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
