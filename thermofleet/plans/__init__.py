"""Predefined queries over a directory of input tables, each a function of `(spark, data_dir)`.

Queries that run a job create a fresh deployment in the shared directory, so inputs are never
modified and calls are isolated. Time-dependent queries take the time as a keyword argument.

Each module has a `*_sql` counterpart with brute-force reference implementations in DuckDB SQL.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "service",
    "feeds",
    "history",
    "calibration",
    "model",
    "snapshots",
    "accuracy",
    "stations",
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
