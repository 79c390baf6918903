"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rallyframe.queries import (
    clusters,
    experiments,
    features,
    ingest,
    production,
    regressions,
    reports,
    streams,
)

_QUERY_MODULES = (
    ingest,
    features,
    reports,
    regressions,
    clusters,
    production,
    experiments,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
