"""Named queries: each job and report as a function of a SparkSession and a data directory.

A query passes the directory's tables to library code and returns the result. Jobs write their
output to a scratch directory. Each module has a ``*_sql`` counterpart with the DuckDB reference SQL
used by the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridtide.plans import (
    consumption,
    dashboard,
    ingest,
    models,
    serving,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, streams, store, serving, dashboard, consumption, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
