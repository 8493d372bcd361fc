"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tarnhouse.queries import (
    adhoc,
    checks,
    definitions,
    ingestion,
    loads,
    profiles,
    reads,
    streams,
    updates,
    upkeep,
    warehouse,
    writes,
)

Query = Callable[..., DataFrame]

_MODULES = (
    loads,
    definitions,
    writes,
    ingestion,
    reads,
    checks,
    adhoc,
    updates,
    upkeep,
    warehouse,
    profiles,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return this package's public functions whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has no fixed result."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
