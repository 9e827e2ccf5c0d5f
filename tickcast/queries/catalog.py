"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickcast.queries import (
    accuracy,
    analyst,
    charts,
    feed,
    forecasting,
    indicators,
    listings,
    market,
    model_output,
    models,
    monitoring,
    series,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    feed,
    storage,
    series,
    forecasting,
    model_output,
    models,
    market,
    listings,
    charts,
    accuracy,
    indicators,
    monitoring,
    analyst,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
