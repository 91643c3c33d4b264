"""Discover the named queries and look up their equivalent SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closingbell.queries import (
    companies,
    comparisons,
    estimates,
    feeds,
    industry_reports,
    preparation,
    resizing,
    similarity,
    stock_reports,
    streams,
    time_series,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    preparation,
    companies,
    feeds,
    stock_reports,
    industry_reports,
    resizing,
    upkeep,
    comparisons,
    time_series,
    similarity,
    estimates,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the `<QUERY_NAME>_SQL` constant from the query's module, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
