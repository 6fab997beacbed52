"""Registry of named queries and their SQL statements."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cashtide.plans import (
    cleaning,
    counterparties,
    dashboard,
    estimates,
    feed,
    ledger,
    loading,
    quality,
    report,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ledger,
    counterparties,
    dashboard,
    cleaning,
    steps,
    quality,
    report,
    loading,
    feed,
    estimates,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one, keyed by query name."""
    return {
        name: statement
        for name, query in named_queries().items()
        if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
    }
