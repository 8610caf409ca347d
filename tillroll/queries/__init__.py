"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables use scratch folders. If a query has a SQL equivalent, the adjacent
``<QUERY>_SQL`` constant defines it in DuckDB's dialect, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
_HELPER_MODULES = ("inputs", "shared_sql")


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's equivalent SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
