"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new scratch directory; call the underlying job to choose the output
path. Queries that can be expressed in SQL have a ``*_SQL`` constant with the DuckDB equivalent, and
the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("inputs", "sql")


def catalog() -> dict[str, Query]:
    """Return all built-in queries, keyed by name and ordered by module."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _HELPER_MODULES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
