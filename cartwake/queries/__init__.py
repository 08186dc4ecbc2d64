"""Named queries for every job and report, each a function of a session and an input directory.

Queries never modify that directory. Those that write data use a new warehouse in the cluster's
shared directory and return what they wrote. For a persistent warehouse, pass one to the functions
in ``jobs``, ``streaming`` and ``learning``, or use the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query functions defined in this package's public modules, keyed by name."""
    queries = {}
    for _, name, is_package in pkgutil.iter_modules(__path__):
        if not is_package and not name.startswith("_"):
            module = importlib.import_module(f"{__name__}.{name}")
            functions = inspect.getmembers(module, inspect.isfunction)
            queries |= {
                key: query
                for key, query in functions
                if query.__module__ == module.__name__
            }
    return queries
