"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import events, nested, raw_logs, requests, specs

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return discover_queries(events, raw_logs, requests, specs, nested)
