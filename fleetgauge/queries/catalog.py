"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.queries import (
    collector,
    live,
    messages,
    models,
    monitoring,
    preprocessing,
    series,
    stages,
    store,
)

_MODULES = (
    collector,
    messages,
    store,
    preprocessing,
    stages,
    monitoring,
    series,
    live,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
