"""Discovery of named queries."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "ingest",
    "lists",
    "features",
    "training",
    "scoring",
    "evaluation",
    "monitoring",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"{__package__}.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
