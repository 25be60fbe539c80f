"""Catalog of named queries, for lookup at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexigraph.queries import learning, links, pages, ranks, streams, words

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (words, ranks, links, pages, streams, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
