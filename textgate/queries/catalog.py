"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from textgate.queries import (
    corpus,
    deliveries,
    evaluation,
    models,
    release,
    service,
    similarity,
    splits,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    corpus,
    deliveries,
    similarity,
    splits,
    models,
    evaluation,
    release,
    service,
    streams,
)
QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that match `QUERY_SIGNATURE`, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function) == QUERY_SIGNATURE
    }
