"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reusetrace.queries import (
    caches,
    estimates,
    files,
    indexed,
    logs,
    models,
    ranges,
    reuse,
    streams,
    workload,
)

_MODULES = (
    reuse,
    ranges,
    indexed,
    files,
    caches,
    workload,
    logs,
    streams,
    estimates,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
