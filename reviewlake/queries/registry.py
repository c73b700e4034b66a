"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewlake.queries import (
    insights,
    loading,
    lookups,
    models,
    pages,
    quality,
    runs,
    sentiment,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        runs,
        loading,
        pages,
        lookups,
        models,
        quality,
        sentiment,
        insights,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
