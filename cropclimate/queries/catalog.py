"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cropclimate.queries import (
    harvests,
    loads,
    models,
    quality,
    streams,
    warehouse,
    weather,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (loads, warehouse, quality, harvests, weather, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
