"""Registry of built-in queries by name. A query takes a session and a dataset folder, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import queries as analytics
from spokehouse.models import queries as models
from spokehouse.plans import queries as plans
from spokehouse.quality import queries as quality
from spokehouse.sources import queries as sources
from spokehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (sources, plans, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
