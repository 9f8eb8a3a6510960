"""Helpers for array and map columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    create_map,
    lit,
    shiftright,
    sort_array,
    transform,
)


def literal_map(mapping: Mapping) -> Column:
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating an expensive ``value`` only once even if ``fn`` references it repeatedly."""
    return transform(array(value), fn)[0]


def array_median(values: Column) -> Column:
    """Return the exact median of a non-empty array, averaging the two middle values if its length is even."""
    size = F.size(values)
    lower = shiftright(size - 1, 1)
    upper = shiftright(size, 1)
    return evaluate_once(
        sort_array(values),
        lambda sorted_values: (sorted_values[lower] + sorted_values[upper]) / 2,
    )
