"""Parsing of numeric values that feeds send as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

INTEGRAL_DECIMAL_TYPE = "decimal(10,0)"
"""Casting to this type rounds half away from zero. Casting to int would reject '12.0' and truncate 12.5."""


def is_plain_decimal(text: Column) -> Column:
    """Check whether text is an optional minus sign, one to nine digits and an optional fraction, e.g. '12' or '12.0'."""
    return text.rlike(r"\A-?[0-9]{1,9}(?:\.[0-9]+)?\z")


def count_from_text(text: Column) -> Column:
    """Parse a plain decimal string as an integer count. Returns null for any other text, such as '' or 'n/a'."""
    return when(
        is_plain_decimal(text), text.try_cast(INTEGRAL_DECIMAL_TYPE).try_cast("int")
    )
