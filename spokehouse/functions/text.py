"""Column expressions for station ids, city codes, name normalisation and partition values."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    lit,
    lower,
    pandas_udf,
    replace,
    rlike,
    substring_index,
    url_decode,
    url_encode,
)


def station_key(prefix: Column, code: Column) -> Column:
    """Build a station id that is unique across networks. A null code yields null, so validation can catch it."""
    return concat(prefix, lit("-"), code.cast("string"))


def network_prefix(station_id: Column | str) -> Column:
    """Extract the network prefix from a station id."""
    return substring_index(station_id, "-", 1)


def is_placeholder_code(code: Column | str) -> Column:
    """Check whether a city code is all zeros, the placeholder that feeds send for "no city"."""
    return rlike(code, lit(r"\A0+\z"))


def is_valid_city_code(code: Column | str) -> Column:
    """Check that a city code is not null or a placeholder. Codes are strings, so '01001' and '2A004' are valid."""
    return isnotnull(code) & ~is_placeholder_code(code)


def name_key(name: Column | str) -> Column:
    """Build the case-insensitive lookup key for a city name. Accents and whitespace are preserved."""
    return lower(name)


def normalise_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters.

    Spark has no built-in Unicode decomposition, so this uses a pandas UDF. Deduplicate names before applying it.
    """

    def to_alphanumeric(text: str) -> str:
        return "".join(
            char
            for char in unicodedata.normalize("NFD", text)
            if char.isalpha() or char.isdecimal()
        )

    @pandas_udf("string")
    def normalise_udf(names: pd.Series) -> pd.Series:
        return names.map(to_alphanumeric, na_action="ignore")

    return normalise_udf(name_key(name))


def encode_partition_value(value: Column | str) -> Column:
    """URL-encode a string as a partition value that is safe on any file system."""
    # Also escape double underscores to avoid colliding with Spark's null partition name, __HIVE_DEFAULT_PARTITION__.
    return replace(url_encode(value), lit("__"), lit("_%5F"))


def decode_partition_value(value: Column | str) -> Column:
    """Invert :func:`encode_partition_value`. Null decodes to "", as Spark reads empty partition values as null."""
    return url_decode(coalesce(value, lit("")))
