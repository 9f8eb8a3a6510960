"""Date and timestamp helpers. Timestamps are ``timestamp_ntz`` in UTC; nothing depends on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    second,
    substring,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def hours(count: int | Column) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def midnight(day: Column | str) -> Column:
    return _to_column(day).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    return midnight(day_of(timestamp)) + hours(hour(timestamp))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def is_in_dates(date_column: str, dates: Iterable[dt.date]) -> Column:
    """Build an ``IN`` predicate on date literals, which enables partition pruning and row group skipping."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(dates)))
    return expr(f"`{date_column}` IN ({literals})") if literals else lit(False)


def is_weekend(timestamp: Column | str) -> Column:
    return weekday(day_of(timestamp)) >= 5


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since midnight."""
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def format_snapshot_date(day: Column | str) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return _to_column(day).cast("string")


def parse_local_date(report_time: Column) -> Column:
    """Parse a report time's local date, ignoring the UTC offset. Return null unless it starts with a valid date."""
    return when(
        report_time.rlike(rf"\A{_DATE_PATTERN}"),
        substring(report_time, 1, 10).try_cast("date"),
    )


def parse_utc_timestamp(report_time: Column) -> Column:
    """Parse a report time like '2024-12-31T00:30:00+01:00' (or with a 'Z' offset) to UTC. Other formats yield null."""
    local_time = substring(report_time, 1, 19).try_cast("timestamp_ntz")
    sign = substring(report_time, 20, 1)
    offset = make_dt_interval(
        hours=substring(report_time, 21, 2).cast("int"),
        mins=substring(report_time, 24, 2).cast("int"),
    )
    utc_time = (
        when(sign == "+", local_time - offset)
        .when(sign == "-", local_time + offset)
        .otherwise(local_time)
    )
    return when(report_time.rlike(_TIMESTAMP_PATTERN), utc_time)
