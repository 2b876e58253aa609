"""Date and time arithmetic on ``timestamp_ntz`` values and integer date keys.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` depend on the session time zone and
give incorrect results around DST transitions. These helpers are time zone independent.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600

# An origin in year 1 keeps offsets positive, so truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def time_literal(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal; ``F.lit`` would attach a time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def _seconds_since_origin_sql(timestamp: str) -> str:
    return f"CAST({timestamp} - {_ORIGIN} AS BIGINT)"


def time_bucket(timestamp: str, seconds: int = 1) -> Column:
    """Return the index of the bucket of width ``seconds`` that contains ``timestamp``."""
    return expr(f"{_seconds_since_origin_sql(timestamp)} DIV {seconds}")


def time_bucket_start(bucket: str, seconds: int = 1) -> Column:
    """Return the start timestamp for a ``time_bucket`` index."""
    return expr(f"{_ORIGIN} + ({bucket}) * {seconds} * INTERVAL '1' SECOND")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start``, after truncating both to whole seconds."""
    return expr(
        f"{_seconds_since_origin_sql(end)} - {_seconds_since_origin_sql(start)}"
    )


def to_utc_timestamp_ntz(timestamp: str) -> Column:
    """Convert a time zone aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    epoch = time_literal(datetime(1970, 1, 1))
    return expr(f"{epoch} + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND")


def date_key(timestamp: str) -> Column:
    """Convert a timestamp or date to an integer YYYYMMDD key."""
    return expr(
        f"year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp})"
    )


def to_date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def date_from_key(key: str) -> Column:
    """Convert a YYYYMMDD key to a date."""
    return expr(
        f"make_date(CAST({key} DIV 10000 AS INT), {_month_from_key_sql(key)}, {key} % 100)"
    )


def year_from_key(key: str) -> Column:
    return expr(f"CAST({key} DIV 10000 AS INT)")


def _month_from_key_sql(key: str) -> str:
    return f"CAST({key} DIV 100 % 100 AS INT)"


def month_from_key(key: str) -> Column:
    return expr(_month_from_key_sql(key))


def month_number(year: str, month: str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return expr(f"CAST(({year}) * 12 + ({month}) - 1 AS INT)")


def month_number_from_timestamp(timestamp: str) -> Column:
    return month_number(f"year({timestamp})", f"month({timestamp})")


def month_number_from_key(key: str) -> Column:
    return month_number(f"{key} DIV 10000", _month_from_key_sql(key))


def month_label(month_index: str) -> Column:
    """Format a ``month_number`` as YYYY-MM. Formatting is slow, so apply it after aggregating."""
    return expr(
        f"format_string('%04d-%02d', {month_index} DIV 12, {month_index} % 12 + 1)"
    )


def iso_weekday(day: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return expr(f"weekday({day}) + 1")
