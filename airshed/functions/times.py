"""Expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session
time zone, which shifts any that fall in a daylight-saving gap. This module uses dates, time fields
and intervals instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    substring_index,
    trunc,
    unix_date,
    when,
)

from airshed.schemas import quoted

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)

# Units of a bucket size such as "15m" or "3M".
_UNIT_SECONDS = {"s": 1, "m": 60, "h": 3_600, "d": 86_400, "w": 604_800}
_UNIT_MONTHS = {"M": 1, "y": 12}
_FIRST_MONDAY_SECONDS = 4 * 86_400


def utc_literal(text: str) -> Column:
    """A constant time, written like ``2022-03-01`` or ``2022-03-01 08:00:00``."""
    return lit(text).cast("timestamp_ntz")


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction and offset to UTC, truncated to seconds.

    ``T`` may replace the space, and a missing offset means UTC. Other formats and invalid dates return null.
    """
    local_time = substring(text, 1, 19).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        local_time - expr("INTERVAL 1 MINUTE") * offset_minutes,
    )


def format_time(col_name: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(col(col_name).cast("string"), ".", 1)


def in_year(col_name: str, year: int) -> Column:
    """Check that a timestamp is in a calendar year, using a range to allow predicate pushdown."""
    timestamp = col(col_name)
    return (timestamp >= utc_literal(f"{year:04d}-01-01")) & (
        timestamp < utc_literal(f"{year + 1:04d}-01-01")
    )


def truncate_to_day(col_name: str) -> Column:
    """Return the date part of a timestamp."""
    return col(col_name).cast("date")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(truncate_to_day(col_name), "month")


def to_epoch_hour(col_name: str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours map to consecutive integers."""
    return expr(f"unix_date(date({quoted(col_name)})) * 24L + hour({quoted(col_name)})")


def to_epoch_day(col_name: str) -> Column:
    """Return days since the Unix epoch."""
    return unix_date(truncate_to_day(col_name))


def to_epoch_month(col_name: str) -> Column:
    """Return calendar months since the Unix epoch."""
    return expr(
        f"(year({quoted(col_name)}) - 1970) * 12 + month({quoted(col_name)}) - 1"
    )


def hour_start(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return expr(_EPOCH) + expr("INTERVAL 1 HOUR") * epoch_hour


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to a date."""
    return date_from_unix_date(floor(epoch_hour / 24).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def parse_bucket_size(size: str) -> tuple[int, int]:
    """Parse a bucket size such as ``6h`` or ``3M`` into (months, seconds), one of which is 0."""
    match = re.fullmatch(r"([1-9]\d*)([smhdwMy])", size)
    if not match:
        raise ValueError(
            f"A bucket size is a count and one of s, m, h, d, w, M, y; got {size!r}."
        )
    count, unit = int(match[1]), match[2]
    return count * _UNIT_MONTHS.get(unit, 0), count * _UNIT_SECONDS.get(unit, 0)


def time_bucket(col_name: str, size: str) -> Column:
    """Truncate a timestamp to the start of its bucket of the given size.

    Months and years are calendar-aligned and weeks begin on Monday. Buckets are counted from 1970.
    """
    months, seconds = parse_bucket_size(size)
    if months:
        start_month = to_epoch_month(col_name) - pmod(
            to_epoch_month(col_name), lit(months)
        )
        return add_months(expr("DATE '1970-01-01'"), start_month).cast("timestamp_ntz")
    quoted_col = quoted(col_name)
    origin = _FIRST_MONDAY_SECONDS if size.endswith("w") else 0
    epoch_seconds = f"unix_date(date({quoted_col})) * 86400L"
    if seconds % 86_400:
        epoch_seconds += f" + hour({quoted_col}) * 3600"
    if seconds % 3_600:
        epoch_seconds += f" + minute({quoted_col}) * 60 + second({quoted_col})"
    start_seconds = f"{epoch_seconds} - pmod({epoch_seconds} - {origin}, {seconds})"
    return expr(f"{_EPOCH} + INTERVAL 1 SECOND * ({start_seconds})")
