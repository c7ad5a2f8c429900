"""Time parsing and duration expressions.

Durations are integer arithmetic on epoch seconds or microseconds so results
are exact and identical on every engine; no floating-point hour values are
rounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# ISO-8601 local date-time without zone (date, 'T' or space, time, up to six
# fraction digits), or a bare date.
_LOCAL_TIME_TEXT = r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"

_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_time(col: Column | str) -> Column:
    """Parse ISO local date-time text as a UTC wall-clock timestamp.

    Month-first dates, words, impossible dates and zone suffixes give null,
    never an error.
    """
    c = _c(col)
    return F.when(c.rlike(_LOCAL_TIME_TEXT), c.try_cast("timestamp"))


def parse_date_text(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else gives null."""
    c = _c(col)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, each truncated to its second."""
    return F.unix_timestamp(_c(end)) - F.unix_timestamp(_c(start))


def hundredths_of_hour(seconds: Column | str) -> Column:
    """Non-negative seconds as hours in hundredths, rounded half up."""
    return F.floor((_c(seconds) + F.lit(18)) / F.lit(36)).cast("bigint")


def hundredths_to_hours(hundredths: Column | str) -> Column:
    """Integer hundredths of an hour as ``decimal(10,2)`` hours, exactly."""
    return (_c(hundredths).cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


def whole_hours_between(start: Column | str, end: Column) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, rounded toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(_c(start))
    return (micros / F.lit(_MICROS_PER_HOUR)).cast("bigint")


def month_start(col: Column | str) -> Column:
    """The first instant of the value's month."""
    return F.date_trunc("month", _c(col))


def timestamp_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal from ISO text or a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")
