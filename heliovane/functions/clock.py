"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps that fall in a DST gap. These helpers avoid that conversion, so results are the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOTS_PER_DAY = DAY // QUARTER_HOUR

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def steps_between(start: Column | str, end: Column | str, step: timedelta) -> Column:
    """Return the number of whole steps from ``start`` to ``end``, rounded towards zero."""
    start_col, end_col = (
        F.col(bound) if isinstance(bound, str) else bound for bound in (start, end)
    )
    return F.call_function(
        "div", end_col - start_col, F.expr(f"INTERVAL {micros(step)} MICROSECONDS")
    )


def to_micros(column: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch in local wall-clock time."""
    return steps_between(F.expr(_EPOCH_SQL), column, timedelta.resolution)


def from_micros(column: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", column, F.expr(_EPOCH_SQL))


def step_index(
    time_col: str, step: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Count whole steps from the epoch to the timestamp plus ``offset``. Both durations must be whole seconds."""
    return F.expr(
        f"floor((unix_timestamp(`{time_col}`) + {offset // SECOND}) / {step // SECOND}D)"
    )


def floor_time(column: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    return F.timestamp_add(
        "MICROSECOND", -F.pmod(to_micros(column), F.lit(micros(step))), column
    )


def ceil_time(column: Column | str, step: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``step``."""
    return F.timestamp_add(
        "MICROSECOND", F.pmod(-to_micros(column), F.lit(micros(step))), column
    )


def add_duration(column: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp."""
    return F.timestamp_add("MICROSECOND", F.lit(micros(duration)), column)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return steps_between(start, end, timedelta.resolution) / micros(HOUR)


def slot_of_day(time_col: str) -> Column:
    """Return the index of the 15-minute slot within the day, from 0 to 95."""
    return F.expr(f"hour(`{time_col}`) * 4 + int(minute(`{time_col}`) div 15)")


def replace_date(new_date: Column, column: Column | str) -> Column:
    """Replace the date part of ``column``, preserving the time of day."""
    return F.timestamp_add("DAY", F.datediff(new_date, F.to_date(column)), column)


def format_timestamp(column: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(column.cast("string"), 1, 19)


def format_date(column: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return F.to_date(column).cast("string")


def format_time_of_day(column: Column, *, seconds: bool = False) -> Column:
    """Format the time of day as ``HH:mm``, or as ``HH:mm:ss`` if ``seconds`` is set."""
    return F.substring(column.cast("string"), 12, 8 if seconds else 5)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if it is invalid.

    Feeds append a UTC offset, such as ``+08:00``, to timestamps that are already local. It is stripped, not applied.
    """
    local_text = F.regexp_extract(
        text, rf"^({_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})(?:\+|\z)", 1
    )
    return F.nullif(local_text, F.lit("")).try_cast("timestamp_ntz")
