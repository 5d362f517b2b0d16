"""Arithmetic on timezone-naive (wall-clock) timestamps.

Clinical timestamps have no time zone. These helpers avoid ``date_trunc``, ``date_format`` and
``timestampdiff``, which convert through the session time zone and shift values in a DST gap.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.columns import column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NO_OFFSET = timedelta(0)

_UNIT_ALIASES = {
    "seconds": ("s", "sec", "second", "seconds"),
    "minutes": ("t", "min", "minute", "minutes"),
    "hours": ("h", "hour", "hours"),
    "days": ("d", "day", "days"),
}
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def duration(text: str) -> timedelta:
    """Parse a duration string such as ``'1H'``, ``'30min'`` or ``'1 day'``."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)?\s*([a-z]+)", text.strip().lower())
    for unit, aliases in _UNIT_ALIASES.items():
        if match and match[2] in aliases:
            return timedelta(**{unit: float(match[1] or 1)})
    raise ValueError(f"{text!r} is not a number of seconds, minutes, hours or days")


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def parse_wall_clock(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``, or null if invalid."""
    text = column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def window_start(
    timestamp: Column | str, length: timedelta, offset: timedelta = NO_OFFSET
) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``.

    Windows are aligned to 1970-01-01 00:00 plus ``offset``. Rows with a null timestamp are dropped.
    """
    if length <= timedelta(0):
        raise ValueError("A window must have a positive length")
    return F.window(
        column(timestamp),
        f"{length.total_seconds():f} seconds",
        startTime=f"{(offset % length).total_seconds():f} seconds",
    )["start"]


def to_calendar_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp``."""
    return column(timestamp).cast("date")


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to midnight, as a ``timestamp_ntz``."""
    return to_calendar_date(timestamp).cast("timestamp_ntz")


def last_date_in_interval(start: Column | str, end: Column | str) -> Column:
    """Return the last date in the interval ``[start, end)``, never earlier than the start date."""
    return F.greatest(
        to_calendar_date(start), to_calendar_date(column(end) - timedelta.resolution)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including the fractional part."""
    return (column(end) - column(start)).cast("decimal(20, 6)").cast("double")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 00:00, for use as the sort key of a range frame."""
    return (column(timestamp) - timestamp_ntz_literal("1970-01-01")).cast("bigint")
