"""Date and time expressions.

Interval timestamps are timezone-naive. They are never converted to instants here, so the session
time zone and its daylight-saving gaps cannot shift a call into another hour.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringtally.dates import DateWindow
from ringtally.functions.arithmetic import as_column

SLOTS_PER_DAY = 48


def date_literal(day: date | None) -> Column:
    """Create a date literal. Supports ``None``, ``date.min`` and ``date.max``."""
    return F.lit(day and day.isoformat()).cast("date")


def in_date_windows(windows: Sequence[DateWindow], column: str = "row_date") -> Column:
    """Check whether the date falls in any window, in a form that supports predicate pushdown."""
    predicates = [
        f"`{column}` BETWEEN DATE'{w.start}' AND DATE'{w.end}'" for w in windows
    ]
    return F.expr(" OR ".join(predicates) or "false")


def month_start(day: Column | str = "row_date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(day, "month").alias("month")


def calendar_date(timestamp: Column | str) -> Column:
    """Cast a timezone-naive timestamp to a date."""
    return as_column(timestamp).cast("date")


def iso_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(calendar_date(timestamp)) + 1


def half_hour_slot(timestamp: Column | str) -> Column:
    """Return the half-hour slot of the day, from 0 to 47."""
    return F.hour(timestamp) * 2 + (F.minute(timestamp) >= 30).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timezone-naive timestamp to the hour."""
    return calendar_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def minutes(count: int) -> Column:
    """Create an interval literal of ``count`` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")
