"""Rolling intervals up to days, and fact rows up to the daily summary.

Both are plain aggregates, so each task combines its own rows before the shuffle and a dominant
queue or client costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.dates import DateWindow
from ringtally.functions.arithmetic import totals
from ringtally.functions.periods import in_date_windows
from ringtally.sources import schemas


def filter_date_window(rows: DataFrame, *windows: DateWindow) -> DataFrame:
    """Keep the rows whose ``row_date`` lies in one of the windows."""
    return rows.filter(in_date_windows(windows))


def _aggregate_counters(
    rows: DataFrame, keys: Sequence[str], sums: Sequence[str], peaks: Sequence[str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.expr(f"sum(`{name}`) AS `{name}`") for name in sums],
        *[F.expr(f"max(`{name}`) AS `{name}`") for name in peaks],
    )


def rollup_intervals(
    intervals: DataFrame,
    keys: Sequence[str] = schemas.INTERVAL_KEYS,
    sums: Sequence[str] = schemas.SUMMED_COUNTERS,
    peaks: Sequence[str] = schemas.PEAK_COUNTERS,
) -> DataFrame:
    """Add up the counters and keep the longest waits per combination of keys.

    Keys compare exactly and repeated rows all count. A counter that is null throughout a group
    stays null.
    """
    return _aggregate_counters(intervals, keys, sums, peaks)


def rollup_queue_days(intervals: DataFrame) -> DataFrame:
    """:func:`rollup_intervals` per known day and queue, the unnamed queue included."""
    return rollup_intervals(
        intervals.dropna(subset="row_date"), ("row_date", "vq_name")
    )


def aggregate_queue_totals(intervals: DataFrame, per: str, *counters: str) -> DataFrame:
    """Counters per named queue and non-null ``per`` (a day or an interval), nulls as 0."""
    return (
        intervals.dropna(subset=["vq_name", per])
        .groupBy("vq_name", per)
        .agg(*totals(*counters))
    )


def daily_summary(
    fact: DataFrame, keys: Sequence[str] = schemas.SUMMARY_KEYS
) -> DataFrame:
    """Roll fact rows up: longest waits and the freshness stamp by maximum, the rest by sum."""
    measures = [
        name
        for name in schemas.DAILY_SUMMARY_SCHEMA.names
        if name not in schemas.SUMMARY_KEYS
    ]
    summary = _aggregate_counters(
        fact, keys, schemas.SUMMED_MEASURES, schemas.PEAK_MEASURES
    )
    return summary.select(*keys, *measures)
