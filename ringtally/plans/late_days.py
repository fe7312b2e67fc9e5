"""Incrementally refresh the days that have received interval rows since the last run."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from ringtally.dates import dates_to_windows
from ringtally.operators.fact import (
    build_fact_from_rollup,
    rollup_reportable,
    source_high_water_mark,
)
from ringtally.operators.rollup import filter_date_window
from ringtally.plans.refresh import Mart
from ringtally.rules import RULES, Rules
from ringtally.sources.folders import read_if_present
from ringtally.sources.schemas import fields

WATERMARK_SCHEMA = StructType(fields(TimestampNTZType(), "loaded_at"))


def read_watermark(mart: Mart) -> datetime | None:
    """Return the latest processed ``loaded_at`` timestamp, or ``None`` before the first run."""
    watermarks = read_if_present(mart.spark, _watermark_path(mart), WATERMARK_SCHEMA)
    return watermarks.agg(F.max("loaded_at")).first()[0]


def write_watermark(mart: Mart, watermark: datetime) -> None:
    """Record that all rows loaded up to ``watermark`` have been processed."""
    watermark_df = mart.spark.range(1, numPartitions=1).select(
        _timestamp_ntz_literal(watermark).alias("loaded_at")
    )
    watermark_df.write.mode("append").parquet(_watermark_path(mart))


def refresh_days(
    intervals: DataFrame,
    attributes: DataFrame,
    mart: Mart,
    days: Collection[date],
    use_original_client: bool = False,
    rules: Rules = RULES,
) -> None:
    """Rebuild the given days in one pass, using the definitions in effect on each day."""
    if not days:
        return
    windows = dates_to_windows(days)
    fact_rows = build_fact_from_rollup(
        rollup_reportable(filter_date_window(intervals, *windows), attributes, rules),
        attributes,
        as_of=F.col("row_date"),
        use_original_client=F.lit(use_original_client),
        latest_day=source_high_water_mark(intervals, min(days)).scalar(),
        rules=rules,
    )
    mart.publish(fact_rows, windows, "refresh days")


def refresh_late_days(
    intervals: DataFrame,
    attributes: DataFrame,
    mart: Mart,
    use_original_client: bool = False,
    rules: Rules = RULES,
) -> list[date]:
    """Rebuild each day with rows newer than the stored watermark, and return those days.

    The watermark advances only after both tables are written, so the next run retries a failed one.
    """
    watermark = read_watermark(mart)
    new_intervals = (
        intervals
        if watermark is None
        else intervals.filter(F.col("loaded_at") > _timestamp_ntz_literal(watermark))
    )
    # Safe to collect: at most one row per calendar day.
    latest_load_by_day = dict(
        new_intervals.groupBy("row_date").agg(F.max("loaded_at")).collect()
    )
    stale_days = sorted(day for day in latest_load_by_day if day is not None)
    refresh_days(intervals, attributes, mart, stale_days, use_original_client, rules)
    if latest_load_by_day:
        write_watermark(mart, max(latest_load_by_day.values()))
    return stale_days


def _watermark_path(mart: Mart) -> str:
    return f"{mart.path}/arrival_marks"


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
