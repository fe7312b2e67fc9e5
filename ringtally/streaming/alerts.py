"""Alerts for queues whose abandon rate exceeds a threshold in a two-hour sliding window."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ringtally.dates import ONE_DAY, dates_to_windows
from ringtally.functions.arithmetic import ratio, total, totals
from ringtally.functions.periods import calendar_date
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.schemas import fields
from ringtally.streaming import batches

WINDOW_DURATION = "2 hours"
SLIDE_DURATION = "30 minutes"

HALF_HOURS_SCHEMA = StructType(
    [
        *fields(DateType(), "day"),
        *fields(StringType(), "vq_name"),
        *fields(TimestampNTZType(), "half_hour"),
        *fields(LongType(), "entered", "lost"),
    ]
)

ALERTS_SCHEMA = StructType(
    [
        *fields(DateType(), "day"),
        *fields(StringType(), "vq_name"),
        *fields(TimestampNTZType(), "period_start", "period_end"),
        *fields(LongType(), "entered", "lost"),
        *fields(DoubleType(), "lost_rate"),
    ]
)


@dataclass(frozen=True)
class AbandonAlerts:
    """Streaming job that maintains the abandon rate alert table under ``path``.

    Late data can update any past window, so Spark state could never be evicted. Running totals are
    stored in a half-hourly table instead. Each micro-batch recomputes only the affected days, which
    also retracts alerts that no longer meet the threshold.
    """

    spark: SparkSession
    path: str
    min_calls: int = 20
    tolerated_percent: int = 20

    def alerts(self) -> DataFrame:
        """Return the current alerts, based on all rows processed so far."""
        return self._alerts.read().drop("day")

    def start(self, intervals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query that updates the alert table from a stream of intervals."""
        calls = intervals.dropna(subset=["vq_name", "interval_start"]).select(
            "vq_name", "interval_start", "entered", "abandoned", "abandoned_invite"
        )
        writer = calls.writeStream.foreachBatch(self.apply_batch)
        return batches.start(writer, f"{self.path}/checkpoint", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently add a micro-batch to the half-hourly totals and refresh affected alerts."""
        batch_totals = (
            batch_df.groupBy(
                "vq_name",
                F.window("interval_start", SLIDE_DURATION)["start"].alias("half_hour"),
            )
            .agg(
                *totals("entered"),
                (total("abandoned") + total("abandoned_invite")).alias("lost"),
            )
            .withColumn("day", calendar_date("half_hour"))
        )
        with batches.cached_with_days(batch_totals) as days:

            def merge_totals() -> tuple[DataFrame, list[date]]:
                combined = self._half_hours.read(dates_to_windows(days)).unionByName(
                    batch_totals
                )
                by_half_hour = combined.groupBy("day", "vq_name", "half_hour")
                return by_half_hour.agg(*totals("entered", "lost")), days

            batches.apply_batch_idempotently(self._half_hours, batch_id, merge_totals)

        # A window that starts late in the evening extends into the next day.
        start_days = {*days, *(day - ONE_DAY for day in days)}
        input_days = {*start_days, *(day + ONE_DAY for day in days)}
        alerts = self._find_alerts(self._half_hours.read(dates_to_windows(input_days)))
        self._alerts.replace_date_range(alerts, dates_to_windows(start_days))

    def _find_alerts(self, half_hourly_totals: DataFrame) -> DataFrame:
        return (
            half_hourly_totals.groupBy(
                "vq_name", F.window("half_hour", WINDOW_DURATION, SLIDE_DURATION)
            )
            .agg(*totals("entered", "lost"))
            .filter(F.col("entered") >= self.min_calls)
            .filter(F.col("lost") * 100 > F.col("entered") * self.tolerated_percent)
            .withColumns(
                {
                    "day": calendar_date("window.start"),
                    "period_start": F.col("window.start"),
                    "period_end": F.col("window.end"),
                    "lost_rate": ratio("lost", "entered"),
                }
            )
        )

    @property
    def _half_hours(self) -> DailyTable:
        return DailyTable(
            self.spark, f"{self.path}/half_hours", HALF_HOURS_SCHEMA, "day"
        )

    @property
    def _alerts(self) -> DailyTable:
        return DailyTable(self.spark, f"{self.path}/alerts", ALERTS_SCHEMA, "day")
