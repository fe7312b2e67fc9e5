"""Streaming aggregation of hourly calls per line-of-business bucket."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ringtally.dates import dates_to_windows
from ringtally.functions.arithmetic import totals
from ringtally.functions.periods import calendar_date, hour_start, minutes
from ringtally.operators.hierarchy import (
    build_lob_dimension,
    build_single_bucket_timeline,
)
from ringtally.operators.ranges import join_effective_dated
from ringtally.rules import RULES, Rules
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.folders import materialize, read_if_present
from ringtally.sources.schemas import QUEUE_INTERVAL_SCHEMA, fields
from ringtally.streaming import batches

HOURLY_COUNTERS = ("entered", "accepted", "accepted_thr", "abandoned")

HOURLY_CALLS_SCHEMA = StructType(
    [
        *fields(DateType(), "day"),
        *fields(TimestampNTZType(), "hour_start"),
        *fields(StringType(), "lobbucket"),
        *fields(LongType(), *HOURLY_COUNTERS),
    ]
)


@dataclass(frozen=True)
class HourlyTotals:
    """Streaming job that maintains hourly call totals under ``path``.

    Rows that arrive too late or lack a timestamp are quarantined. Lateness is based on each row's
    ``loaded_at``, so results do not depend on micro-batch boundaries. The running totals are kept
    in Spark state, which grows by only a few rows per hour.
    """

    spark: SparkSession
    path: str
    max_delay_minutes: int = 24 * 60
    rules: Rules = RULES

    def hours(self) -> DataFrame:
        """Return the current call totals per hour and bucket."""
        return self._table.read().drop("day")

    def set_aside(self) -> DataFrame:
        """Return the quarantined interval rows, with all their columns."""
        return read_if_present(
            self.spark, f"{self.path}/set_aside", QUEUE_INTERVAL_SCHEMA
        )

    def start(
        self, intervals: DataFrame, attributes: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the hourly totals and quarantine queries on a stream of intervals."""
        deadline = F.col("interval_start") + minutes(self.max_delay_minutes)
        is_on_time = F.coalesce(F.col("loaded_at") <= deadline, F.lit(False))
        hourly_writer = (
            self._with_buckets(intervals.filter(is_on_time), attributes)
            .groupBy(hour_start("interval_start").alias("hour_start"), "lobbucket")
            .agg(*totals(*HOURLY_COUNTERS))
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
        )
        quarantine_writer = intervals.filter(~is_on_time).writeStream.format("parquet")
        quarantine_writer = quarantine_writer.option("path", f"{self.path}/set_aside")
        return [
            batches.start(hourly_writer, f"{self.path}/checkpoints/hours", every),
            batches.start(
                quarantine_writer, f"{self.path}/checkpoints/set_aside", every
            ),
        ]

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch of updated totals into the hourly table."""
        updates = batch_df.withColumns(
            {"day": calendar_date("hour_start"), "is_new": F.lit(True)}
        )
        with batches.cached_with_days(updates) as days:
            windows = dates_to_windows(days)
            merged = (
                self._table.read(windows)
                .withColumn("is_new", F.lit(False))
                .unionByName(updates)
                .groupBy("day", "hour_start", "lobbucket")
                .agg(
                    *[F.max_by(name, "is_new").alias(name) for name in HOURLY_COUNTERS]
                )
            )
            self._table.replace_date_range(merged, windows)

    def _with_buckets(self, intervals: DataFrame, attributes: DataFrame) -> DataFrame:
        """Assign a single ``lobbucket`` to each row.

        The timeline is materialized once, so micro-batches do not recompute it and Spark knows its
        size when deciding whether to broadcast it. Stateful queries are not re-planned at runtime,
        so the join key includes the hour of day to reduce skew from a hot queue in a shuffle join.
        """
        timeline = build_single_bucket_timeline(
            build_lob_dimension(attributes, self.rules)
        )
        hourly_timeline = timeline.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
        )
        calls = intervals.withColumn("hour", F.hour("interval_start"))
        return join_effective_dated(
            calls, materialize(hourly_timeline), ["vq_name", "hour"]
        )

    @property
    def _table(self) -> DailyTable:
        return DailyTable(self.spark, f"{self.path}/hours", HOURLY_CALLS_SCHEMA, "day")
