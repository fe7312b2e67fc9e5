"""Sessionization of each queue's intervals with abandoned calls into episodes."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ringtally.dates import ONE_DAY, DateWindow, dates_to_windows
from ringtally.functions.arithmetic import totals
from ringtally.functions.periods import (
    date_literal,
    calendar_date,
    minutes,
    in_date_windows,
)
from ringtally.operators.ranges import merge_ranges
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.folders import materialize
from ringtally.sources.schemas import fields
from ringtally.streaming import batches

MINUTES_PER_DAY = 24 * 60

# Episodes are partitioned by the day of their last interval.
EPISODES_SCHEMA = StructType(
    [
        *fields(DateType(), "day"),
        *fields(StringType(), "vq_name"),
        *fields(TimestampNTZType(), "first_start", "last_start"),
        *fields(LongType(), "interval_rows", "abandoned", "longest_wait"),
    ]
)


@dataclass(frozen=True)
class AbandonEpisodes:
    """Streaming job that maintains the episode table under ``path``.

    A gap of ``gap_minutes`` or more ends an episode. A late row may extend or merge episodes of any
    age, but a session window with a watermark would drop it. Instead, each micro-batch is merged
    with the stored episodes it could affect, and only the changed partitions are rewritten.
    """

    spark: SparkSession
    path: str
    gap_minutes: int = 90

    def episodes(self) -> DataFrame:
        """Return all episodes so far, including those still open."""
        return self._table.read().drop("day")

    def start(self, intervals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query that updates the episode table from a stream of intervals."""
        abandon_intervals = (
            intervals.dropna(subset=["vq_name", "interval_start"])
            .filter(F.col("abandoned") > 0)
            .select("vq_name", "interval_start", "abandoned", "max_abandoned_time")
        )
        writer = abandon_intervals.writeStream.foreachBatch(self.apply_batch)
        return batches.start(writer, f"{self.path}/checkpoint", every)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently merge a micro-batch into the stored episodes."""
        interval_totals = (
            batch_df.groupBy("vq_name", F.col("interval_start").alias("first_start"))
            .agg(
                F.count("*").alias("interval_rows"),
                *totals("abandoned"),
                F.max("max_abandoned_time").alias("longest_wait"),
            )
            .withColumns(
                {
                    "last_start": F.col("first_start"),
                    "day": calendar_date("first_start"),
                }
            )
        )
        # Merge within each day first, reducing even the busiest queue to a few rows per day.
        batch_episodes = self._merge(interval_totals, ["vq_name", "day"])
        with batches.cached_with_days(batch_episodes) as days:
            if days:
                batches.apply_batch_idempotently(
                    self._table, batch_id, lambda: self._changes(batch_episodes, days)
                )

    def _changes(
        self, batch_episodes: DataFrame, days: list[date]
    ) -> tuple[DataFrame, list[date]]:
        """Return the rows and days of partitions where an episode is added, updated or removed."""
        margin = timedelta(days=math.ceil(self.gap_minutes / MINUTES_PER_DAY))
        existing = self._table.read([DateWindow(min(days) - margin, date.max)])
        # In later partitions only very long episodes matter; file statistics skip the rest.
        upper_bound = date_literal(max(days) + margin + ONE_DAY).cast("timestamp_ntz")
        is_candidate = F.col("first_start") < upper_bound
        incoming = batch_episodes.withColumn("day", F.lit(None).cast("date"))
        merged = self._merge(
            existing.filter(is_candidate).unionByName(incoming),
            ["vq_name"],
            F.collect_set("day").alias("earlier_days"),
            F.bool_or(F.isnull("day")).alias("changed"),
        )
        episodes = materialize(merged.withColumn("day", calendar_date("last_start")))
        affected_day = F.explode(F.array_append("earlier_days", F.col("day"))).alias(
            "affected"
        )
        # Safe to collect: at most one row per calendar day.
        day_rows = episodes.filter("changed").select(affected_day).distinct().collect()
        changed_days = [row.affected for row in day_rows]
        combined = episodes.unionByName(
            existing.filter(~is_candidate), allowMissingColumns=True
        )
        return (
            combined.filter(in_date_windows(dates_to_windows(changed_days), "day")),
            changed_days,
        )

    def _merge(
        self, episodes: DataFrame, keys: list[str], *extra_aggs: Column
    ) -> DataFrame:
        longest_wait = F.max("longest_wait").alias("longest_wait")
        measures = [*totals("interval_rows", "abandoned"), longest_wait, *extra_aggs]
        gap = minutes(self.gap_minutes)
        return merge_ranges(episodes, keys, "first_start", "last_start", gap, measures)

    @property
    def _table(self) -> DailyTable:
        return DailyTable(self.spark, f"{self.path}/episodes", EPISODES_SCHEMA, "day")
