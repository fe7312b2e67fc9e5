"""Incremental refresh of the fact and summary tables as interval files arrive."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringtally.dates import dates_to_windows
from ringtally.plans.late_days import refresh_days
from ringtally.plans.refresh import Mart
from ringtally.rules import RULES, Rules
from ringtally.sources import scans
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.schemas import QUEUE_INTERVAL_SCHEMA
from ringtally.streaming import batches


def read_intervals_for_days(
    spark: SparkSession, path: str, days: Collection[date]
) -> DataFrame:
    """Read interval rows covering at least ``days`` and the latest day in the source.

    If the source is partitioned by ``row_date``, only those partitions are listed and read.
    """
    table = DailyTable(spark, path, QUEUE_INTERVAL_SCHEMA)
    if partition_days := table.days():
        return table.read(dates_to_windows([*days, partition_days[-1]]))
    return scans.scan_queue_intervals(spark, path)


def start_fact_refresh(
    intervals_path: str,
    attributes_source: str,
    mart: Mart,
    use_original_client: bool = False,
    every: str | None = None,
    rules: Rules = RULES,
) -> StreamingQuery:
    """Start a query that rebuilds each day with rows in a newly arrived file.

    The stream only identifies the affected days. Each is rebuilt from all of its rows and the
    current hierarchy, so replaying a micro-batch is safe. Unlike the late-days job, this neither
    scans old files for new rows nor relies on their load timestamps.
    """

    def refresh_affected_days(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: at most one row per calendar day.
        days = [row.row_date for row in batch_df.distinct().collect()]
        intervals = read_intervals_for_days(mart.spark, intervals_path, days)
        attributes = scans.scan_queue_attributes(mart.spark, attributes_source)
        refresh_days(intervals, attributes, mart, days, use_original_client, rules)

    dates = (
        scans.stream_queue_intervals(mart.spark, intervals_path)
        .select("row_date")
        .dropna()
    )
    writer = dates.writeStream.foreachBatch(refresh_affected_days)
    return batches.start(writer, f"{mart.path}/stream_checkpoint", every)
