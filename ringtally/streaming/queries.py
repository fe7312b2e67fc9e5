"""Queries that run each streaming job over all available data in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from ringtally.plans.refresh import Mart
from ringtally.sources.folders import new_work_folder
from ringtally.sources.scans import Tables
from ringtally.streaming.alerts import AbandonAlerts
from ringtally.streaming.batches import await_all
from ringtally.streaming.daily_fact import start_fact_refresh
from ringtally.streaming.episodes import AbandonEpisodes
from ringtally.streaming.lob_hourly import HourlyTotals


def stream_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new fact table from the file stream, using the definitions in effect on each day."""
    tables = Tables(spark, data_dir)
    mart = Mart(spark, new_work_folder(spark, "mart"))
    sources = tables.path("queue_interval"), tables.path("queue_attributes")
    await_all(start_fact_refresh(*sources, mart))
    return mart.fact.read()


def stream_lob_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly calls per line-of-business bucket, excluding rows more than a day late."""
    tables = Tables(spark, data_dir)
    job = HourlyTotals(spark, new_work_folder(spark, "hourly-board"))
    await_all(*job.start(tables.interval_stream, tables.attributes))
    return job.hours()


def stream_abandon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-hour windows where a queue had at least 20 calls and an abandon rate above 20%."""
    job = AbandonAlerts(spark, new_work_folder(spark, "abandon-alerts"))
    await_all(job.start(Tables(spark, data_dir).interval_stream))
    return job.alerts()


def stream_abandon_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queue's episodes of abandoned calls, using a 90-minute session gap."""
    job = AbandonEpisodes(spark, new_work_folder(spark, "abandon-episodes"))
    await_all(job.start(Tables(spark, data_dir).interval_stream))
    return job.episodes()
