"""Model entry points that read a directory of input tables, train on earlier data and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringtally.config import REPORTING_DAY
from ringtally.models import (
    abandonment,
    forecast,
    handle_time,
    lob_suggestions,
    patience,
    queue_shapes,
)
from ringtally.sources.scans import Tables


def volume_forecast(
    spark: SparkSession, data_dir: str, trained_through: date = date(2022, 9, 2)
) -> DataFrame:
    """Return a four-week forecast of daily calls per queue, alongside the actuals."""
    return forecast.volume_forecast(Tables(spark, data_dir).intervals, trained_through)


def abandon_risk(
    spark: SparkSession, data_dir: str, scored_from: date = date(2022, 7, 1)
) -> DataFrame:
    """Predict abandonment probability per queue and half hour from ``scored_from`` onward."""
    return abandonment.abandon_risk(Tables(spark, data_dir).intervals, scored_from)


def handle_time_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(2022, 4, 1)
) -> DataFrame:
    """Return predicted and actual handle time per queue, language and call reason."""
    return handle_time.handle_time_model(
        Tables(spark, data_dir).stored_fact, scored_from
    )


def queue_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group queues into four clusters by their hourly call arrival profile."""
    return queue_shapes.queue_shape_clusters(Tables(spark, data_dir).intervals)


def suggest_queue_lob(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Return each queue's known line-of-business bucket and the one predicted from its traffic."""
    tables = Tables(spark, data_dir)
    return lob_suggestions.suggest_queue_lob(tables.intervals, tables.attributes, day)


def caller_patience_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each queue's share of callers willing to wait, from five seconds to six minutes."""
    return patience.caller_patience_curves(Tables(spark, data_dir).intervals)
