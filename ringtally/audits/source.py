"""Completeness, timeliness and missing-value checks for the interval feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ringtally.functions.arithmetic import total, totals
from ringtally.functions.cleansing import is_missing
from ringtally.functions.periods import calendar_date, month_start
from ringtally.operators.deliveries import get_current_deliveries
from ringtally.operators.fact import add_source_freshness
from ringtally.sources.folders import materialize
from ringtally.sources.schemas import QUEUE_INTERVAL_SCHEMA, names_of_type


def source_freshness(intervals: DataFrame) -> DataFrame:
    """Return each queue's latest date, latest load time and days behind the latest source date."""
    latest = F.max("row_date").alias("last_row_date"), F.max("loaded_at").alias(
        "last_loaded_at"
    )
    queues = materialize(intervals.groupBy("vq_name").agg(*latest))
    return add_source_freshness(
        queues, queues.agg(F.max("last_row_date")).scalar()
    ).withColumn("days_behind", F.datediff("skilldatalastupdatedate", "last_row_date"))


def attribute_profile(intervals: DataFrame) -> DataFrame:
    """Profile the missing and populated values of each string attribute by month.

    Values are pre-aggregated, so the exact distinct count and the most frequent value are computed
    from one row per value. Ties resolve to the smallest value.
    """
    value, row_count = F.col("value"), F.col("count")
    is_populated = ~is_missing(value)
    string_columns = list(names_of_type(QUEUE_INTERVAL_SCHEMA, StringType()))
    return (
        intervals.select(month_start(), *string_columns)
        .unpivot("month", string_columns, "attribute", "value")
        .groupBy("month", "attribute", "value")
        .count()
        .groupBy("month", "attribute")
        .agg(
            F.sum(row_count).alias("interval_rows"),
            total(F.when(value.isNull(), row_count)).alias("null_rows"),
            total(F.when(value == "", row_count)).alias("empty_rows"),
            total(F.when(value == "-", row_count)).alias("dash_rows"),
            F.count_if(is_populated).alias("distinct_values"),
            F.min(F.when(is_populated, F.struct(-row_count, value)))["value"].alias(
                "top_value"
            ),
            F.max(F.when(is_populated, F.length(value))).alias("max_length"),
        )
    )


def load_lateness(intervals: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Report the ingestion delay in days for each date, to help size the refresh lookback window.

    Percentiles are exact, computed from a histogram of row counts by delay.
    """
    delay, row_count = F.col("delay"), F.col("count")
    day_window = Window.partitionBy("row_date")
    histogram = (
        intervals.dropna(subset="row_date")
        .groupBy(
            "row_date",
            F.datediff(calendar_date("loaded_at"), "row_date").alias("delay"),
        )
        .count()
        .withColumn("arrived", F.sum(row_count).over(day_window.orderBy(delay)))
        .withColumn("expected", F.sum(row_count).over(day_window))
    )
    percentiles = [
        F.min(F.when(F.col("arrived") * 100 >= F.col("expected") * p, delay)).alias(
            f"p{p}_delay"
        )
        for p in (95, 99)
    ]
    return histogram.groupBy("row_date").agg(
        F.sum(row_count).alias("interval_rows"),
        total(F.when(delay > allowed_delay_days, row_count)).alias("late_rows"),
        *percentiles,
        F.max(delay).alias("max_delay"),
    )


def resent_intervals(intervals: DataFrame) -> DataFrame:
    """Count redelivered rows and the extra calls they add, per day.

    A refresh counts every delivery. ``entered_once`` excludes superseded deliveries.
    """
    calls = F.aggregate(
        "standing.entered", F.lit(0).cast("long"), lambda acc, x: acc + F.zeroifnull(x)
    )
    return (
        get_current_deliveries(intervals.dropna(subset="row_date"))
        .withColumn("entered_once", calls)
        .groupBy("row_date")
        .agg(*totals("interval_rows", "resent_rows", "entered", "entered_once"))
    )


def silent_queue_spells(intervals: DataFrame, min_days: int = 7) -> DataFrame:
    """Find data gaps of at least ``min_days`` in previously seen queues, including ongoing gaps."""
    next_date = F.lead("row_date").over(
        Window.partitionBy("vq_name").orderBy("row_date")
    )
    queue_days = materialize(intervals.select("vq_name", "row_date").distinct())
    gap_end = F.coalesce(
        F.date_sub("next_report", 1), queue_days.agg(F.max("row_date")).scalar()
    )
    return (
        queue_days.dropna()
        .withColumn("next_report", next_date)
        .withColumn("last_day", gap_end)
        .select(
            "vq_name",
            F.date_add("row_date", 1).alias("first_day"),
            "last_day",
            F.datediff("last_day", "row_date").alias("days"),
            F.isnull("next_report").alias("ongoing"),
        )
        .filter(F.col("days") >= min_days)
    )
