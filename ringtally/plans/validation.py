"""Validate interval rows before a refresh and quarantine invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add, total
from ringtally.functions.cleansing import is_missing
from ringtally.session import TUNING_SETTINGS, tuned
from ringtally.sources.folders import write_new
from ringtally.sources.scans import conform_to_schema
from ringtally.sources.schemas import ANSWER_BANDS, COUNTERS, QUEUE_INTERVAL_SCHEMA

PASSED = "ok"

# Required to compute offered calls under both definitions.
REQUIRED_COUNTERS = (
    "entered",
    "accepted",
    "abandoned",
    "abandoned_invite",
    "abandoned_short",
)


def interval_verdict() -> Column:
    """Return a column naming the first validation check an interval row fails, or ``ok``."""
    answer_band_total = add(*[F.coalesce(band, F.lit(0)) for band in ANSWER_BANDS])
    return (
        F.when(F.isnull("row_date") | is_missing(F.col("vq_name")), "missing_key")
        .when(F.greatest(*map(F.isnull, REQUIRED_COUNTERS)), "missing_count")
        .when(F.least(*COUNTERS) < 0, "negative")
        .when(
            add("accepted", "abandoned", "abandoned_invite") > F.col("entered"),
            "over_entered",
        )
        .when(answer_band_total > F.col("accepted"), "over_accepted")
        .otherwise(PASSED)
    )


def validate_intervals(intervals: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``passed`` and invalid rows, with their verdict, to ``quarantine``.

    Both tables are written to a new directory and returned as read back. A source missing a schema
    column is rejected before any write. Filtering twice avoids sorting or shuffling the wide rows.
    """
    validated = conform_to_schema(intervals, QUEUE_INTERVAL_SCHEMA).withColumn(
        "verdict", interval_verdict()
    )
    is_valid = F.col("verdict") == PASSED
    with tuned(intervals.sparkSession, TUNING_SETTINGS):
        quarantine = write_new(validated.filter(~is_valid), f"{path}/quarantine")
        passed = write_new(validated.filter(is_valid).drop("verdict"), f"{path}/passed")
    return passed, quarantine


def count_verdicts(passed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count interval rows and entered calls by day and verdict."""
    return (
        quarantine.unionByName(passed.withColumn("verdict", F.lit(PASSED)))
        .groupBy("row_date", "verdict")
        .agg(F.count("*").alias("interval_rows"), total("entered").alias("entered"))
    )
