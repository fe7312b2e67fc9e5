"""Queries for the daily fact and its intermediate steps over a directory of input tables.

The individual steps let an analyst inspect the effect of one rule without running a refresh.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.config import REPORTING_WINDOW
from ringtally.dates import ONE_DAY, DateWindow
from ringtally.functions import classification, cleansing, metrics
from ringtally.operators import deliveries, exclusions, fact, hierarchy
from ringtally.operators.rollup import (
    filter_date_window,
    rollup_intervals,
    rollup_queue_days,
)
from ringtally.rules import RULES
from ringtally.sources.scans import Tables, stage_table
from ringtally.sources.schemas import DAILY_FACT_SCHEMA, PLACEHOLDER_MEASURES

QUEUE_DAY_KEYS = ("row_date", "vq_name")


def build_daily_fact(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_WINDOW,
    use_original_client: bool = False,
) -> DataFrame:
    """Build the 62-column daily fact for a date window from the source tables."""
    tables = Tables(spark, data_dir)
    return fact.build_daily_fact(
        tables.intervals, tables.attributes, window, use_original_client
    )


def rollup_interval_sums(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Sum the counters in a date window by day and call attributes."""
    return rollup_intervals(
        filter_date_window(Tables(spark, data_dir).intervals, window), peaks=()
    )


def rollup_interval_peaks(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Return the maximum wait times in a date window by day and call attributes."""
    return rollup_intervals(
        filter_date_window(Tables(spark, data_dir).intervals, window), sums=()
    )


def latest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated or corrected interval rows, keeping the latest delivery."""
    return deliveries.latest_intervals(Tables(spark, data_dir).intervals)


def distinct_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored fact rows, comparing names case-insensitively."""
    return fact.distinct_fact_rows(Tables(spark, data_dir).stored_fact)


def queue_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct queue hierarchy versions with their source row counts."""
    return hierarchy.deduplicate_queue_versions(Tables(spark, data_dir).attributes)


def lob_rules_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible queue versions from before the hierarchy cutover, with their buckets."""
    return hierarchy.classify_legacy_queues(
        queue_versions(spark, data_dir).drop("copies")
    )


def lob_rules_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible queue versions since the hierarchy cutover, with their buckets."""
    return hierarchy.classify_current_queues(
        queue_versions(spark, data_dir).drop("copies")
    )


def lob_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effective-dated mapping of queues to line-of-business buckets."""
    return hierarchy.build_lob_dimension(Tables(spark, data_dir).attributes)


def queue_day_lob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line of business for each queue, sector and day with traffic."""
    queue_days = (
        Tables(spark, data_dir)
        .intervals.select(*QUEUE_DAY_KEYS, "ent_sector")
        .distinct()
    )
    classified = hierarchy.attach_lob_buckets(
        queue_days, lob_dimension(spark, data_dir)
    )
    return classified.withColumns(classification.lob_columns())


def reportable_queues(
    spark: SparkSession, data_dir: str, window_start: date = REPORTING_WINDOW.start
) -> DataFrame:
    """Return each queue's row count and reporting status for a refresh from ``window_start``."""
    tables = Tables(spark, data_dir)
    queues = _count_interval_rows(tables.intervals, "vq_name")
    with_status = exclusions.attach_queue_status(
        queues, tables.attributes, F.lit(window_start)
    )
    return with_status.select("vq_name", "status", "interval_rows")


def queue_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each queue's function from its name, falling back to ``ent_function``."""
    function = classification.classify_queue_function(
        F.col("vq_name"), F.col("ent_function")
    )
    return _count_interval_rows(
        Tables(spark, data_dir).intervals, "vq_name", "ent_function"
    ).select(
        "vq_name", "ent_function", function.alias("ent_function_vq"), "interval_rows"
    )


def clean_call_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interval rows for each combination of cleaned call attributes."""
    cleaned_columns = cleansing.call_attributes()
    return _count_interval_rows(
        Tables(spark, data_dir).intervals.withColumns(cleaned_columns), *cleaned_columns
    )


def clean_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pair of raw client names to its fact values for both client flag settings."""
    client_pairs = _count_interval_rows(
        Tables(spark, data_dir).intervals, "ent_client", "cagtfn_ent_client"
    )
    client_columns = cleansing.client_columns(
        F.col("raw_client"), F.col("raw_derived"), F.col("use_original_client") == 1
    )
    return (
        client_pairs.toDF("raw_client", "raw_derived", "interval_rows")
        .withColumn("use_original_client", F.explode(F.lit([0, 1])))
        .withColumns(client_columns)
        .withColumns(cleansing.scrubbed_clients())
        .select(
            "raw_client",
            "raw_derived",
            "use_original_client",
            *client_columns,
            "interval_rows"
        )
    )


def offered_and_abandoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offered and abandoned calls per queue and day with legacy and current formulas."""
    queue_days = _expand_formula_versions(
        _load_queue_day_rollup(spark, data_dir), RULES.offered_cutover
    )
    measures = metrics.volume_measures(F.col("as_of"))
    offered = fact.filter_positive_offered(queue_days, F.col("as_of"))
    return offered.withColumns(measures).select(*QUEUE_DAY_KEYS, "formula", *measures)


def handle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agent time, holds and transfers per queue and day, with and without warm consults."""
    queue_days = _expand_formula_versions(
        _load_queue_day_rollup(spark, data_dir), RULES.warm_consult_cutover
    )
    measures = metrics.handling_measures(F.col("as_of"))
    return queue_days.withColumns(measures).select(
        *QUEUE_DAY_KEYS, "formula", *measures
    )


def wait_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact's wait measures per queue and day, including null placeholder columns."""
    measures = metrics.wait_measures()
    output_columns = {*QUEUE_DAY_KEYS, *measures, *PLACEHOLDER_MEASURES}
    padded = fact.pad_null_columns(
        _load_queue_day_rollup(spark, data_dir).withColumns(measures)
    )
    return padded.select(
        *[name for name in DAILY_FACT_SCHEMA.names if name in output_columns]
    )


def abandoned_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abandoned calls and consultations per queue and day using Spark SQL.

    The ``queue_day_counters`` view and ``modified_abandoned`` function remain in the session.
    """
    counters = rollup_intervals(Tables(spark, data_dir).intervals, QUEUE_DAY_KEYS)
    stage_table(counters, "queue_day_counters")
    metrics.register_modified_abandoned(spark)
    return spark.sql(
        """
        SELECT row_date, vq_name,
               modified_abandoned(abandoned, abandoned_invite, row_date, :cutover)
                   AS abandoned_calls,
               modified_abandoned(consult_abandoned, consult_abandoned_invite, row_date, :cutover)
                   AS abandoned_consults
        FROM queue_day_counters
        """,
        args={"cutover": RULES.ringing_cutover},
    )


def _count_interval_rows(intervals: DataFrame, *keys: str) -> DataFrame:
    return intervals.groupBy(*keys).agg(F.count("*").alias("interval_rows"))


def _load_queue_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_queue_days(Tables(spark, data_dir).intervals)


def _expand_formula_versions(df: DataFrame, cutover: date) -> DataFrame:
    """Emit each row once per ``formula`` version, with an ``as_of`` date that selects it."""
    as_of_by_formula = F.create_map(
        *map(F.lit, ("legacy", cutover - ONE_DAY, "current", cutover))
    )
    return df.select("*", F.explode(as_of_by_formula).alias("formula", "as_of"))
