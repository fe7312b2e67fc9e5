"""Checks that the queue hierarchy classifies every call exactly once."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import totals
from ringtally.functions.periods import date_literal, month_start
from ringtally.operators import hierarchy
from ringtally.operators.ranges import compute_coverage_runs, join_effective_dated
from ringtally.operators.rollup import aggregate_queue_totals, rollup_queue_days
from ringtally.rules import RULES, Rules

# Reasons a call has no line of business, indexed by the number of classification checks passed.
UNCLASSIFIED_REASONS = ("unknown_queue", "no_version", "not_eligible", "no_bucket")


def queue_version_conflicts(attributes: DataFrame) -> DataFrame:
    """Find date ranges in each queue's history covered by no version or by multiple versions."""
    versions = hierarchy.deduplicate_queue_versions(attributes).dropna(subset="vq_name")
    return (
        compute_coverage_runs(
            versions, "vq_name", "row_effective_dt", "row_expiration_dt"
        )
        .filter(F.col("versions") != 1)
        .withColumn("kind", F.when(F.col("versions") == 0, "gap").otherwise("overlap"))
    )


def unclassified_traffic(
    intervals: DataFrame, attributes: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Summarise the days and calls with no line of business, by queue and reason."""
    dimension = hierarchy.build_lob_dimension(attributes, rules)
    dimension_checks_passed = F.when(F.isnull("lobbucket"), 3).otherwise(4)
    ranges_by_check = [
        attributes.select(
            "vq_name", date_literal(date.min), date_literal(date.max), F.lit(1)
        ),
        attributes.select("vq_name", "row_effective_dt", "row_expiration_dt", F.lit(2)),
        dimension.select("vq_name", "startdate", "enddate", dimension_checks_passed),
    ]
    coverage = reduce(DataFrame.union, ranges_by_check)
    coverage = coverage.toDF("vq_name", "startdate", "enddate", "cleared").distinct()
    reason = F.get(
        F.lit(list(UNCLASSIFIED_REASONS)), F.coalesce(F.max("cleared"), F.lit(0))
    )
    return (
        join_effective_dated(
            aggregate_queue_totals(intervals, "row_date", "entered"), coverage
        )
        .groupBy("vq_name", "row_date", "entered")
        .agg(reason.alias("reason"))
        .dropna(subset="reason")
        .groupBy("vq_name", "reason")
        .agg(
            F.min("row_date").alias("first_day"),
            F.max("row_date").alias("last_day"),
            F.count("*").alias("days"),
            *totals("entered"),
        )
    )


def hierarchy_change_impact(
    intervals: DataFrame, attributes: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate monthly calls by their queue's organisation on the call date and on ``as_of``."""
    current = hierarchy.get_organisation_as_of(attributes, as_of)
    return (
        join_effective_dated(
            rollup_queue_days(intervals),
            hierarchy.build_organisation_timeline(attributes),
        )
        .groupBy(month_start(), F.col("level_1").alias("org_then"), "vq_name")
        .agg(*totals("entered"))
        .join(
            current.select("vq_name", F.col("level_1").alias("org_now")),
            "vq_name",
            "left",
        )
        .groupBy("month", "org_then", "org_now")
        .agg(*totals("entered"), F.count("vq_name").alias("queues"))
    )
