"""Audit queries that run against a directory of input tables."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ringtally.audits import clients, fact, queues, source, thresholds
from ringtally.config import REPORTING_DAY, REPORTING_WINDOW
from ringtally.dates import DateWindow
from ringtally.functions.metrics import register_modified_abandoned
from ringtally.operators.fact import build_daily_fact
from ringtally.operators.rollup import filter_date_window
from ringtally.rules import RULES
from ringtally.sources.scans import Tables

# Includes calls abandoned while ringing regardless of date, and treats null counts as 0.
ABANDON_WITH_RINGING_SQL = "coalesce({waiting}, 0) + coalesce({ringing}, 0)"


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each queue's data lags behind the latest source date."""
    return source.source_freshness(Tables(spark, data_dir).intervals)


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string attribute by month, counting each kind of missing value."""
    return source.attribute_profile(Tables(spark, data_dir).intervals)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion delay for each day's rows."""
    return source.load_lateness(Tables(spark, data_dir).intervals)


def resent_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra rows and calls per day caused by redelivered intervals."""
    return source.resent_intervals(Tables(spark, data_dir).intervals)


def silent_queue_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in each queue's data."""
    return source.silent_queue_spells(Tables(spark, data_dir).intervals)


def queue_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the queue history."""
    return queues.queue_version_conflicts(Tables(spark, data_dir).attributes)


def unclassified_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the queues whose calls have no line of business, with the reason."""
    tables = Tables(spark, data_dir)
    return queues.unclassified_traffic(tables.intervals, tables.attributes)


def hierarchy_change_impact(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare call attribution under the historical and current queue hierarchies."""
    tables = Tables(spark, data_dir)
    return queues.hierarchy_change_impact(tables.intervals, tables.attributes, as_of)


def client_attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls each client gains and loses when reporting by derived client."""
    return clients.client_attribution_shift(Tables(spark, data_dir).intervals)


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client names that are one edit apart, as merge candidates."""
    return clients.similar_client_names(Tables(spark, data_dir).intervals)


def client_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client names that are linked by shared calls."""
    return clients.client_families(Tables(spark, data_dir).intervals)


def assign_unassigned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a client for unassigned calls, per dialled number and month."""
    return clients.assign_unassigned_calls(Tables(spark, data_dir).intervals)


def source_to_fact_reconciliation(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Reconcile daily answered calls between the source and the rebuilt fact table."""
    tables = Tables(spark, data_dir)
    return fact.source_to_fact_reconciliation(
        tables.intervals, tables.attributes, window
    )


def refresh_dry_run(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Preview what a refresh would add, remove or change in the fact table, without writing."""
    tables = Tables(spark, data_dir)
    rebuilt_fact = build_daily_fact(tables.intervals, tables.attributes, window)
    return fact.compare_facts(
        filter_date_window(tables.stored_fact, window), rebuilt_fact
    )


def definition_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's monthly offered calls across metric definitions."""
    return fact.definition_change_impact(Tables(spark, data_dir).intervals)


def fact_rule_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored fact rows that violate a refresh invariant, by month."""
    return fact.fact_rule_breaks(Tables(spark, data_dir).stored_fact)


def outdated_lobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queues and dates whose stored line of business no longer matches the hierarchy."""
    tables = Tables(spark, data_dir)
    return fact.outdated_lobs(tables.stored_fact, tables.attributes)


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten stored fact rows per month and line of business for manual review."""
    return fact.audit_sample(Tables(spark, data_dir).stored_fact, seed=seed)


def swap_abandon_rule(
    spark: SparkSession,
    data_dir: str,
    rule: str = ABANDON_WITH_RINGING_SQL,
    window: DateWindow = REPORTING_WINDOW,
) -> DataFrame:
    """Compare monthly volumes under the standard abandonment rule and a custom one.

    The custom rule stays registered in the session as the SQL function ``supplied_abandoned``.
    """
    tables = Tables(spark, data_dir)
    custom_rules = replace(RULES, abandon_rule=rule)
    register_modified_abandoned(spark, custom_rules, "supplied_abandoned")
    rule_sets = {"standard": RULES, "supplied": custom_rules}
    return fact.monthly_volumes_by_rule_set(
        tables.intervals, tables.attributes, window, rule_sets
    )


def threshold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queue's recorded service threshold against its answer-time bands."""
    tables = Tables(spark, data_dir)
    return thresholds.threshold_audit(tables.intervals, tables.thresholds)
