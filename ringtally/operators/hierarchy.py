"""Derive each queue's line of business (LOB) and organisation path from the queue history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions import classification
from ringtally.operators.ranges import (
    join_effective_dated,
    merge_ranges,
    resolve_overlaps,
)
from ringtally.rules import RULES, LobRule, Rules
from ringtally.sources.schemas import LEVELS, QUEUE_ATTRIBUTES_SCHEMA


def deduplicate_queue_versions(attributes: DataFrame) -> DataFrame:
    """Deduplicate queue versions, counting the source rows for each in ``copies``."""
    return attributes.groupBy(*QUEUE_ATTRIBUTES_SCHEMA.names).agg(
        F.count("*").alias("copies")
    )


def _classify(
    versions: DataFrame, lob_rules: Sequence[LobRule], rules: Rules
) -> DataFrame:
    """Filter to the versions eligible for a line of business and add their ``lobbucket``.

    Eligible versions that match no rule are kept with a null bucket.
    """
    is_eligible = (
        (F.col("included_in_executive_reporting") == 1)
        & ~classification.contains_any(F.col("vq_name"), rules.agent_help_word)
        & classification.matches_rule_organisation(lob_rules)
    )
    return versions.filter(is_eligible).withColumn(
        "lobbucket", classification.classify_lob(lob_rules)
    )


def classify_legacy_queues(versions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Classify the versions that took effect before the hierarchy cutover."""
    legacy_versions = versions.filter(
        F.col("row_effective_dt") < F.lit(rules.hierarchy_cutover)
    )
    return _classify(legacy_versions, rules.legacy_lobs, rules)


def classify_current_queues(versions: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Classify the versions that took effect on or after the hierarchy cutover."""
    current_versions = versions.filter(
        F.col("row_effective_dt") >= F.lit(rules.hierarchy_cutover)
    )
    return _classify(current_versions, rules.current_lobs, rules)


def union_lob_versions(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Union legacy and current versions, deduplicating those that differ only in ``level_4``."""
    return (
        legacy.unionByName(current)
        .select(
            "vq_name",
            F.col("level_1").alias("business_org_name"),
            "lobbucket",
            "level_2",
            "level_3",
            F.col("row_effective_dt").alias("startdate"),
            F.col("row_expiration_dt").alias("enddate"),
        )
        .distinct()
    )


def build_lob_dimension(attributes: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Map each eligible queue version to its bucket, valid from ``startdate`` to ``enddate``."""
    return union_lob_versions(
        classify_legacy_queues(attributes, rules),
        classify_current_queues(attributes, rules),
    )


def _merge_bucket_ranges(dimension: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent date ranges per queue and bucket.

    The range join compares each row with every range of its queue, so fewer ranges make it cheaper.
    """
    versions = dimension.filter(F.col("startdate") <= F.col("enddate"))
    return merge_ranges(
        versions, ["vq_name", "lobbucket"], "startdate", "enddate", F.lit(2)
    )


def attach_lob_buckets(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join each row to the distinct ``lobbucket`` values in effect for its queue and date.

    A row appears at most once per bucket, regardless of how many versions overlap.
    """
    return join_effective_dated(df, _merge_bucket_ranges(dimension))


def build_single_bucket_timeline(dimension: DataFrame) -> DataFrame:
    """Assign one ``lobbucket`` per queue and day, taking the alphabetically first on overlap."""
    return _merge_bucket_ranges(
        resolve_overlaps(dimension, F.min("lobbucket").alias("lobbucket"))
    )


def _latest_hierarchy_path() -> Column:
    """Select the path with the latest effective date. Ties go to the smallest path, nulls last."""
    level_sort_keys = [term for level in LEVELS for term in (F.isnull(level), level)]
    return F.min(F.struct(-F.unix_date("took_effect"), *level_sort_keys)).alias("path")


def _prepare_hierarchy_versions(attributes: DataFrame) -> DataFrame:
    return deduplicate_queue_versions(attributes).withColumn(
        "took_effect", F.col("row_effective_dt")
    )


def build_organisation_timeline(attributes: DataFrame) -> DataFrame:
    """Assign one ``level_1`` to ``level_4`` path per queue and day, ignoring the reporting flag."""
    timeline = resolve_overlaps(
        _prepare_hierarchy_versions(attributes),
        _latest_hierarchy_path(),
        "vq_name",
        "row_effective_dt",
        "row_expiration_dt",
    )
    return timeline.select(
        "vq_name", "startdate", "enddate", *[f"path.{name}" for name in LEVELS]
    )


def get_organisation_as_of(attributes: DataFrame, as_of: date) -> DataFrame:
    """Return the paths that :func:`build_organisation_timeline` assigns on a single date."""
    return (
        _prepare_hierarchy_versions(attributes)
        .filter(
            F.lit(as_of).between(F.col("row_effective_dt"), F.col("row_expiration_dt"))
        )
        .groupBy("vq_name")
        .agg(_latest_hierarchy_path())
        .select("vq_name", *[f"path.{name}" for name in LEVELS])
    )
