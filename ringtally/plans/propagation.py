"""Propagate backdated hierarchy edits to the stored fact and summary without reading intervals."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.dates import DateWindow, dates_to_windows
from ringtally.functions.classification import lob_columns
from ringtally.operators.hierarchy import (
    build_lob_dimension,
    build_single_bucket_timeline,
)
from ringtally.operators.ranges import prepare_skew_join_lookup, join_effective_dated
from ringtally.plans.queue_history import merge_queue_changes, split_changes
from ringtally.plans.refresh import Mart
from ringtally.rules import RULES, Rules
from ringtally.sources.folders import materialize


def get_earliest_edit_dates(changes: DataFrame) -> DataFrame:
    """Return the date of each queue's earliest valid edit as ``edited_from``."""
    valid_changes, _ = split_changes(changes)
    return valid_changes.groupBy("vq_name").agg(
        F.min("change_date").alias("edited_from")
    )


def flag_affected_rows(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``touched`` flag, true for rows dated on or after their queue's earliest valid edit."""
    return (
        df.join(
            prepare_skew_join_lookup(get_earliest_edit_dates(changes)),
            "vq_name",
            "left",
        )
        .withColumn(
            "touched",
            F.coalesce(F.col("row_date") >= F.col("edited_from"), F.lit(False)),
        )
        .drop("edited_from")
    )


def propagate_hierarchy_edits(
    attributes: DataFrame,
    changes: DataFrame,
    mart: Mart,
    history_path: str,
    rules: Rules = RULES,
) -> list[date]:
    """Write the merged history, reclassify the affected fact rows, and return their dates.

    Each affected row gets the line of business a refresh would assign under the new history, using
    the alphabetically first bucket if several match. No rows are added or removed, and unaffected
    days are not rewritten. Reruns are idempotent but need a new ``history_path``.
    """
    history = merge_queue_changes(attributes, changes, history_path)
    earliest_edit = (
        get_earliest_edit_dates(changes).agg(F.min("edited_from")).first()[0]
    )
    candidate_rows = mart.fact.read(
        [DateWindow(earliest_edit, date.max)] if earliest_edit else []
    )
    affected_rows = flag_affected_rows(
        candidate_rows.select("vq_name", "row_date"), changes
    ).filter("touched")
    # Safe to collect: at most one row per calendar day.
    affected_days = sorted(
        row.row_date for row in affected_rows.select("row_date").distinct().collect()
    )

    timeline = materialize(
        build_single_bucket_timeline(build_lob_dimension(history, rules))
    )
    fact_rows = join_effective_dated(
        flag_affected_rows(mart.fact.read(dates_to_windows(affected_days)), changes),
        timeline,
    )
    reclassified_columns = {
        name: F.when(F.col("touched"), value).otherwise(F.col(name))
        for name, value in lob_columns().items()
    }
    mart.publish(
        fact_rows.withColumns(reclassified_columns),
        dates_to_windows(affected_days),
        "propagate edits",
    )
    return affected_days
