"""Quarantine invalid interval rows and publish only the days that meet a data quality threshold."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.dates import DateWindow, dates_to_windows
from ringtally.functions.arithmetic import total
from ringtally.functions.periods import date_literal
from ringtally.operators.fact import build_daily_fact
from ringtally.operators.rollup import filter_date_window
from ringtally.plans.refresh import Mart
from ringtally.plans.validation import PASSED, validate_intervals, count_verdicts
from ringtally.rules import RULES, Rules
from ringtally.sources.folders import write_new

PUBLISHED = "published"


def compute_day_statuses(
    verdict_counts: DataFrame, window: DateWindow, max_quarantine_percent: float
) -> DataFrame:
    """Return ``source_rows``, ``quarantined_rows`` and ``status`` for every day in the window.

    The status is ``no_source`` if the day has no rows, ``held`` if more than
    ``max_quarantine_percent`` of them are quarantined, and ``published`` otherwise.
    """
    date_spine = F.explode(
        F.sequence(date_literal(window.start), date_literal(window.end))
    )
    quarantined_count = F.when(F.col("verdict") != PASSED, F.col("interval_rows"))
    status = (
        F.when(F.col("source_rows") == 0, "no_source")
        .when(
            F.col("quarantined_rows") * 100
            > F.col("source_rows") * max_quarantine_percent,
            "held",
        )
        .otherwise(PUBLISHED)
    )
    return (
        verdict_counts.sparkSession.range(1)
        .select(date_spine.alias("row_date"))
        .unionByName(
            filter_date_window(verdict_counts, window), allowMissingColumns=True
        )
        .groupBy("row_date")
        .agg(total("interval_rows"), total(quarantined_count))
        .toDF("row_date", "source_rows", "quarantined_rows")
        .select("row_date", status.alias("status"), "source_rows", "quarantined_rows")
    )


def gated_load(
    intervals: DataFrame,
    attributes: DataFrame,
    mart: Mart,
    window: DateWindow,
    use_original_client: bool = False,
    max_quarantine_percent: float = 5,
    rules: Rules = RULES,
) -> DataFrame:
    """Rebuild the window's publishable days from valid rows and return every day's status.

    Other days keep their existing fact rows, and the summary is rebuilt for the whole window.
    Before either table changes, each run writes ``passed``, ``quarantine``, ``statuses`` and
    ``unpublished`` to its own directory under the mart's ``gated_loads``.
    """
    run_dir = f"{mart.path}/gated_loads/{window}-{uuid.uuid4().hex[:12]}"
    valid_rows, quarantined_rows = validate_intervals(intervals, run_dir)
    statuses = compute_day_statuses(
        count_verdicts(valid_rows, quarantined_rows), window, max_quarantine_percent
    )
    statuses = write_new(statuses, f"{run_dir}/statuses")
    statuses.filter(F.col("status") != PUBLISHED).write.parquet(
        f"{run_dir}/unpublished"
    )

    # Safe to collect: at most one row per calendar day.
    publishable_days = [
        row.row_date for row in statuses.filter(F.col("status") == PUBLISHED).collect()
    ]
    fact_rows = build_daily_fact(
        valid_rows, attributes, window, use_original_client, rules
    )
    mart.fact.replace_date_range(fact_rows, dates_to_windows(publishable_days))
    mart.on_written("fact", "gated load")
    mart.summarise([window], "gated load")
    return statuses
