"""Sandboxed runs of the jobs against a directory of input tables.

Each function runs a job against new tables in the session's shared directory and returns the
output as read back. Jobs that modify the fact table start from a copy, so inputs are never changed.
"""

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.config import REPORTING_WINDOW
from ringtally.dates import ALL_TIME, DateWindow, dates_to_windows
from ringtally.functions.arithmetic import totals
from ringtally.functions.periods import month_start, in_date_windows
from ringtally.operators.fact import build_daily_fact
from ringtally.plans import (
    backfill,
    export,
    gated_load,
    late_days,
    propagation,
    queue_history,
    refresh,
    replay,
    restate,
    validation,
)
from ringtally.plans.refresh import Mart
from ringtally.sources.csv_files import read_csv, write_csv
from ringtally.sources.folders import new_work_folder
from ringtally.sources.scans import Tables
from ringtally.sources.schemas import DAILY_FACT_SCHEMA

LEGACY_WINDOW = DateWindow(date(2019, 12, 31), date(2022, 7, 4))
RESTART_WINDOW = DateWindow(date(2022, 6, 15), date(2022, 7, 15))
HISTORY_WINDOW = DateWindow(date(2019, 10, 1), date(2022, 9, 30))
SCRUB_WINDOW = DateWindow(date(2021, 1, 10), date(2021, 5, 20))
DELETE_WINDOW = DateWindow(date(2019, 12, 10), date(2020, 2, 14))
LAST_WATERMARK = datetime(2022, 7, 1)


class SimulatedFailure(RuntimeError):
    """Raised deliberately to test a job's failure recovery."""


def refresh_window(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_WINDOW,
    use_original_client: bool = False,
) -> DataFrame:
    """Refresh one date window and return the full fact table."""
    return _copy_and_refresh_mart(
        Tables(spark, data_dir), window, use_original_client
    ).fact.read()


def refresh_legacy_window(
    spark: SparkSession, data_dir: str, window: DateWindow = LEGACY_WINDOW
) -> DataFrame:
    """Return the summary after a refresh by original client starting under legacy definitions."""
    return _copy_and_refresh_mart(
        Tables(spark, data_dir), window, use_original_client=True
    ).summary.read()


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Build and return the summary for one date window of the stored fact table."""
    summary = _create_mart(spark).summary
    refresh.refresh_daily_summary(
        Tables(spark, data_dir).stored_fact, summary, [window]
    )
    return summary.read()


def refresh_restart(
    spark: SparkSession, data_dir: str, window: DateWindow = RESTART_WINDOW
) -> DataFrame:
    """Fail a refresh between its two writes, rerun it and total both tables by day and LOB."""
    tables = Tables(spark, data_dir)
    intervals = tables.intervals
    attributes = tables.attributes
    mart = _copy_stored_mart(tables)

    def inject_failure(table: str, label: str) -> None:
        raise SimulatedFailure(f"{label} stopped after writing the {table}")

    with suppress(SimulatedFailure):
        refresh.refresh_window(
            intervals, attributes, replace(mart, on_written=inject_failure), window
        )
    refresh.refresh_window(intervals, attributes, mart, window)

    summary = mart.summary.read().selectExpr(
        "row_date", "lob", "offered AS summary_offered"
    )
    combined = mart.fact.read().unionByName(summary, allowMissingColumns=True)
    return _aggregate_fact(
        combined,
        ["row_date", "lob"],
        "offered",
        "handled",
        "abandoned",
        "summary_offered",
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = HISTORY_WINDOW,
    stop_after: int = 2,
) -> DataFrame:
    """Interrupt and resume a backfill of a new fact table; return totals by month and LOB."""
    tables = Tables(spark, data_dir)
    fact = _create_mart(spark).fact
    intervals = tables.intervals
    attributes = tables.attributes
    backfill.backfill_history(
        intervals, attributes, fact, window, max_pieces=stop_after
    )
    backfill.backfill_history(intervals, attributes, fact, window)
    return _aggregate_fact(
        fact.read(),
        [month_start(), "lob"],
        "offered",
        "handled",
        "abandoned",
        "talktime",
    )


def replay_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog and return fact totals by day and client, with each day's request ID."""
    tables = Tables(spark, data_dir)
    mart = _copy_stored_mart(tables)
    latest_requests = replay.replay_refresh_requests(
        tables.requests, tables.intervals, tables.attributes, mart
    )
    return (
        _aggregate_fact(
            mart.fact.read(), ["row_date", "ent_client"], "offered", "talktime"
        )
        .join(latest_requests, "row_date", "left")
        .select(
            "row_date", "ent_client", "request_id", "fact_rows", "offered", "talktime"
        )
    )


def refresh_late_days(
    spark: SparkSession, data_dir: str, watermark: datetime = LAST_WATERMARK
) -> DataFrame:
    """Load rows that arrived after ``watermark`` and return fact totals by day and LOB."""
    tables = Tables(spark, data_dir)
    mart = _copy_stored_mart(tables)
    late_days.write_watermark(mart, watermark)
    stale_days = late_days.refresh_late_days(tables.intervals, tables.attributes, mart)
    is_refreshed = in_date_windows(dates_to_windows(stale_days)).alias("refreshed")
    return _aggregate_fact(
        mart.fact.read(), ["row_date", "lob", is_refreshed], "offered", "handled"
    )


def restate_lob(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Restate one window's lines of business from the hierarchy and return the full fact table."""
    tables = Tables(spark, data_dir)
    mart = _copy_stored_mart(tables)
    restate.restate_lob(tables.attributes, mart, window)
    return mart.fact.read()


def update_date_range(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Scrub one window's client names in place and return the full fact table."""
    mart = _copy_stored_mart(Tables(spark, data_dir))
    restate.scrub_stored_clients(mart, window)
    return mart.fact.read()


def delete_date_range(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Delete one date window and return the remaining fact rows."""
    fact = _copy_stored_mart(Tables(spark, data_dir)).fact
    fact.delete_date_range(window)
    return fact.read()


def insert_columns(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Append newly built rows for one date window and return the full fact table."""
    tables = Tables(spark, data_dir)
    fact = _copy_stored_mart(tables).fact
    new_rows = build_daily_fact(tables.intervals, tables.attributes, window)
    fact.insert_columns(new_rows, DAILY_FACT_SCHEMA.names)
    return fact.read()


def fact_csv_extract(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Export one window of the stored fact table to CSV and read it back as a consumer would."""
    output_dir = new_work_folder(spark, "extract")
    write_csv(
        Tables(spark, data_dir).stored_fact.filter(in_date_windows([window])),
        output_dir,
    )
    return read_csv(spark, output_dir, DAILY_FACT_SCHEMA)


def merge_queue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending changes and return the updated queue history."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_folder(spark, "queue-history")
    return queue_history.merge_queue_changes(
        tables.attributes, tables.changes, output_dir
    )


def validate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split intervals into passed and quarantined; count rows and calls by day and verdict."""
    passed, quarantine = validation.validate_intervals(
        Tables(spark, data_dir).intervals, new_work_folder(spark, "validation")
    )
    return validation.count_verdicts(passed, quarantine)


def export_target_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored fact table with warehouse column names; return monthly control totals."""
    output_dir = new_work_folder(spark, "export")
    return export.export_target_layout(Tables(spark, data_dir).stored_fact, output_dir)


def gated_mart_load(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_WINDOW
) -> DataFrame:
    """Run a quality-gated load and return each day's status and resulting mart totals."""
    tables = Tables(spark, data_dir)
    mart = _copy_stored_mart(tables)
    statuses = gated_load.gated_load(tables.intervals, tables.attributes, mart, window)
    row_counts = (
        mart.fact.read([window])
        .groupBy("row_date")
        .agg(F.count("*").alias("fact_rows"))
    )
    call_totals = (
        mart.summary.read([window])
        .groupBy("row_date")
        .agg(*totals("offered", "handled"))
    )
    return (
        statuses.join(row_counts, "row_date", "left")
        .join(call_totals, "row_date", "left")
        .fillna(0)
    )


def propagate_hierarchy_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate pending hierarchy changes and return fact totals by month, queue and LOB."""
    tables = Tables(spark, data_dir)
    mart = _copy_stored_mart(tables)
    history_dir = new_work_folder(spark, "queue-history")
    mart.summarise([ALL_TIME], "import")
    propagation.propagate_hierarchy_edits(
        tables.attributes, tables.changes, mart, history_dir
    )
    flagged_rows = propagation.flag_affected_rows(mart.fact.read(), tables.changes)
    return _aggregate_fact(
        flagged_rows,
        [month_start(), "vq_name", "lob", "callcenter_segment", "touched"],
        "offered",
    )


def serve_mart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query daily metrics from both named tables via SQL after a refresh, update and delete."""
    tables = Tables(spark, data_dir)
    mart_name = f"calls_{uuid.uuid4().hex}"
    mart = Mart(spark, new_work_folder(spark, "mart"), name=mart_name)
    mart.publish(tables.stored_fact, [ALL_TIME], "import")
    refresh.refresh_window(tables.intervals, tables.attributes, mart, RESTART_WINDOW)
    restate.scrub_stored_clients(mart, SCRUB_WINDOW)
    mart.delete(DELETE_WINDOW)
    daily_metrics_sql = """
        SELECT :kind AS table_name, row_date, count(*) AS table_rows,
               count(DISTINCT ent_client) AS clients,
               coalesce(sum(length(ent_client)), 0) AS client_chars,
               coalesce(sum(offered), 0) AS offered, coalesce(sum(handled), 0) AS handled
        FROM IDENTIFIER(:table)
        GROUP BY row_date
    """
    fact, summary = (
        spark.sql(daily_metrics_sql, {"kind": kind, "table": f"{mart_name}_{kind}"})
        for kind in ("fact", "summary")
    )
    return fact.union(summary)


def _create_mart(spark: SparkSession) -> Mart:
    return Mart(spark, new_work_folder(spark, "mart"))


def _copy_stored_mart(tables: Tables) -> Mart:
    mart = _create_mart(tables.spark)
    mart.fact.insert_columns(tables.stored_fact)
    return mart


def _copy_and_refresh_mart(
    tables: Tables, window: DateWindow, use_original_client: bool
) -> Mart:
    mart = _copy_stored_mart(tables)
    refresh.refresh_window(
        tables.intervals, tables.attributes, mart, window, use_original_client
    )
    return mart


def _aggregate_fact(
    fact: DataFrame, group_keys: list[Column | str], *measures: str
) -> DataFrame:
    """Count fact rows (identified by a non-null ``metrictype``) and sum the measures per group."""
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    return fact.groupBy(*group_keys).agg(
        F.count("metrictype").alias("fact_rows"), *sum_exprs
    )
