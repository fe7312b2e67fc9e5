"""Replay a backlog of refresh requests in a single pass over the source.

Run sequentially, each request would overwrite earlier ones, so only the latest request covering a
day matters. Each day is built once, using that request's start date and client flag.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ringtally.dates import DateWindow, merge_windows
from ringtally.functions.periods import date_literal
from ringtally.operators.fact import build_fact_from_rollup, rollup_reportable
from ringtally.operators.ranges import prepare_skew_join_lookup
from ringtally.operators.rollup import filter_date_window
from ringtally.plans.refresh import Mart
from ringtally.rules import RULES, Rules
from ringtally.sources.folders import read_if_present
from ringtally.sources.schemas import REFRESH_REQUESTS_SCHEMA, fields

REJECTED_REQUESTS_SCHEMA = StructType(
    [*REFRESH_REQUESTS_SCHEMA, *fields(StringType(), "reason")]
)


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid rows and rejected rows with a ``reason`` column."""
    reason = (
        F.when(F.isnull("start_date"), "missing_start")
        .when(F.isnull("end_date"), "missing_end")
        .when(F.col("start_date") > F.col("end_date"), "start_after_end")
    )
    rejected = requests.withColumn("reason", reason).dropna(subset="reason")
    return requests.filter(reason.isNull()), rejected


def get_latest_request_per_day(
    valid_requests: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Return the latest request's ID, start date and client flag for each ``row_date`` in range.

    Requests are clipped to the source date range so that open-ended ones add no extra cost.
    """
    clipped_start = F.greatest("start_date", min_date)
    clipped_end = F.least("end_date", max_date)
    request_struct = F.struct("request_id", "start_date", "use_original_client")
    return (
        valid_requests.filter(
            (F.col("start_date") <= max_date) & (F.col("end_date") >= min_date)
        )
        .withColumn("row_date", F.explode(F.sequence(clipped_start, clipped_end)))
        .groupBy("row_date")
        .agg(F.max(request_struct).alias("request"))
        .select("row_date", "request.*")
    )


def rejected_requests(mart: Mart) -> DataFrame:
    """Read the requests rejected so far, one row per request with its ``reason``."""
    return read_if_present(mart.spark, _rejected_path(mart), REJECTED_REQUESTS_SCHEMA)


def replay_refresh_requests(
    requests: DataFrame,
    intervals: DataFrame,
    attributes: DataFrame,
    mart: Mart,
    rules: Rules = RULES,
) -> DataFrame:
    """Update the mart as if every valid request had been run in ``request_id`` order.

    Invalid requests are appended to :func:`rejected_requests` before either table is modified.
    Returns the request used to build each day.
    """
    valid_requests, rejected = split_requests(requests)
    newly_rejected = rejected.join(rejected_requests(mart), "request_id", "left_anti")
    newly_rejected.write.mode("append").parquet(_rejected_path(mart))

    # Safe to collect: at most one row per calendar day, regardless of backlog size.
    request_ranges = (
        valid_requests.groupBy("start_date").agg(F.max("end_date")).collect()
    )
    windows = merge_windows(DateWindow(start, end) for start, end in request_ranges)
    recent_intervals = filter_date_window(
        intervals, *[DateWindow(w.start, date.max) for w in windows[:1]]
    )
    source_date_range = recent_intervals.agg(
        F.min("row_date"), F.max("row_date")
    ).first()
    min_date, max_date = map(date_literal, source_date_range)
    latest_requests = get_latest_request_per_day(valid_requests, min_date, max_date)

    rollup = rollup_reportable(
        filter_date_window(intervals, *windows), attributes, rules
    )
    fact_rows = build_fact_from_rollup(
        rollup.join(prepare_skew_join_lookup(latest_requests), "row_date"),
        attributes,
        as_of=F.col("start_date"),
        use_original_client=F.col("use_original_client") == 1,
        latest_day=max_date,
        rules=rules,
    )
    mart.publish(fact_rows, windows, "replay")
    return latest_requests


def _rejected_path(mart: Mart) -> str:
    return f"{mart.path}/rejected_requests"
