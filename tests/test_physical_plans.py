"""Tests for physical plan regressions that would otherwise only show up at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from ringtally.catalog import all_queries
from ringtally.config import REPORTING_WINDOW
from ringtally.dates import ONE_DAY, DateWindow
from ringtally.operators.fact import build_daily_fact
from ringtally.plans.backfill import backfill_history
from ringtally.plans.refresh import Mart
from ringtally.plans.replay import replay_refresh_requests
from ringtally.plans.restate import with_restated_lob
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.scans import scan_queue_intervals
from tests.tables import DAY, QUEUE, attributes, intervals, settings

QUERIES = all_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("operators", "audits", "reports")
]


def get_physical_plan(df) -> str:
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with settings(no_truncation_conf), redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_forced_broadcast_cross_join_python_udf_or_unpartitioned_window(
    spark, awkward_dir, name
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all("Aggregate(keys=[]" in node for node in single_partition_inputs)


def test_fact_shuffles_wide_rows_twice_and_broadcasts_hierarchy(spark, sample_dir):
    plan = get_physical_plan(QUERIES["build_daily_fact"](spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*orx_caggroup", plan)) == 2
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert (
        "GreaterThanOrEqual(row_date,2020-01-01), LessThanOrEqual(row_date,2022-07-04)"
        in plan
    )
    assert "ReadSchema: struct<row_date:date>" in plan
    assert "loaded_at" not in plan and "handled:bigint" not in plan


def test_fact_uses_skew_join_when_hierarchy_is_too_large_to_broadcast(sample):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    skewed_key = F.when(F.dayofyear("row_date") % 3 == 0, QUEUE).otherwise(
        F.col("vq_name")
    )
    with settings(skew_join_conf):
        skewed_df = sample.intervals.withColumn("vq_name", skewed_key)
        fact_df = build_daily_fact(skewed_df, sample.attributes, REPORTING_WINDOW)
        fact_df.collect()
        final_plan = get_physical_plan(fact_df)
    assert final_plan.count("SortMergeJoin(skew=true)") == 2


def test_freshness_and_date_window_scans_both_prune_partitions(spark, tmp_path):
    path = str(tmp_path / "source")
    intervals({}, {"row_date": DAY + ONE_DAY}).write.partitionBy("row_date").parquet(
        path
    )
    fact_df = build_daily_fact(
        scan_queue_intervals(spark, path), attributes({}), DateWindow(DAY, DAY)
    )
    scans = re.findall(r"PartitionFilters: \[[^]]*", get_physical_plan(fact_df))
    assert [(f">= {DAY}" in scan, f"<= {DAY}" in scan) for scan in scans] == [
        (True, False),
        (True, True),
    ]


def test_backfill_chunk_scans_only_its_date_range(spark, sample, tmp_path, monkeypatch):
    written_dfs = []
    monkeypatch.setattr(
        DailyTable, "_append", lambda table, df, *_: written_dfs.append(df)
    )
    fact_table = Mart(spark, str(tmp_path)).fact
    window = DateWindow.parse("2021-01-01..2021-12-31")
    backfill_history(
        sample.intervals, sample.attributes, fact_table, window, max_pieces=1
    )
    (scan,) = re.findall(
        r"FileScan.*queue_interval.*", get_physical_plan(written_dfs[0])
    )
    assert "LessThanOrEqual(row_date,2021-03-31)" in scan


def test_replay_adds_no_shuffle_of_wide_rows(spark, sample, tmp_path, monkeypatch):
    published_dfs = []
    monkeypatch.setattr(Mart, "publish", lambda mart, df, *_: published_dfs.append(df))
    mart = Mart(spark, str(tmp_path))
    replay_refresh_requests(sample.requests, sample.intervals, sample.attributes, mart)
    plan = get_physical_plan(published_dfs[0])
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_restating_does_not_shuffle_the_fact(sample):
    plan = get_physical_plan(with_restated_lob(sample.stored_fact, sample.attributes))
    assert "hashpartitioning" not in plan


def test_per_character_rows_are_not_broadcast_despite_small_size_estimate(
    spark, awkward_dir
):
    plan = get_physical_plan(QUERIES["similar_client_names"](spark, awkward_dir))
    assert re.search(r"SortMergeJoin \[hash#\d+L, position", plan)


def test_query_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(QUERIES["hierarchy_change_impact"](spark, sample_dir))
    assert "ReadSchema: struct<row_date:date,vq_name:string,entered:bigint>" in plan


@pytest.mark.parametrize(
    "name, sorts",
    [
        ("latest_intervals", 1),
        ("resent_intervals", 1),
        ("source_to_fact_reconciliation", 0),
    ],
)
def test_source_is_scanned_once_and_sorted_at_most_once(spark, sample_dir, name, sorts):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert len(re.findall(r"FileScan.*queue_interval", plan)) == 1
    assert len(re.findall(r"Sort \[.*orx_caggroup", plan)) == sorts


@pytest.mark.parametrize(
    "name", ["source_freshness", "silent_queue_spells", "year_over_year"]
)
def test_latest_date_uses_materialized_aggregate_without_rescanning(
    spark, awkward_dir, name
):
    assert awkward_dir not in get_physical_plan(QUERIES[name](spark, awkward_dir))


def test_fact_aggregation_sorts_once(spark, sample_dir):
    plan = get_physical_plan(QUERIES["build_daily_fact"](spark, sample_dir))
    assert len(re.findall(r"Sort \[.*orx_caggroup", plan)) == 1


def test_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(QUERIES["audit_sample"](spark, sample_dir))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert shuffle_inputs and all(
        re.search("WindowGroupLimit|partial_count", node) for node in shuffle_inputs
    )
    assert not re.search(r"Exchange hashpartitioning\(.*vq_name", plan)


def test_daily_series_use_configured_shuffle_partitions(spark, sample_dir):
    with settings({"spark.sql.shuffle.partitions": "37"}):
        plan = get_physical_plan(QUERIES["volume_anomalies"](spark, sample_dir))
    assert set(re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", plan)) == {"37"}
