"""Tests that compare approximate aggregates and samples with exact results."""

import pytest
from pyspark.sql import functions as F

from ringtally.audits.queries import audit_sample
from ringtally.portable_sql import load_sql
from ringtally.reports import estimates, queries
from tests.comparison import run_sql
from tests.tables import DAY, intervals, values

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def run_sql_as_dict(statement: str, data_dir: str) -> dict:
    rows = [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


@parametrize_data_dirs
def test_approx_calling_groups_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql_as_dict(load_sql("exact_calling_groups"), data_dir)
    estimated = {
        row[:2]: row[2]
        for row in values(queries.approx_calling_groups(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=1)


def test_sketches_have_bounded_size_and_ignore_duplicate_groups(spark):
    calls = spark.range(200_000).select(
        F.lit("queue").alias("vq_name"),
        F.explode(F.array(F.lit(DAY), F.add_months(F.lit(DAY), 1))).alias("row_date"),
        F.lit(1).alias("entered"),
        F.lit("carrier").alias("orx_cagcarrier"),
        F.expr("string(id div 500)").alias("orx_cagaccount"),
        F.expr("string(id % 500)").alias("orx_caggroup"),
    )
    sketches = estimates.calling_group_sketches(calls)
    assert (
        max(values(sketches, F.length("sketch")))
        < 8 * 2**estimates.SKETCH_LOG_SIZE + 100
    )
    counts = values(
        estimates.estimate_calling_groups(sketches.union(sketches)), "client_groups"
    )
    assert counts == pytest.approx([200_000] * 3, rel=0.05)

    duplicate_sketches = estimates.calling_group_sketches(
        calls.union(calls).repartition(3)
    )
    assert (
        values(estimates.estimate_calling_groups(duplicate_sketches), "client_groups")
        == counts
    )


def assert_within_rank_error(estimated: tuple, waits: list[int]) -> None:
    observation_count, *percentiles = estimated
    assert observation_count == len(waits)
    for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
        assert value in waits
        assert (
            sum(wait < value for wait in waits) <= (quantile + 0.002) * len(waits) + 1
        )
        assert (
            sum(wait <= value for wait in waits) >= (quantile - 0.002) * len(waits) - 1
        )


@parametrize_data_dirs
def test_wait_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    waits = run_sql_as_dict(load_sql("longest_waits"), data_dir)
    estimated = {
        row[:2]: row[2:]
        for row in values(queries.approx_wait_quantiles(spark, data_dir))
    }
    assert estimated.keys() == waits.keys()
    for key, group_waits in waits.items():
        assert_within_rank_error(estimated[key], group_waits)


@pytest.mark.usefixtures("spark")
def test_wait_percentiles_are_within_rank_error_across_many_partitions():
    waits = F.explode(F.sequence(F.lit(0), F.lit(299_999)))
    calls = intervals({}).withColumn("max_accepted_time", waits).repartition(40)
    (estimated,) = values(estimates.approx_wait_quantiles(calls))
    assert_within_rank_error(estimated[2:], list(range(300_000)))


@parametrize_data_dirs
def test_audit_sample_is_subset_of_fact_and_estimates_its_total(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample_df = audit_sample(spark, data_dir)
    stored_df = spark.read.parquet(f"{data_dir}/stored_fact.parquet")
    common_cols = [name for name in sample_df.columns if name in stored_df.columns]
    assert (
        values(sample_df.select(*common_cols).exceptAll(stored_df.select(*common_cols)))
        == []
    )

    (design,) = run_sql(load_sql("audit_sample_design"), data_dir).to_pylist()
    weighted_offered = values(sample_df, sample_df.weight * sample_df.offered)
    assert len(weighted_offered) == design["draws"]
    assert abs(sum(weighted_offered) - design["total"]) < 5 * design["error"]
