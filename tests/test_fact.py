"""Tests for the daily fact table: hand-computed cases and invariants."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from ringtally.audits.fact import (
    fact_rule_breaks,
    outdated_lobs,
    source_to_fact_reconciliation,
)
from ringtally.config import REPORTING_WINDOW
from ringtally.dates import ONE_DAY, DateWindow
from ringtally.operators.fact import build_daily_fact
from ringtally.operators.hierarchy import (
    attach_lob_buckets,
    build_lob_dimension,
    build_single_bucket_timeline,
)
from ringtally.operators.rollup import daily_summary, rollup_intervals
from ringtally.rules import RULES, LobRule
from ringtally.sources import schemas
from ringtally.sources.folders import materialize
from ringtally.sources.scans import Tables
from tests.comparison import assert_same_rows
from tests.tables import DAY, attributes, make_fact_df, intervals, settings, values

pytestmark = pytest.mark.usefixtures("spark")

WEEK = DateWindow(DAY, DAY + 6 * ONE_DAY)


def test_fact_has_declared_schema_and_max_date_of_unfiltered_source():
    max_date = date(2022, 1, 1)
    calls = intervals(
        {}, {"accepted": 2, "max_accepted_time": 7}, {"row_date": max_date}
    )
    fact = build_daily_fact(calls, attributes({}), WEEK)
    assert fact.dtypes == make_fact_df().dtypes
    columns = ["row_date", "lob", "offered", "maxocwtime", "skilldatalastupdatedate"]
    assert values(fact, *columns) == [(DAY, "specialty", 3, 7, max_date)]


def test_version_date_range_is_inclusive_and_unmatched_days_are_kept():
    calls = intervals(*[{"row_date": DAY + n * ONE_DAY} for n in range(4)])
    version = {
        "row_effective_dt": DAY + ONE_DAY,
        "row_expiration_dt": DAY + 2 * ONE_DAY,
    }
    fact = build_daily_fact(calls, attributes(version), WEEK)
    assert [lob for _, lob in values(fact, "row_date", "lob")] == [
        None,
        *["specialty"] * 2,
        None,
    ]


def test_lob_rules_are_selected_by_version_effective_date_not_call_date():
    levels = {"level_1": "Rx HDP Customer Service", "level_2": "Consulting Rx"}
    versions = attributes(
        {**levels, "vq_name": "old", "row_effective_dt": date(2020, 5, 23)},
        {**levels, "vq_name": "new", "row_effective_dt": date(2020, 5, 24)},
    )
    calls = intervals({"vq_name": "old"}, {"vq_name": "new", "ent_sector": "Labor"})
    fact = build_daily_fact(calls, versions, WEEK)
    assert values(fact, "vq_name", "lob", "callcenter_segment") == [
        ("new", "Labor", "custsrvc"),
        ("old", "pharmacy consultants", None),
    ]


def test_overlapping_versions_fan_out_to_one_row_per_bucket():
    same_bucket = [{"row_effective_dt": DAY - n * ONE_DAY} for n in range(50)]
    dimension = build_lob_dimension(
        attributes(*same_bucket, {"level_1": "Rx Prior Authorization"})
    )
    buckets = values(attach_lob_buckets(intervals({}), dimension), "lobbucket")
    assert buckets == ["prior authorization", "specialty"]
    assert values(build_single_bucket_timeline(dimension).drop("vq_name")) == [
        ("prior authorization", date(2021, 1, 1), date(2099, 12, 31))
    ]


def test_rows_are_deduplicated_before_client_names_are_scrubbed():
    # The tab in the client name is synthetic test data.
    calls = intervals(
        {"vq_name": "hidden key", "media_name": "voice"},
        {"vq_name": "hidden key", "media_name": "chat"},
        {"vq_name": "other counts", "media_name": "voice"},
        {"vq_name": "other counts", "media_name": "chat", "accepted": 2},
        {"vq_name": "case", "ent_client": "Acme"},
        {"vq_name": "case", "ent_client": "ACME"},
        {"vq_name": "scrubbed", "ent_client": "Acme"},
        {"vq_name": "scrubbed", "ent_client": "Acme\t"},
    )
    fact = build_daily_fact(calls, attributes(), WEEK, use_original_client=True)
    assert values(fact, "vq_name", "ent_client", "offered") == [
        ("case", "ACME", 1),
        ("hidden key", None, 1),
        ("other counts", None, 1),
        ("other counts", None, 2),
        ("scrubbed", "Acme", 1),
        ("scrubbed", "Acme", 1),
    ]


def test_allowlisted_transfer_queue_is_included_once_until_expiration():
    names = [
        "a_XFR",
        "b_xfr",
        "c_xfr_SharedIVR",
        "d_xfr",
        "e_xfer",
        "f_sharedivr",
        "plain",
        None,
    ]
    versions = attributes(
        *[{"vq_name": "a_XFR", "row_expiration_dt": DAY}] * 3,
        {"vq_name": "b_xfr", "row_expiration_dt": DAY - ONE_DAY},
        {"vq_name": "c_xfr_SharedIVR", "included_in_executive_reporting": 0},
        {"vq_name": "d_xfr", "level_1": "Medical"},
        {"vq_name": "e_xfer"},
    )
    calls = intervals(*[{"vq_name": name, "row_date": WEEK.end} for name in names])
    reported_queues = values(build_daily_fact(calls, versions, WEEK), "vq_name")
    assert reported_queues == ["a_XFR", "c_xfr_SharedIVR", "plain"]


def test_rows_without_offered_calls_are_dropped():
    calls = intervals(
        {"vq_name": "consults only", "accepted": 0, "consult_accepted": 3},
        {"vq_name": "unknown", "accepted": None},
        {"vq_name": "reversed"},
        {"vq_name": "reversed", "accepted": -1},
        {"vq_name": "kept", "accepted": 0, "abandoned": 1},
    )
    assert values(build_daily_fact(calls, attributes(), WEEK), "vq_name") == ["kept"]


def test_custom_rules_apply_to_every_step():
    rules = replace(
        RULES,
        ringing_cutover=DAY,
        excluded_name_parts=("test",),
        current_lobs=(LobRule("dental", ("teeth",)),),
        function_words=("xfer",),
        caller_types={"dd": "dentist"},
    )
    call = {
        "vq_name": "Xfer_ENG",
        "abandoned_invite": 2,
        "ent_contactconstituenttype": "DD",
    }
    versions = attributes({"vq_name": "Xfer_ENG", "level_1": "Teeth"})
    fact = build_daily_fact(
        intervals(call, {"vq_name": "Test"}), versions, WEEK, rules=rules
    )
    columns = ["lob", "ent_function_vq", "ent_contactconstituenttype", "offered"]
    assert values(fact, *columns) == [("dental", "xfer", "dentist", 3)]


def test_reconciliation_itemizes_source_to_fact_differences():
    calls = intervals(
        {"vq_name": "a_xfer", "accepted": 1},
        {"vq_name": "unknown abandons", "accepted": 20, "abandoned": None},
        {"accepted": 300},
    )
    versions = attributes(
        {}, {"level_3": "Tier Two"}, {"level_1": "Rx Prior Authorization"}
    )
    reconciliation = source_to_fact_reconciliation(calls, versions, WEEK)
    assert values(reconciliation) == [(DAY, 321, 1, 20, 600, 300, 600)]


def test_rollup_and_summary_preserve_totals(sample):
    for input_df, output_df, cols in [
        (sample.intervals, rollup_intervals(sample.intervals), schemas.SUMMED_COUNTERS),
        (
            sample.stored_fact,
            daily_summary(sample.stored_fact),
            schemas.SUMMED_MEASURES,
        ),
    ]:
        assert values(input_df.groupBy().sum(*cols)) == values(
            output_df.groupBy().sum(*cols)
        )


def test_newly_built_fact_passes_stored_fact_audits(sample):
    fact = materialize(
        build_daily_fact(sample.intervals, sample.attributes, REPORTING_WINDOW)
    )
    assert values(fact_rule_breaks(fact)) == []
    assert values(outdated_lobs(fact, sample.attributes)) == []


def test_fact_is_invariant_to_row_order_join_strategy_and_duplicate_versions(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    expected = build_daily_fact(
        tables.intervals, tables.attributes, REPORTING_WINDOW
    ).toArrow()
    shuffled_df = tables.intervals.repartition(5).sortWithinPartitions(F.rand(1))
    duplicated_df = tables.attributes.union(tables.attributes)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark_conf):
        assert_same_rows(
            build_daily_fact(shuffled_df, duplicated_df, REPORTING_WINDOW), expected
        )
