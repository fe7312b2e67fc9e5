"""Test reports and audits on small inputs against hand-calculated results."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from ringtally.audits import clients as client_audits
from ringtally.audits import fact as fact_audits
from ringtally.audits import queues as queue_audits
from ringtally.audits import source as source_audits
from ringtally.audits.queries import ABANDON_WITH_RINGING_SQL, swap_abandon_rule
from ringtally.audits.thresholds import threshold_audit
from ringtally.config import REPORTING_WINDOW
from ringtally.dates import ONE_DAY
from ringtally.functions.arithmetic import totals
from ringtally.operators.fact import build_daily_fact
from ringtally.reports import clients, service, staffing, volumes
from ringtally.rules import RULES
from ringtally.sources.scans import Tables
from ringtally.sources.schemas import QUEUE_THRESHOLDS_SCHEMA
from tests.tables import (
    DAY,
    QUEUE,
    attributes,
    make_fact_df,
    make_df,
    intervals,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")

APRIL_FIRST = date(2021, 4, 1)


def march(day: int, *time_parts: int) -> date | datetime:
    return datetime(2021, 3, day, *time_parts) if time_parts else date(2021, 3, day)


def rows(columns: str, *records: tuple) -> list[dict]:
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def test_busy_hour_is_end_exclusive_stops_at_midnight_and_breaks_ties_by_earliest_start():
    records = [
        (march(1, 9), 2),
        (march(1, 9, 30), 3),
        (march(1, 10), 2),
        (march(1, 23, 30), 3),
    ]
    records += [(march(2, 0), 4), (march(3, 0), None), (None, 9)]
    interval_rows = rows("interval_start entered", *records)
    assert values(staffing.busy_hour(intervals(*interval_rows)).drop("vq_name")) == [
        (march(1), march(1, 9), 5, 10, 0.5),
        (march(2), march(2, 0), 4, 4, 1.0),
        (march(3), march(3, 0), 0, 0, None),
    ]


def test_intraday_profile_buckets_by_time_of_day_and_includes_all_weekly_slots():
    records = [
        (march(1, 0, 29), 1),
        (march(8, 0), 2),
        (march(7, 23, 30), 1),
        (march(2, 9), None),
    ]
    profile_df = staffing.intraday_profile(
        intervals(*rows("interval_start entered", *records))
    )
    assert profile_df.count() == 336
    nonzero_df = profile_df.filter("entered > 0").drop("vq_name")
    assert values(nonzero_df) == [(1, 0, 3, 0.75), (7, 47, 1, 0.25)]


def test_lateness_percentile_boundary_is_inclusive_and_next_day_load_is_on_time():
    load_times = (
        [datetime(2021, 2, 28)] + [march(2, 23, 59)] * 17 + [march(3, 0), march(11, 0)]
    )
    intervals_df = intervals(
        *[{"loaded_at": ts} for ts in load_times], {"row_date": None}
    )
    assert values(source_audits.load_lateness(intervals_df)) == [
        (DAY, 20, 2, 2, 10, 10)
    ]


def test_attribute_profile_separates_null_empty_and_placeholder_and_breaks_ties_by_code_point():
    names = [None, "", "-", "-", "-", " -", "a", "a", "B", "B", "𝔸𝔸𝔸"]
    intervals_df = intervals(
        *[{"ent_client": name} for name in names], {"row_date": None}
    )
    profile_df = source_audits.attribute_profile(intervals_df).filter(
        "attribute = 'ent_client'"
    )
    assert values(profile_df.drop("attribute")) == [
        (None, 1, 1, 0, 0, 0, None, None),
        (DAY, 11, 1, 1, 3, 4, "B", 3),
    ]


def test_freshness_is_relative_to_latest_date_across_all_queues():
    interval_rows = rows(
        "vq_name row_date", ("a", DAY), ("a", None), ("b", None), (None, march(4))
    )
    assert values(
        source_audits.source_freshness(intervals(*interval_rows)).drop("last_loaded_at")
    ) == [
        (None, march(4), march(4), 0),
        ("a", DAY, march(4), 3),
        ("b", None, march(4), None),
    ]


def test_resent_intervals_match_on_interval_start_and_keys():
    corrected_row = {"entered": 5, "loaded_at": march(9, 0)}
    intervals_df = intervals(
        {}, {}, corrected_row, {"media_name": "chat"}, *[{"interval_start": None}] * 2
    )
    assert values(source_audits.resent_intervals(intervals_df)) == [(DAY, 6, 2, 10, 8)]


def test_unclassified_traffic_is_counted_once_under_first_matching_reason():
    attributes_df = attributes(
        {"vq_name": "late", "row_effective_dt": march(3)},
        *[
            {"vq_name": "hidden", "included_in_executive_reporting": flag}
            for flag in (0, None)
        ],
        {"vq_name": "unruled", "level_1": "Rx Home Delivery Pharmacy"},
    )
    late_queue_days = [("late", march(day)) for day in (1, 2, 2, 3)]
    interval_rows = rows(
        "vq_name row_date",
        *late_queue_days,
        ("hidden", DAY),
        ("unruled", DAY),
        ("LATE", DAY),
    )
    assert values(
        queue_audits.unclassified_traffic(intervals(*interval_rows), attributes_df)
    ) == [
        ("LATE", "unknown_queue", DAY, DAY, 1, 1),
        ("hidden", "not_eligible", DAY, DAY, 1, 1),
        ("late", "no_version", DAY, march(2), 2, 3),
        ("unruled", "no_bucket", DAY, DAY, 1, 1),
    ]


@pytest.fixture
def reorganised():
    """Return intervals and attributes for a queue with overlapping hierarchy versions.

    The newer versions share an effective date, and one interval row has a null queue name.
    """
    newer_versions = [
        {"level_1": name, "row_effective_dt": march(2)}
        for name in ("New", "Other", None)
    ]
    intervals_df = intervals(
        {}, {"row_date": march(2), "entered": 2}, {"vq_name": None, "entered": 4}
    )
    return intervals_df, attributes({"level_1": "Old"}, *newer_versions)


def test_hierarchy_change_impact_uses_latest_version_and_breaks_ties_by_name(
    reorganised,
):
    assert values(
        queue_audits.hierarchy_change_impact(*reorganised, APRIL_FIRST).drop("month")
    ) == [
        (None, None, 4, 0),
        ("New", "New", 2, 1),
        ("Old", "New", 1, 1),
    ]


def test_subtotals_distinguish_null_levels_from_rolled_up_levels(reorganised):
    subtotals_df = volumes.hierarchy_subtotals(*reorganised).filter("depth IN (0, 2)")
    assert values(
        subtotals_df, "depth", "level_1", "level_2", "level_3", "entered", "queues"
    ) == [
        (0, None, None, None, 7, 1),
        (2, None, None, None, 4, 0),
        (2, "New", "Front Line", None, 2, 1),
        (2, "Old", "Front Line", None, 1, 1),
    ]


def test_attribution_shift_normalises_names_and_groups_missing_clients_as_unassigned():
    records = [
        (" Acme\t", "ACME", 1),
        ("Acme", "Bolt", 2),
        ("-", "Bolt", 4),
        (None, " ", 8),
    ]
    intervals_df = intervals(*rows("ent_client cagtfn_ent_client entered", *records))
    assert values(
        client_audits.client_attribution_shift(intervals_df).drop("month")
    ) == [
        ("acme", 3, 1, 0, 2),
        ("bolt", 0, 6, 6, 0),
        ("unassigned", 12, 8, 0, 4),
    ]


def test_compare_facts_detects_row_count_changes_and_treats_null_as_zero():
    columns = "vq_name offered handled"
    old_rows = rows(columns, ("Same", 1, None), ("split", 2, 0), ("gone", 1, 1))
    new_rows = rows(
        columns, ("SAME", 1, 0), ("split", 1, 0), ("split", 1, 0), ("gone ", 1, 1)
    )
    assert values(
        fact_audits.compare_facts(
            make_fact_df(*old_rows), make_fact_df(*new_rows)
        ).drop("row_date")
    ) == [
        ("gone", "removed", 1, 0, 1, 0, 1, 0),
        ("gone ", "added", 0, 1, 0, 1, 0, 1),
        ("same", "same", 1, 1, 1, 1, 0, 0),
        ("split", "changed", 1, 2, 2, 2, 0, 0),
    ]


def test_definitions_apply_per_aggregated_row_and_treat_null_and_negative_as_zero():
    records = [("a", 9, 1, 5, 2, 1), ("a", 1, 0, 1, 0, None), ("b", 1, 3, 1, None, 0)]
    columns = "media_name entered abandoned_short accepted abandoned abandoned_invite"
    impact_df = fact_audits.definition_change_impact(
        intervals(*rows(columns, *records), {})
    )
    assert values(impact_df) == [(DAY, None, 10, 9, 10, 3, 1)]


def test_period_to_date_totals_reset_at_each_period_boundary():
    records = [
        (date(2020, 12, 31), 8, 8),
        (date(2021, 2, 28), 1, None),
        (DAY, 3, 1),
        (APRIL_FIRST, 4, 1),
    ]
    fact_df = make_fact_df(*rows("row_date offered abncalls", *records))
    fact_df = fact_df.withColumn("offered_abr_denominator", fact_df.offered)
    assert [row[2:] for row in values(clients.client_period_to_date(fact_df))] == [
        (8, 8, 8, 1.0, 1.0, 1.0),
        (1, 1, 1, 0.0, 0.0, 0.0),
        (3, 4, 4, 1 / 3, 0.25, 0.25),
        (4, 4, 8, 0.25, 0.25, 0.25),
    ]


def test_rolling_windows_use_calendar_days():
    answered_by_offset = {0: 1, 6: 0, 7: 0, 27: 1, 28: 0, 29: None}
    fact_rows = [
        {"row_date": DAY + n * ONE_DAY, "ans_within_30sec": answered_by_offset[n]}
        for n in answered_by_offset
    ]
    assert [
        row[2:]
        for row in values(service.rolling_service_level(make_fact_df(*fact_rows)))
    ] == [
        (1, 1, 1.0, 1.0),
        (2, 2, 0.5, 0.5),
        (2, 3, 0.0, 1 / 3),
        (1, 4, 1.0, 0.5),
        (2, 4, 0.5, 0.25),
    ]


def test_worst_queues_requires_thirty_calls_and_breaks_ties_by_volume_then_name():
    queues = [
        ("small", 29, 29),
        ("small", 9, None),
        ("b", 30, 15),
        ("a", 30, 15),
        ("z", 60, 30),
    ]
    low_abandon_queues = [("c", 30, 3), ("d", 30, 2), ("sixth", 30, 1)]
    fact_df = make_fact_df(
        *rows("vq_name offered_abr_denominator abncalls", *queues, *low_abandon_queues)
    )
    ranking = values(service.worst_queues(fact_df), "position", "vq_name")
    assert ranking == [(1, "z"), (2, "a"), (3, "b"), (4, "c"), (5, "d")]


def test_transfer_rate_denominators_exclude_rows_with_null_measure():
    columns = "handled transferred hold_calls offered_withconsult"
    fact_df = make_fact_df(
        *rows(columns, (4, 1, None, 3), (6, None, 3, None), (None, 9, 9, None))
    )
    assert values(service.transfer_and_hold_rates(fact_df)) == [
        (date(2021, 1, 1), None, None, 10, 0.25, None, 0.5, None, 3.0)
    ]


def test_scorecard_aggregates_rates_by_case_insensitive_client_name():
    columns = "ent_client offered acceptable handled answerspeed maxocwtime"
    case_variants = [("Acme", 1, 1, 1, 30, 7), ("ACME", 9, 4, 3, 10, 5)]
    fact_rows = rows(columns, *case_variants, (None, 2, None, 0, 5, None))
    assert values(
        clients.client_monthly_scorecard(make_fact_df(*fact_rows)).drop("month")
    ) == [
        (None, 2, 0, None, None, None, None, None),
        ("acme", 10, 4, 7, 0.5, 10.0, None, None),
    ]


def test_percentile_band_boundary_is_inclusive():
    band_counts = {
        "accepted": 20,
        "ans_0_to_10": 10,
        "ans_11_to_20": -3,
        "ans_61_to_90": 5,
    }
    intervals_df = intervals(
        band_counts | {"ans_360_and_above": 2}, {"vq_name": "idle", "accepted": None}
    )
    assert values(service.answer_percentile_bands(intervals_df)) == [
        (DAY, QUEUE, 20, 3, "0-10", "91-180", "360+")
    ]


def test_volumes_count_calls_under_each_overlapping_line_of_business():
    attributes_df = attributes({}, {"level_1": "Rx Prior Authorization"})
    intervals_df = intervals(
        {"accepted": 3, "abandoned": 1}, {"vq_name": "new", "accepted": 2}
    )
    fact_df = build_daily_fact(intervals_df, attributes_df, REPORTING_WINDOW)
    assert values(volumes.daily_lob_volumes(fact_df).drop("row_date")) == [
        (None, 2, 2, 0, 0.0, 0.2),
        ("prior authorization", 4, 3, 1, 0.25, 0.4),
        ("specialty", 4, 3, 1, 0.25, 0.4),
    ]


def test_reconciliation_measures_each_step():
    attributes_df = attributes(
        {}, {"level_2": "Twin"}, {"level_1": "Rx Prior Authorization"}
    )
    duplicates_in_fact = [
        {"accepted": 1, "media_name": name} for name in ("voice", "chat")
    ]
    dropped_rows = [
        {"vq_name": "VQ_xfer", "accepted": 10},
        {"accepted": 100, "abandoned": None},
    ]
    intervals_df = intervals(*duplicates_in_fact, *dropped_rows)
    reconciliation_df = fact_audits.source_to_fact_reconciliation(
        intervals_df, attributes_df, REPORTING_WINDOW
    )
    assert values(reconciliation_df) == [(DAY, 112, 10, 100, 4, 4, 2)]


def test_reconciliation_matches_daily_fact_totals(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    fact_args = tables.intervals, tables.attributes, REPORTING_WINDOW
    handled_by_day = dict(
        values(build_daily_fact(*fact_args).groupBy("row_date").agg(*totals("handled")))
    )
    reconciliation_rows = values(fact_audits.source_to_fact_reconciliation(*fact_args))
    assert handled_by_day.keys() <= {row[0] for row in reconciliation_rows}
    for (
        day,
        source,
        excluded,
        unoffered,
        fanout,
        duplicates,
        fact,
    ) in reconciliation_rows:
        assert (
            source - excluded - unoffered + fanout - duplicates
            == fact
            == handled_by_day.get(day, 0)
        )


def test_rule_audit_detects_injected_violations():
    valid_row = (
        build_daily_fact(intervals({}), attributes({}), REPORTING_WINDOW)
        .first()
        .asDict()
    )
    violations = [
        {"abncalls": None},
        {"ent_client": "Acme\n"},
        *[{"maxinqueue": 0}] * 2,
    ]
    fact_df = make_fact_df(
        valid_row, *[valid_row | violation for violation in violations]
    )
    assert values(fact_audits.fact_rule_breaks(fact_df).drop("month")) == [
        ("abandoned_copies_differ", 1, 5),
        ("client_not_scrubbed", 1, 5),
        ("placeholder_filled", 2, 5),
    ]


def test_detects_outdated_lines_of_business():
    lobs = [(DAY, "specialty"), (DAY, "retail"), (march(9), "retail"), (march(5), None)]
    fact_df = make_fact_df(*rows("row_date lob", *lobs))
    assert values(fact_audits.outdated_lobs(fact_df, attributes({}))) == [
        (QUEUE, None, march(5), march(5), 1, 1),
        (QUEUE, "retail", DAY, march(9), 2, 2),
    ]


def test_custom_rule_determines_offered_rows_without_affecting_default_rules():
    intervals_df = intervals(
        {}, {"media_name": "chat", "accepted": 0, "abandoned_invite": 2}
    )
    rule_sets = {"a": replace(RULES, abandon_rule=ABANDON_WITH_RINGING_SQL), "b": RULES}
    volumes_df = fact_audits.monthly_volumes_by_rule_set(
        intervals_df, attributes({}), REPORTING_WINDOW, rule_sets
    )
    assert values(volumes_df.drop("month", "lob")) == [
        ("a", 2, 3, 3, 1, 2, 2, 3),
        ("b", 1, 1, 1, 1, 0, 0, 1),
    ]


def test_custom_rule_can_be_called_from_sql(spark, empty_dir):
    swap_abandon_rule(spark, empty_dir)
    assert spark.sql("SELECT supplied_abandoned(NULL, 2, NULL, NULL)").first()[0] == 2


def test_threshold_audit_checks_calls_answered_in_time_against_band_bounds():
    band_counts = {
        "accepted": 9,
        "accepted_thr": 4,
        "ans_0_to_10": 3,
        "ans_21_to_30": 2,
    }
    intervals_df = intervals(band_counts, {"ans_61_to_90": None}, {"vq_name": "new"})
    thresholds = [
        (f" {QUEUE.upper()}", 25),
        *[(QUEUE, seconds) for seconds in (None, 20, 25, 120)],
    ]
    assert values(
        threshold_audit(intervals_df, make_df(QUEUE_THRESHOLDS_SCHEMA, thresholds))
    ) == [
        (QUEUE, None, "invalid", 4, None, None, 1),
        (QUEUE, 20, "contradicted", 4, 3, 3, 1),
        (QUEUE, 25, "consistent", 4, 3, 5, 1),
        (QUEUE, 120, "contradicted", 4, 5, 9, 1),
        ("new", None, "missing", 0, None, None, 0),
    ]
