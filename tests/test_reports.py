"""Tests for reports and audits against hand-computed results, mostly at threshold boundaries."""

from datetime import date

import pytest

from ringtally.audits import clients as client_audits
from ringtally.audits import queues, source
from ringtally.dates import ONE_DAY
from ringtally.reports import clients, estimates, hot_spots, service, staffing, volumes
from tests.tables import DAY, QUEUE, attributes, make_fact_df, intervals, values

pytestmark = pytest.mark.usefixtures("spark")


def day(offset: int) -> date:
    return DAY + offset * ONE_DAY


def test_hot_spot_thresholds_are_inclusive():
    intervals_df = intervals(
        {"ent_language": "on both", "entered": 8, "abandoned": 1},
        {"ent_language": "too few", "entered": 7, "abandoned": 7},
        {"ent_language": "-", "entered": 85, "abandoned": 85},
        {"ent_language": "calm", "entered": 1500, "abandoned": 67},
    )
    assert values(
        hot_spots.abandon_hot_spots(intervals_df), "vq_name", "ent_language", "lift"
    ) == [
        (None, "on both", 1.25),
        (QUEUE, "on both", 1.25),
    ]


def test_busiest_numbers_minimum_share_is_inclusive():
    calls_by_number = {"busy": 997, "enough": 2, "quiet": 1, "-": 500}
    intervals_df = intervals(
        *[
            {"ent_toaddress": number, "entered": n}
            for number, n in calls_by_number.items()
        ]
    )
    assert values(estimates.busiest_numbers(intervals_df)) == [
        ("busy", 997, 1000),
        ("enough", 2, 1000),
    ]


def test_breach_streak_ends_when_target_is_met_and_skips_days_without_calls():
    daily_counts = [(7, 10), (0, 0), (7, 10), (7, 10), (8, 10), (7, 10), (7, 10)]
    rows = [
        {
            "row_date": day(n),
            "ent_client": "Acme",
            "acceptable": acceptable,
            "offered": offered,
        }
        for n, (acceptable, offered) in enumerate(daily_counts)
    ]
    streaks_df = clients.service_breach_streaks(make_fact_df(*rows))
    assert values(streaks_df) == [("acme", day(0), day(3), 3, 30, 0.7)]


def test_year_over_year_includes_carrier_with_only_prior_year_calls():
    fact_df = make_fact_df(
        {"orx_cagcarrier": "gone", "row_date": day(6), "offered": 4},
        {"orx_cagcarrier": "new", "row_date": day(364), "offered": 2},
    )
    assert values(clients.year_over_year(fact_df)) == [
        ("gone", day(0), 4, 0, None),
        ("gone", day(364), 0, 4, 0.0),
        ("new", day(364), 2, 0, None),
    ]


def test_mix_shift_alone_does_not_change_handle_time_at_prior_mix():
    workloads = [("fast", 0, 300, 3), ("slow", 0, 500, 1), ("slow", 31, 1000, 2)]
    rows = [
        {
            "vq_name": name,
            "row_date": day(n),
            "aht_numerator": seconds,
            "aht_denominator": calls,
        }
        for name, n, seconds, calls in workloads
    ]
    mix_shift_df = service.handle_time_mix_shift(make_fact_df(*rows))
    assert values(mix_shift_df) == [(None, date(2021, 4, 1), 200.0, 200.0, 500.0)]


def test_cube_distinguishes_null_value_from_subtotal():
    fact_df = make_fact_df(
        {"lob": "specialty", "ent_client": "Acme"}, {"lob": None, "ent_client": "ACME"}
    )
    lob_rollup_df = volumes.caller_segment_cube(fact_df).filter("totalled IN (7, 15)")
    assert values(lob_rollup_df, "totalled", "lob", "offered", "client_count") == [
        (7, None, 1, 1),
        (7, "specialty", 1, 1),
        (15, None, 2, 1),
    ]


def test_missing_day_is_flagged_as_drop_after_eight_weeks_of_history():
    weekly_rows = [
        {"row_date": day(7 * week), "entered": 100 + week} for week in range(8)
    ]
    anomalies_df = staffing.volume_anomalies(
        intervals(*weekly_rows, {"row_date": day(57)})
    )
    assert values(anomalies_df) == [(QUEUE, day(56), 0, 103.5, 2.0, "drop")]


def test_baseline_decays_through_weeks_without_rows():
    intervals_df = intervals({"entered": 100}, {"row_date": day(14), "entered": 10})
    smoothed = values(
        staffing.smoothed_weekday_volume(intervals_df), "row_date", "baseline"
    )
    assert [baseline for _, baseline in smoothed[::7]] == pytest.approx([100, 70, 52])


def test_required_agents_matches_textbook_erlang_c_example():
    intervals_df = intervals({"entered": 100, "accepted": 100, "engage_time": 18_000})
    ((traffic, agents, service_level),) = values(
        staffing.required_agents(intervals_df), "traffic", "agents", "service_level"
    )
    assert (traffic, agents, service_level) == (
        10.0,
        14,
        pytest.approx(0.888, abs=0.001),
    )


def test_inactive_period_requires_seven_days_and_may_be_ongoing():
    rows = [{"row_date": day(n)} for n in (0, 7, 15)]
    inactive_periods_df = source.silent_queue_spells(
        intervals(*rows, {"vq_name": None, "row_date": day(22)})
    )
    assert values(inactive_periods_df) == [
        (QUEUE, day(8), day(14), 7, False),
        (QUEUE, day(16), day(22), 7, True),
    ]


def test_adjacent_version_overlaps_are_merged():
    offsets = [(0, 9), (2, 4), (5, 6), (12, 13)]
    versions = [
        {"row_effective_dt": day(start), "row_expiration_dt": day(end)}
        for start, end in offsets
    ]
    assert values(queues.queue_version_conflicts(attributes(*versions * 2))) == [
        (QUEUE, day(2), day(6), 2, "overlap"),
        (QUEUE, day(10), day(11), 0, "gap"),
    ]


def test_proposed_client_tie_is_broken_alphabetically():
    # The whitespace and case variants are synthetic test data.
    names = ["Birch", "birch ", "Acme", "ACME\t", "Cedar", " - ", None]
    intervals_df = intervals(
        *[{"ent_toaddress": "line", "cagtfn_ent_client": name} for name in names]
    )
    assert values(client_audits.assign_unassigned_calls(intervals_df)) == [
        (DAY, "line", 2, "acme", 0.4)
    ]
