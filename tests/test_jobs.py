"""Tests for job output tables, including failure recovery and reruns."""

from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from ringtally.audits.fact import outdated_lobs
from ringtally.dates import ALL_TIME, DateWindow
from ringtally.operators.fact import build_daily_fact
from ringtally.operators.rollup import daily_summary
from ringtally.plans.backfill import backfill_history
from ringtally.plans.export import export_target_layout
from ringtally.plans.gated_load import gated_load
from ringtally.plans.late_days import read_watermark, refresh_late_days
from ringtally.plans.propagation import propagate_hierarchy_edits
from ringtally.plans.queue_history import apply_changes, merge_queue_changes
from ringtally.plans.refresh import Mart, refresh_daily_summary, refresh_window
from ringtally.plans.replay import rejected_requests, replay_refresh_requests
from ringtally.plans.restate import with_restated_lob
from ringtally.plans.validation import validate_intervals
from ringtally.rules import RULES
from ringtally.sources.scans import MissingColumnsError, Tables, scan_daily_fact
from ringtally.sources.schemas import QUEUE_CHANGES_SCHEMA, REFRESH_REQUESTS_SCHEMA
from tests.comparison import assert_same_rows
from tests.tables import (
    QUEUE,
    attributes,
    make_fact_df,
    files_by_day,
    make_df,
    intervals,
    rewritten_days,
    values,
)

MARCH = [date(2021, 3, day) for day in range(1, 5)]


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"))


@pytest.fixture
def awkward(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def with_failure_after(mart: Mart, last_table: str) -> Mart:
    def inject_failure(table: str, label: str) -> None:
        if table == last_table:
            raise ConnectionError(label)

    return replace(mart, on_written=inject_failure)


def test_summary_refresh_clears_empty_days_and_preserves_days_outside_window(mart):
    full_window = DateWindow(MARCH[0], MARCH[3])
    inner_window = DateWindow(MARCH[1], MARCH[2])
    refresh_daily_summary(
        make_fact_df(*[{"row_date": day} for day in MARCH]), mart.summary, [full_window]
    )
    updated_df = make_fact_df(
        *[{"row_date": day, "offered": 5} for day in MARCH[:2] * 2]
    )
    refresh_daily_summary(updated_df, mart.summary, [inner_window])
    offered = values(mart.summary.read(), "row_date", "offered")
    assert offered == [(MARCH[0], 1), (MARCH[1], 10), (MARCH[3], 1)]


@pytest.mark.parametrize(
    "finished_writes, fact_meanwhile", [(0, [1, 1, 1]), (1, [1, 7])]
)
def test_refresh_recovers_on_rerun_after_any_write_failure(
    mart, monkeypatch, finished_writes, fact_meanwhile
):
    window = DateWindow(MARCH[0], MARCH[1])
    mart.publish(
        make_fact_df(*[{"row_date": day} for day in MARCH[:3]]), [ALL_TIME], "import"
    )
    sources = intervals({"accepted": 7}), attributes({})
    original_write = DataFrameWriter.parquet
    attempts = count()

    def write_with_injected_failure(writer, path):
        original_write(writer, path)
        if next(attempts) >= finished_writes:
            raise ConnectionError(path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", write_with_injected_failure)
        refresh_window(*sources, mart, window)
    assert values(mart.fact.read(), "offered") == fact_meanwhile
    assert values(mart.summary.read(), "offered") == [1, 1, 1]

    refresh_window(*sources, Mart(mart.spark, mart.path), window)
    assert values(mart.fact.read(), "row_date", "offered") == [
        (MARCH[0], 7),
        (MARCH[2], 1),
    ]
    assert_same_rows(mart.summary.read(), daily_summary(mart.fact.read()))


def test_backfill_resumes_without_rebuilding_and_matches_full_refresh(mart, awkward):
    window = DateWindow(date(2019, 12, 25), date(2021, 3, 14))
    args = awkward.intervals, awkward.attributes, mart.fact, window, True
    years = window.split(12)

    assert backfill_history(*args, months_per_piece=12, max_pieces=1) == years[:1]
    files_before = files_by_day(mart.fact.path)
    assert backfill_history(*args, months_per_piece=12) == years[1:]
    assert backfill_history(*args, months_per_piece=12) == []
    assert (
        files_before
        and min(rewritten_days(mart.fact.path, files_before)) > years[0].end
    )
    expected_df = build_daily_fact(awkward.intervals, awkward.attributes, window, True)
    assert_same_rows(mart.fact.read(), expected_df)
    assert (
        backfill_history(*args, months_per_piece=12, max_pieces=1, run_name="again")
        == years[:1]
    )


def test_replay_matches_sequential_refreshes(spark, mart, awkward, tmp_path):
    valid_rows = [
        (1, date(2020, 1, 1), date(2020, 5, 24), None),
        (2, date(2019, 12, 31), date(2020, 1, 1), 1),
    ]
    invalid_rows = [
        (3, None, MARCH[0], 0),
        (4, MARCH[0], None, 0),
        (5, MARCH[1], MARCH[0], 0),
    ]
    requests = make_df(REFRESH_REQUESTS_SCHEMA, invalid_rows + valid_rows[::-1])
    sources = awkward.intervals, awkward.attributes

    with pytest.raises(ConnectionError):
        replay_refresh_requests(requests, *sources, with_failure_after(mart, "fact"))
    replay_refresh_requests(requests, *sources, mart)

    sequential_mart = Mart(spark, str(tmp_path / "one_by_one"))
    for _, start, end, flag in valid_rows:
        refresh_window(*sources, sequential_mart, DateWindow(start, end), flag == 1)
    assert_same_rows(mart.fact.read(), sequential_mart.fact.read())
    assert_same_rows(mart.summary.read(), sequential_mart.summary.read())
    assert values(rejected_requests(mart), "request_id", "reason") == [
        (3, "missing_start"),
        (4, "missing_end"),
        (5, "start_after_end"),
    ]


def test_open_ended_request_builds_days_with_calls_and_clears_other_days(mart):
    mart.fact.insert_columns(make_fact_df({"row_date": date(2030, 1, 1)}))
    requests = make_df(REFRESH_REQUESTS_SCHEMA, [(1, date.min, date.max, 0)])
    request_by_day = replay_refresh_requests(
        requests, intervals({}), attributes({}), mart
    )
    assert (
        values(request_by_day, "row_date")
        == values(mart.fact.read(), "row_date")
        == MARCH[:1]
    )


def test_late_days_refresh_advances_watermark_only_on_success(mart):
    # The second load timestamp falls in a DST gap in the session time zone.
    first_load_ts = datetime(2021, 3, 3)
    second_load_ts = datetime(2021, 3, 14, 2, 30, 0, 1)
    initial_rows = [{"row_date": day, "loaded_at": first_load_ts} for day in MARCH[:2]]
    assert (
        refresh_late_days(intervals(*initial_rows), attributes({}), mart) == MARCH[:2]
    )

    reversal = {"row_date": MARCH[0], "accepted": -1, "loaded_at": second_load_ts}
    sources = intervals(*initial_rows, reversal), attributes({})
    with pytest.raises(ConnectionError):
        refresh_late_days(*sources, with_failure_after(mart, "summary"))
    assert read_watermark(mart) == first_load_ts

    assert refresh_late_days(*sources, mart) == MARCH[:1]
    assert read_watermark(mart) == second_load_ts
    for table in (mart.fact, mart.summary):
        assert values(table.read(), "row_date") == [MARCH[1]]

    files_before = files_by_day(mart.fact.path)
    assert refresh_late_days(*sources, mart) == []
    assert rewritten_days(mart.fact.path, files_before) == []


@pytest.mark.usefixtures("spark")
def test_restatement_does_not_drop_or_duplicate_rows():
    names = ["overlap", "overlap", "service", "helpline", "unplaced", "unknown"]
    versions = attributes(
        {"vq_name": "overlap"},
        {"vq_name": "overlap", "level_1": "Rx Prior Authorization"},
        {"vq_name": "service", "level_1": "Rx Prior Auth Member"},
        {"vq_name": "helpline", "level_2": "Assist"},
        {"vq_name": "unplaced", "level_3": None},
    )
    stored_df = make_fact_df(*[{"vq_name": name, "lob": "old"} for name in names])
    assert values(with_restated_lob(stored_df, versions), "vq_name", "lob") == [
        ("helpline", None),
        *[("overlap", "prior authorization")] * 2,
        ("service", "custservc"),
        ("unknown", None),
        ("unplaced", None),
    ]


@pytest.mark.usefixtures("spark")
def test_changes_apply_from_effective_date_and_retirement_leaves_gap():
    history = attributes(
        {"row_expiration_dt": MARCH[1]}, {"row_effective_dt": MARCH[1]}
    )
    rows = [(1, MARCH[1], "set", "Overruled"), (2, MARCH[1], "set", "First")]
    rows += [(3, MARCH[2], "retire"), (4, MARCH[3], "set", "Second")]
    changes = make_df(
        QUEUE_CHANGES_SCHEMA, [(change_id, QUEUE, *rest) for change_id, *rest in rows]
    )
    merged_df = apply_changes(history, changes)
    assert values(merged_df, "row_effective_dt", "row_expiration_dt", "level_1") == [
        (date(2021, 1, 1), MARCH[0], "Rx Specialty"),
        (MARCH[1], MARCH[1], "First"),
        (MARCH[3], date(2099, 12, 31), "Second"),
    ]


def test_merge_queue_changes_is_idempotent(spark, awkward, tmp_path):
    once = merge_queue_changes(
        awkward.attributes, awkward.changes, str(tmp_path / "once")
    )
    assert_same_rows(
        merge_queue_changes(once, awkward.changes, str(tmp_path / "twice")), once
    )

    rejected_df = spark.read.parquet(str(tmp_path / "once" / "rejected"))
    assert set(values(rejected_df, "reason")) == {
        "missing_queue",
        "missing_date",
        "unknown_type",
    }
    assert values(rejected_df, "change_id") == [
        change_id
        for change_id, queue_name, effective_date, change_type, *_ in values(
            awkward.changes
        )
        if queue_name is None
        or effective_date is None
        or change_type not in ("set", "retire")
    ]


def test_validation_routes_each_interval_unchanged_to_exactly_one_table(
    awkward, tmp_path
):
    valid_df, quarantine_df = validate_intervals(awkward.intervals, str(tmp_path))
    assert_same_rows(valid_df.union(quarantine_df.drop("verdict")), awkward.intervals)
    assert "ok" not in values(quarantine_df, "verdict")


def test_validation_raises_on_missing_columns_before_writing(awkward, tmp_path):
    with pytest.raises(MissingColumnsError, match="media_name"):
        validate_intervals(awkward.intervals.drop("media_name"), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_restatement_with_refresh_rules_leaves_no_outdated_lobs(awkward):
    assert outdated_lobs(awkward.stored_fact, awkward.attributes).count() > 0
    restated_df = with_restated_lob(
        awkward.stored_fact, awkward.attributes, like_refresh=True
    )
    assert values(outdated_lobs(restated_df, awkward.attributes)) == []

    versions = attributes({"level_1": "Rx Prior Auth Member"})
    sector_df = with_restated_lob(
        make_fact_df({"ent_sector": "Gov"}), versions, like_refresh=True
    )
    assert values(sector_df, "lob", "callcenter_segment") == [("Gov", "custsrvc")]


def test_refresh_applies_custom_abandonment_rule(mart):
    calls = intervals(
        {"abandoned": None, "abandoned_invite": 2, "consult_abandoned_invite": 3}
    )
    rules = replace(RULES, abandon_rule="coalesce({waiting}, 0) + {ringing}")
    refresh_window(
        calls, attributes({}), mart, DateWindow(MARCH[0], MARCH[0]), rules=rules
    )
    assert values(
        mart.summary.read(), "abandoned", "offered", "offered_withconsult"
    ) == [(2, 3, 6)]


def test_export_round_trips_with_target_column_names_and_control_totals(
    spark, tmp_path
):
    fact = make_fact_df(
        *[{"ans_within_10sec": 4, "ent_client": " é"}] * 2, {"ent_client": ""}
    )
    control_totals = export_target_layout(fact, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/rows").columns[26:28] == ["10Sec", "15Sec"]
    assert_same_rows(scan_daily_fact(spark, f"{tmp_path}/rows"), fact)
    assert values(
        control_totals.filter("position IN (2, 5, 27, 28)").drop("month")
    ) == [
        (2, "row_date", 3, 3, 3 * 18687),
        (5, "ent_client", 3, 3, 4),
        (27, "10Sec", 3, 2, 8),
        (28, "15Sec", 3, 0, None),
    ]


def test_gated_load_holds_only_days_above_threshold_and_is_idempotent(spark, mart):
    mart.fact.insert_columns(
        make_fact_df(*[{"row_date": day, "offered": 99} for day in MARCH])
    )
    at_limit = [{"row_date": MARCH[0]}] * 19 + [{"row_date": MARCH[0], "entered": None}]
    above_limit = [{"row_date": MARCH[1]}] * 18 + [{"row_date": MARCH[1], "hold": -1}]
    args = (
        intervals(*at_limit, *above_limit),
        attributes({}),
        mart,
        DateWindow(MARCH[0], MARCH[2]),
    )
    for _ in range(2):
        assert values(gated_load(*args).drop("row_date")) == [
            ("held", 19, 1),
            ("no_source", 0, 0),
            ("published", 20, 1),
        ]
        assert values(mart.fact.read(), "offered") == [19, 99, 99, 99]
        assert values(mart.summary.read(), "offered") == [19, 99, 99]
    unpublished_df = spark.read.parquet(
        f"{mart.path}/gated_loads/*/unpublished"
    ).distinct()
    assert values(unpublished_df, "row_date") == MARCH[1:3]


def test_edits_propagate_only_to_affected_queue_from_effective_date(mart, tmp_path):
    queue_rows = [
        {"row_date": day, "lob": "old", "ent_sector": "Gov"} for day in MARCH[:3]
    ]
    other_rows = [
        {"row_date": day, "lob": "old", "vq_name": "other"} for day in MARCH[2:]
    ]
    mart.publish(make_fact_df(*queue_rows, *other_rows), [ALL_TIME], "import")
    files_before = files_by_day(mart.fact.path)
    reassignment = (
        1,
        QUEUE,
        MARCH[1],
        "set",
        "Rx Prior Auth Member",
        None,
        None,
        None,
        1,
    )
    retirement = (2, QUEUE, MARCH[2], "retire")
    invalid_change = (3, "other", MARCH[0])
    changes = make_df(QUEUE_CHANGES_SCHEMA, [reassignment, retirement, invalid_change])

    for run_name in ("once", "twice"):
        days = propagate_hierarchy_edits(
            attributes({}), changes, mart, str(tmp_path / run_name)
        )
        assert days == rewritten_days(mart.fact.path, files_before) == MARCH[1:3]
        assert values(mart.fact.read(), "row_date", "lob", "callcenter_segment") == [
            (MARCH[0], "old", None),
            (MARCH[1], "Gov", "custsrvc"),
            (MARCH[2], None, None),
            (MARCH[2], "old", None),
            (MARCH[3], "old", None),
        ]
    assert_same_rows(mart.summary.read(), daily_summary(mart.fact.read()))
