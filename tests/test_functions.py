"""Tests for column functions using hand-computed cases. Malformed names are synthetic."""

import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ringtally.functions import classification, cleansing, metrics, periods
from ringtally.functions.erlang import agents_needed
from ringtally.rules import RULES
from ringtally.sources.schemas import ANSWER_BANDS
from tests.tables import make_df, intervals, values

pytestmark = pytest.mark.usefixtures("spark")

HDP = "Rx HDP Customer Service"
HOME = "Rx Home Delivery Pharmacy"
LEVELS = "level_1 string, level_2 string, level_3 string, level_4 string"


def apply_to_texts(function, expected: dict) -> dict:
    df = make_df("text string", [(text,) for text in expected])
    return dict(values(df, "text", function(F.col("text"))))


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            cleansing.default_unknown,
            {"-": "unknown", "": "unknown", None: "unknown", " - ": " - "},
        ),
        (
            cleansing.default_unassigned,
            {"-": "unassigned", "": "", None: None, " - ": " - "},
        ),
        (
            cleansing.scrub_client_names,
            {
                " A\xa0B\n": "AB",
                "\t - \r": "-",
                "\N{EM SPACE}A": "\N{EM SPACE}A",
                None: None,
            },
        ),
        (
            cleansing.client_key,
            {" ACMÉ\t": "acmé", " - ": None, "\n": None, None: None},
        ),
        (
            cleansing.decode_constituent_type,
            {
                "PH": "pharmacy",
                "Mm": "member",
                "na": "unknown/other",
                "mm ": "mm ",
                "": "unknown",
            },
        ),
        (
            cleansing.canonicalize_subfunction,
            {
                "BenefitsEligibility": "benefitsandeligibility",
                "Claims": "Claims",
                None: "unknown",
            },
        ),
    ],
)
def test_cleansing(function, expected):
    assert apply_to_texts(function, expected) == expected


def test_customer_service_is_reported_by_sector():
    expected = {"Labor": "Labor", "-": "unknown", None: "unknown", "": ""}
    bucket = F.lit("custservc")
    assert (
        apply_to_texts(
            lambda sector: classification.resolve_lob(bucket, sector), expected
        )
        == expected
    )


def test_function_keyword_is_matched_by_priority_excluding_suffix():
    expected = {
        "a_PriorAuthMember_vq1": "priorauthmember",
        "a_priorauthmember": "priorauth",
        "a_specialty_custsrvc_vq1": "custsrvc",
        "specialty𝔸𝔹ℂ𝔻": "specialty",
        "specialty𝔸𝔹": "-",
        "abc": "-",
        None: "-",
    }
    actual = apply_to_texts(
        lambda name: classification.classify_queue_function(name, F.lit("-")), expected
    )
    assert actual == expected


@pytest.mark.parametrize(
    "lob_rules, cases",
    [
        (
            RULES.legacy_lobs,
            [
                ("pharmacy consultants", HDP, "Consulting Rx"),
                ("custservc", HDP, "Front Line"),
                (None, HDP, None),
                ("prior authorization", "RX PRIOR AUTHORIZATION"),
                ("pharmacy help desk", "Rx Pharmacy Help Desk"),
                ("specialty", "Rx Specialty"),
                (None, "Rx Specialty "),
                (None, "Rx PBM Customer Service"),
            ],
        ),
        (
            RULES.current_lobs,
            [
                ("pharmacy consultants", HDP, "Assist & Consult", "RPh"),
                ("pharmacy consultants", HOME, "Consulting Pharmacist", "rph"),
                ("assist & escalation", HDP, "Assist & Consult", "Tech"),
                ("custservc", HDP, "Assist & Consult", None),
                ("assist & escalation", HDP, "Assist & Escalation", "Escalation"),
                ("assist & escalation", HDP, None, "Assist & Escalation", "Assist"),
                ("custservc", HDP, None, "Assist & Escalation", "Team"),
                (
                    "assist & escalation",
                    "Rx PBM Customer Service",
                    "Assist & Escalation",
                    "Assist_Domestic",
                ),
                ("home delivery pharmacy", HOME, None, "Capital Rx"),
                (None, HOME, "Front Line", "Tier One"),
                ("custservc", "Rx Pharmacy Customer Service"),
                ("custservc", "Rx Prior Auth Member"),
                ("custservc", "Rx PBM Prior Auth Member"),
                ("pharmacy help desk", "Rx PBM Pharmacy Help Desk"),
                ("pharmacy help desk", "Rx Pharmacy Help Desk"),
                ("prior authorization", "Rx Prior Authorization"),
                ("specialty", "Rx Specialty"),
            ],
        ),
    ],
    ids=["legacy", "current"],
)
def test_first_matching_rule_determines_lob_bucket(lob_rules, cases):
    versions = make_df(f"expected string, {LEVELS}", cases)
    mismatches = versions.filter(
        ~F.equal_null("expected", classification.classify_lob(lob_rules))
    )
    assert values(mismatches) == []


COUNTERS = {
    "offered": 999,
    "handled": 999,
    "entered": 24,
    "accepted": 12,
    "abandoned": 4,
    "abandoned_invite": 2,
    "abandoned_short": 2,
    "consult_entered": 8,
    "consult_accepted": 2,
    "consult_abandoned": 2,
    "consult_abandoned_short": 2,
    "consult_abandoned_invite": 2,
    "engage_time": 200,
    "wrap_time": 40,
    "hold_time": 20,
    "consult_rcv_warm_engage_time": 10,
    "consult_rcv_warm_wrap_time": 4,
    "consult_rcv_warm_hold_time": 2,
    **dict(zip(ANSWER_BANDS, [4, 2, 2, 0, 0, 2, 2, 0])),
}


def compute_measures(start: date, **overrides):
    as_of = F.lit(start)
    return intervals({**COUNTERS, **overrides}).withColumns(
        metrics.volume_measures(as_of)
        | metrics.handling_measures(as_of)
        | metrics.wait_measures()
    )


@pytest.mark.parametrize(
    "start, day, expected",
    [
        (date(2020, 1, 1), date(2022, 6, 30), (4, 16, 20, 12, 210, 44, 22, 276)),
        (date(2020, 1, 1), date(2022, 7, 1), (6, 18, 24, 12, 210, 44, 22, 276)),
        (date(2019, 12, 31), date(2022, 7, 1), (6, 22, 28, 12, 200, 40, 20, 276)),
    ],
)
def test_metric_definitions_depend_on_window_start_and_call_date(start, day, expected):
    volume_cols = ["abandoned", "offered", "offered_withconsult", "handled"]
    time_cols = ["talktime", "acwtime", "holdtime", "aht_numerator"]
    assert values(compute_measures(start, row_date=day), *volume_cols, *time_cols) == [
        expected
    ]


def test_answer_bands_are_cumulative_and_nulls_propagate_to_later_bands():
    band_cols = [*metrics.cumulative_answer_bands(), "ans_after_3mins"]
    assert values(compute_measures(date(2020, 1, 1)), *band_cols) == [
        (4, 6, 8, 8, 10, 2)
    ]
    null_band_df = compute_measures(date(2020, 1, 1), ans_31_to_45=None)
    assert values(null_band_df, *band_cols) == [(4, 6, 8, None, None, 2)]


def test_null_counter_propagates_only_to_dependent_measures():
    null_counters = {"abandoned_invite": None, "consult_rcv_warm_engage_time": None}
    cols = ["abandoned", "talktime", "aht_numerator"]
    assert values(compute_measures(date(2019, 12, 31), **null_counters), *cols) == [
        (4, 200, None)
    ]
    post_cutover_df = compute_measures(
        date(2020, 1, 1), row_date=date(2022, 7, 1), **null_counters
    )
    assert values(post_cutover_df, *cols) == [(None, None, None)]


def test_sql_function_matches_column_function_and_can_be_reregistered(spark):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION modified_abandoned(x INT) RETURN x")
    metrics.register_modified_abandoned(spark)
    cutover = date(2022, 7, 1)
    cases = make_df(
        "waiting long, ringing long, day date, expected long",
        [
            (4, 2, cutover, 6),
            (4, None, cutover, None),
            (4, None, date(2022, 6, 30), 4),
            (4, 2, None, 4),
            (None, 2, cutover, None),
        ],
    )
    sql_expr = F.expr(f"modified_abandoned(waiting, ringing, day, DATE'{cutover}')")
    column_expr = metrics.modified_abandoned("waiting", "ringing", "day")
    assert all(
        len(set(row)) == 1 for row in values(cases, "expected", sql_expr, column_expr)
    )


def test_time_functions_preserve_hour_in_session_time_zone_dst_gap():
    df = make_df("at timestamp_ntz", [(datetime(2021, 3, 14, 2, 59, 59, 5),)])
    time_parts = [
        periods.hour_start("at"),
        periods.half_hour_slot("at"),
        periods.iso_weekday("at"),
    ]
    assert values(df, *time_parts) == [(datetime(2021, 3, 14, 2), 5, 7)]


def reference_service_level(
    agents: int, traffic: float, handle_seconds: float
) -> float:
    if agents <= traffic:
        return 0.0
    load = Fraction(traffic)
    term = Fraction(1)
    total = Fraction(0)
    for count in range(1, agents + 1):
        total, term = total + term, term * load / count
    queued = term * agents / (agents - load)
    return 1 - float(queued / (total + queued)) * math.exp(
        (traffic - agents) * 20 / handle_seconds
    )


@pytest.mark.parametrize("target", [0.8, 0.999])
def test_agents_needed_is_minimum_that_meets_erlang_c_target(target):
    loads = [
        (t, h) for t in (0.001, 1.0, 9.5, 101.0, 2000.5) for h in (0.5, 180.0, 1e6)
    ]
    df = make_df("traffic double, seconds double", loads)
    staffing = agents_needed(df.traffic, df.seconds, target, 20)
    for traffic, seconds, agents, level in values(
        df, "traffic", "seconds", staffing["agents"], staffing["service_level"]
    ):
        assert level == pytest.approx(
            reference_service_level(agents, traffic, seconds), abs=1e-11
        )
        assert reference_service_level(agents - 1, traffic, seconds) < target <= level
