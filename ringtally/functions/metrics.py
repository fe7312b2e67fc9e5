"""Call measures for the fact table, defined as expressions over aggregated interval counters.

Nulls propagate: counters have no defaults, so "not recorded" is never mistaken for zero. Some
measures reuse a counter's name (``offered``, ``handled``, ``abandoned``), so apply them in a single
``select`` or ``withColumns``, where every expression still resolves to the raw counters.

``as_of`` is the date that selects between older and newer definitions, normally the start of the
refresh window.
"""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add
from ringtally.rules import RULES, Rules

# Non-overlapping bands of quickly answered calls, keyed by maximum wait in seconds.
QUICK_ANSWER_BANDS = {
    10: "ans_0_to_10",
    20: "ans_11_to_20",
    30: "ans_21_to_30",
    45: "ans_31_to_45",
    60: "ans_46_to_60",
    90: "ans_61_to_90",
}
PUBLISHED_ANSWER_LIMITS = (10, 20, 30, 60, 90)

# Agent time measures and their counters. Each also has a counter for warm consultations received.
AGENT_TIMES = {
    "talktime": "engage_time",
    "acwtime": "wrap_time",
    "holdtime": "hold_time",
}

# Pass-through measures, mapping each reporting name to its source counter.
HANDLING_COUNTS = {
    "hold_calls": "hold",
    "transferred": "transfer_init_agent",
    "transferred_calc": "engagementhandoff",
}
WAIT_COUNTS = {
    "answerspeed": "accepted_time",
    "acceptable": "accepted_thr",
    "ans_before_300sec": "ans_300",
    "maxocwtime": "max_accepted_time",
    "abntime": "abandoned_time",
    "slvlabns": "abn_svl",
    "abn_after_5sec": "abn_above_5",
    "abnafter10sec": "abn_10",
    "max_abandoned_time": "max_abandoned_time",
    "abandoned_invite_time": "abandoned_invite_time",
}


def versioned_metric(
    as_of: Column, cutover: date, before: Column, after: Column
) -> Column:
    """Return ``after`` if ``as_of >= cutover``, or ``before`` if ``as_of`` is earlier or null."""
    return F.when(as_of >= F.lit(cutover), after).otherwise(before)


def _abandon_sql(
    rules: Rules, waiting: str, ringing: str, day: str, cutover: str
) -> str:
    rule_sql = rules.abandon_rule.format(
        waiting=waiting, ringing=ringing, day=day, cutover=cutover
    )
    return f"CAST({rule_sql} AS BIGINT)"


def modified_abandoned(
    waiting_col: str, ringing_col: str, date_col: str, rules: Rules = RULES
) -> Column:
    """Apply the abandonment rule to the named columns."""
    columns = (f"`{name}`" for name in (waiting_col, ringing_col, date_col))
    return F.expr(_abandon_sql(rules, *columns, f"DATE'{rules.ringing_cutover}'"))


def register_modified_abandoned(
    spark: SparkSession, rules: Rules = RULES, name: str = "modified_abandoned"
) -> None:
    """Register the abandonment rule as a SQL UDF, replacing any existing function of that name.

    Spark inlines SQL UDFs, so evaluation stays in the JVM.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(
            waiting BIGINT, ringing BIGINT, call_day DATE, cutover DATE
        ) RETURNS BIGINT
        RETURN {_abandon_sql(rules, "waiting", "ringing", "call_day", "cutover")}
        """)


def abandoned_calls(rules: Rules = RULES, prefix: str = "") -> Column:
    """Compute abandoned calls on ``row_date``, or consultations with the prefix ``consult_``."""
    return modified_abandoned(
        f"{prefix}abandoned", f"{prefix}abandoned_invite", "row_date", rules
    )


def offered_calls(as_of: Column, rules: Rules = RULES, prefix: str = "") -> Column:
    """Compute offered calls, or offered consultations with the prefix ``consult_``.

    Defined as arrivals minus short abandons before the cutover, and answered plus abandoned since.
    """
    return versioned_metric(
        as_of,
        rules.offered_cutover,
        before=F.col(f"{prefix}entered") - F.col(f"{prefix}abandoned_short"),
        after=F.col(f"{prefix}accepted") + abandoned_calls(rules, prefix),
    )


def offered_with_consults(as_of: Column, rules: Rules = RULES) -> Column:
    """Add offered calls and offered consultations, using the same definition for both."""
    return offered_calls(as_of, rules) + offered_calls(as_of, rules, prefix="consult_")


def abandonment_metrics(rules: Rules = RULES) -> dict[str, Column]:
    """Return abandoned calls under both aliases, and abandons while ringing regardless of date."""
    abandoned = abandoned_calls(rules)
    return {
        "abandoned": abandoned,
        "abandoned_wait_ring": F.col("abandoned_invite"),
        "abncalls": abandoned,
    }


def volume_measures(as_of: Column, rules: Rules = RULES) -> dict[str, Column]:
    """Return offered, answered and abandoned counts, including the abandonment rate components."""
    offered = offered_calls(as_of, rules)
    return {
        "offered": offered,
        "offered_withconsult": offered_with_consults(as_of, rules),
        "handled": F.col("accepted"),
        **abandonment_metrics(rules),
        "offered_abr_denominator": offered,
    }


def _with_warm_consults(counter: str) -> Column:
    return add(counter, f"consult_rcv_warm_{counter}")


def handle_times(as_of: Column, rules: Rules = RULES) -> dict[str, Column]:
    """Return talk, after-call and hold time, including warm consultations from the cutover on."""
    cutover = rules.warm_consult_cutover
    return {
        name: versioned_metric(
            as_of, cutover, F.col(counter), _with_warm_consults(counter)
        )
        for name, counter in AGENT_TIMES.items()
    }


def aht_components() -> dict[str, Column]:
    """Return the numerator and denominator of average handle time (AHT).

    Warm consultations are always included, so under the older definition the numerator can exceed
    the sum of the :func:`handle_times`.
    """
    return {
        "aht_numerator": add(*map(_with_warm_consults, AGENT_TIMES.values())),
        "aht_denominator": F.col("accepted"),
    }


def handling_measures(as_of: Column, rules: Rules = RULES) -> dict[str, Column]:
    """Return call handling measures: agent time, holds and transfers."""
    return {
        **handle_times(as_of, rules),
        **aht_components(),
        **{name: F.col(counter) for name, counter in HANDLING_COUNTS.items()},
    }


def cumulative_answer_bands() -> dict[str, Column]:
    """Sum the non-overlapping bands into counts of calls answered within each published limit."""
    return {
        f"ans_within_{limit}sec": add(
            *[
                band
                for max_wait, band in QUICK_ANSWER_BANDS.items()
                if max_wait <= limit
            ]
        )
        for limit in PUBLISHED_ANSWER_LIMITS
    }


def answered_after_3_minutes() -> Column:
    """Sum the two answer bands above 180 seconds."""
    return add("ans_181_to_360", "ans_360_and_above")


def wait_measures() -> dict[str, Column]:
    """Return wait time measures for answered and abandoned calls."""
    return {
        **cumulative_answer_bands(),
        "ans_after_3mins": answered_after_3_minutes(),
        **{name: F.col(counter) for name, counter in WAIT_COUNTS.items()},
    }
