"""Estimate caller patience: how long callers will wait before abandoning.

The mean wait of abandoned calls underestimates patience, because patient callers tend to be
answered before they abandon. Survival analysis accounts for this by treating answered calls as
right-censored observations.
"""

import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add, pooled_rate, ratio, total
from ringtally.sources.schemas import ANSWER_BANDS

CURVE_SECONDS = (5, 10, 20, 30, 45, 60, 90, 180, 360)
Z_95 = 1.96

# Wait ranges, in seconds, for calls answered after more than 10 s. The last upper bound is nominal.
SLOW_ANSWER_BANDS = {
    "ans_11_to_20": (10, 20),
    "ans_21_to_30": (20, 30),
    "ans_31_to_45": (30, 45),
    "ans_46_to_60": (45, 60),
    "ans_61_to_90": (60, 90),
    "ans_91_to_180": (90, 180),
    "ans_181_to_360": (180, 360),
    "ans_360_and_above": (360, 720),
}

# Abandoned calls are banded into 0-5 s and 5-10 s. For later ones, only the total wait is known.
STEP_SECONDS = 5
TAIL_START_SECONDS = 10

ABANDON_BANDS = ("abandoned_short", "abn_10")

CALL_COUNTS = ("calls", "abandoned", "incomplete_calls", "unplaced_calls")

# Maps each total to its component counters.
COUNTER_COMPONENTS = {
    "accepted": ANSWER_BANDS,
    "abandoned": (*ABANDON_BANDS, "abandoned_time"),
}


def _clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0))


def _null_safe_sum(cols: Sequence[str]) -> Column:
    return add(*map(F.zeroifnull, cols))


def _aggregate_queue_counters(intervals: DataFrame) -> DataFrame:
    """Sum the counters for each non-null queue name, imputing missing values.

    A null total is replaced with the sum of the row's bands. A null component is imputed from its
    pooled rate in the queue's other rows, and stays null only if it is null in every row.
    """
    is_incomplete = F.greatest(
        *[
            F.isnull(name)
            for components in COUNTER_COMPONENTS.values()
            for name in components
        ]
    )

    def impute_and_sum(component_col: str, total_col: str) -> Column:
        estimate = total(
            F.when(F.isnull(component_col), F.col(total_col))
        ) * pooled_rate(component_col, total_col)
        imputed_sum = _clamp_non_negative(F.sum(component_col) + F.zeroifnull(estimate))
        return F.when(F.count(component_col) > 0, imputed_sum).alias(component_col)

    return (
        intervals.dropna(subset="vq_name")
        .withColumn("accepted", F.coalesce("accepted", _null_safe_sum(ANSWER_BANDS)))
        .withColumn("abandoned", F.coalesce("abandoned", _null_safe_sum(ABANDON_BANDS)))
        .groupBy("vq_name")
        .agg(
            *[
                _clamp_non_negative(F.sum(total_col)).alias(total_col)
                for total_col in COUNTER_COMPONENTS
            ],
            *[
                impute_and_sum(name, total_col)
                for total_col, components in COUNTER_COMPONENTS.items()
                for name in components
            ],
            _clamp_non_negative(
                F.sum(F.when(is_incomplete, add(*COUNTER_COMPONENTS)))
            ).alias("incomplete_calls"),
        )
    )


def _count_wait_outcomes(intervals: DataFrame) -> DataFrame:
    """Count each queue's calls per wait band, and those still waiting after 0, 5 and 10 s.

    The one band missing from the source is derived as the total minus the reported bands. If the
    queue never reports another band either, the remainder is counted in ``unplaced_calls``.
    """
    derived_bands, unplaced_counts = {}, []
    for band, total_col, reported_bands in [
        ("ans_91_to_180", "accepted", ANSWER_BANDS),
        ("abn_5_to_10", "abandoned", ABANDON_BANDS),
    ]:
        derived_bands[band] = _clamp_non_negative(
            F.col(total_col) - add(*reported_bands)
        )
        unplaced_counts.append(
            _clamp_non_negative(F.col(total_col) - _null_safe_sum(reported_bands))
            - derived_bands[band]
        )

    # The 0-10 s answer band spans both steps. Split it in proportion to the callers waiting in each.
    midpoint_at_risk = add("after_10", "abn_5_to_10") + F.col("ans_0_to_10") / 2
    second_step_share = ratio(
        add(midpoint_at_risk, "after_10"),
        add("calls", 2 * midpoint_at_risk, "after_10"),
    )
    second_step_answers = F.col("ans_0_to_10") * second_step_share
    return (
        _aggregate_queue_counters(intervals)
        .withColumns({**derived_bands, "unplaced_calls": add(*unplaced_counts)})
        .fillna(0)
        .withColumn("after_10", add("abn_10", *SLOW_ANSWER_BANDS))
        .withColumn(
            "calls", add("after_10", "abandoned_short", "abn_5_to_10", "ans_0_to_10")
        )
        .withColumn("after_5", add("after_10", "abn_5_to_10", second_step_answers))
    )


def _step_exposure_seconds(start_count: Column, end_count: Column) -> Column:
    """Estimate total seconds waited in a step, assuming the caller count decays exponentially."""
    mean_callers = ratio(start_count - end_count, F.log(ratio(start_count, end_count)))
    return STEP_SECONDS * F.coalesce(mean_callers, (start_count + end_count) / 2)


def _tail_exposure_seconds(mean_offset: Callable[[int], Column | float]) -> Column:
    """Estimate total seconds waited past 10 s. ``mean_offset`` maps band width to mean wait within it."""
    pre_tail_abandon_seconds = add(
        F.col("abandoned_short") * 0.5 * STEP_SECONDS,
        F.col("abn_5_to_10") * 1.5 * STEP_SECONDS,
        F.col("abn_10") * TAIL_START_SECONDS,
    )
    return add(
        F.greatest(F.col("abandoned_time") - pre_tail_abandon_seconds, "abn_10"),
        *[
            F.col(band) * (low - TAIL_START_SECONDS + mean_offset(high - low))
            for band, (low, high) in SLOW_ANSWER_BANDS.items()
        ],
    )


def _hazard_rate(abandoned_col: str, exposure_seconds: Column) -> Column:
    """Return a struct of abandonments per second (``rate``) and one event's contribution (``single``)."""
    rate_per_event = ratio(F.lit(1), exposure_seconds)
    return F.struct(
        (F.col(abandoned_col) * rate_per_event).alias("rate"),
        rate_per_event.alias("single"),
    )


def estimate_hazard_rates(intervals: DataFrame) -> DataFrame:
    """Estimate abandonment hazards per queue for 0-5 s (``first``), 5-10 s (``second``) and ``later``.

    A rate is null if no caller waited that long.
    """
    calls, after_5, after_10, mean_tail_wait = map(
        F.col, ("calls", "after_5", "after_10", "stay")
    )
    # Estimate the mean tail wait from band midpoints, then refine with a truncated exponential
    # distribution: the shorter the mean, the more a band's answers skew towards its lower bound.
    initial_exposure = _tail_exposure_seconds(lambda width: width / 2)
    refined_exposure = _tail_exposure_seconds(
        lambda width: mean_tail_wait - width / F.expm1(width / mean_tail_wait)
    )
    return (
        _count_wait_outcomes(intervals)
        .withColumn("stay", ratio(initial_exposure, after_10))
        .withColumn("waited_later", refined_exposure)
        .withColumn("abandoned", add("abn_5_to_10", *ABANDON_BANDS))
        .select(
            "vq_name",
            *[F.round(name).cast("long").alias(name) for name in CALL_COUNTS],
            _hazard_rate(
                "abandoned_short", _step_exposure_seconds(calls, after_5)
            ).alias("first"),
            _hazard_rate(
                "abn_5_to_10", _step_exposure_seconds(after_5, after_10)
            ).alias("second"),
            _hazard_rate("abn_10", F.col("waited_later")).alias("later"),
        )
    )


def _median_patience() -> Column:
    first_rate = F.col("first.rate")
    second_rate = F.col("second.rate")
    tail_rate = F.col("later.rate")
    cum_hazard_5s = first_rate * STEP_SECONDS
    cum_hazard_10s = (first_rate + second_rate) * STEP_SECONDS
    ln_2 = F.lit(math.log(2))
    return (
        F.when(ln_2 <= cum_hazard_5s, ratio(ln_2, first_rate))
        .when(
            ln_2 <= cum_hazard_10s,
            STEP_SECONDS + ratio(ln_2 - cum_hazard_5s, second_rate),
        )
        .otherwise(TAIL_START_SECONDS + ratio(ln_2 - cum_hazard_10s, tail_rate))
    )


def caller_patience_curves(intervals: DataFrame) -> DataFrame:
    """Estimate each queue's share of callers willing to wait ``wait_seconds`` (``willing_share``).

    This is a piecewise exponential survival curve based on :func:`estimate_hazard_rates`, with
    approximate 95% confidence bounds ``willing_low`` and ``willing_high``.
    ``median_patience_seconds`` is where survival falls to 0.5, or null if it never does.
    ``median_extrapolated`` flags a median beyond the curve, where the last rate is assumed constant.

    Every non-null queue name gets a curve, and each answered or abandoned call is counted in either
    ``calls`` or ``unplaced_calls``. ``incomplete_calls`` counts calls from rows with a null counter.
    """
    wait = F.col("wait_seconds")
    segment_seconds = {
        "first": F.least(wait, F.lit(STEP_SECONDS)),
        "second": F.least(wait, F.lit(TAIL_START_SECONDS)) - STEP_SECONDS,
        "later": wait - TAIL_START_SECONDS,
    }

    def integrate_segments(field: str) -> list[Column]:
        return [
            F.when(seconds > 0, F.col(segment)[field] * seconds).otherwise(0)
            for segment, seconds in segment_seconds.items()
        ]

    # Use a Poisson score interval, which remains reliable with few or no abandoned calls.
    hazards = integrate_segments("rate")
    event_weights = integrate_segments("single")
    cum_hazard = add(*hazards)
    variance = add(*map(operator.mul, hazards, event_weights))
    shift = Z_95**2 * F.greatest(*event_weights) / 2
    margin = F.sqrt(Z_95**2 * variance + shift**2)
    return (
        estimate_hazard_rates(intervals)
        .withColumn("wait_seconds", F.explode(F.lit(list(CURVE_SECONDS))))
        .select(
            "vq_name",
            "wait_seconds",
            F.exp(-cum_hazard).alias("willing_share"),
            F.exp(-cum_hazard - shift - margin).alias("willing_low"),
            F.exp(-cum_hazard + F.least(margin - shift, cum_hazard)).alias(
                "willing_high"
            ),
            _median_patience().alias("median_patience_seconds"),
            (_median_patience() > CURVE_SECONDS[-1]).alias("median_extrapolated"),
            *CALL_COUNTS,
        )
    )
