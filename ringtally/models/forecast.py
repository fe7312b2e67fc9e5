"""Forecast daily call volume per queue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import ratio, total
from ringtally.operators.rollup import aggregate_queue_totals
from ringtally.sources.folders import materialize

# Weight, in calls, of the prior that shrinks a queue's weekly seasonality towards the global one.
SEASONALITY_PRIOR_CALLS = 10_000

# Average over at least this many weeks, so one busy day does not inflate a new queue's forecast.
MIN_HISTORY_WEEKS = 4

WEEKDAYS = range(7)


def volume_forecast(
    intervals: DataFrame,
    trained_through: date,
    horizon_days: int = 28,
    half_life_weeks: float = 20,
) -> DataFrame:
    """Return ``actual`` and ``forecast`` calls per known queue and day after ``trained_through``.

    The forecast is the queue's weekly level times the weekday's share of the week. Both are
    exponentially weighted averages over the full history, with a half-life of ``half_life_weeks``.
    Normalizing by the total weight treats missing days as 0, so no gap filling is needed.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    queue_history = materialize(
        _aggregate_queue_history(intervals, trained_through, horizon_days, decay)
    )
    calls = F.col("calls")
    by_weekday = F.col("by_weekday")
    weekday = F.weekday("row_date")

    weeks = F.greatest("weeks", F.lit(MIN_HISTORY_WEEKS))
    weekly_level = calls * (1 - decay) / (1 - F.pow(decay, weeks))
    global_seasonality = queue_history.agg(
        F.array(*[ratio(F.sum(by_weekday[day]), F.sum(calls)) for day in WEEKDAYS])
    ).scalar()
    smoothed_calls = (
        by_weekday[weekday] + SEASONALITY_PRIOR_CALLS * global_seasonality[weekday]
    )
    weekday_share = smoothed_calls / (calls + SEASONALITY_PRIOR_CALLS)
    return (
        queue_history.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
        )
        .withColumn("row_date", F.date_add(F.lit(trained_through), "ahead"))
        .select(
            "vq_name",
            "row_date",
            F.coalesce(F.try_element_at("actuals", "ahead"), F.lit(0)).alias("actual"),
            F.coalesce(weekly_level * weekday_share, F.lit(0.0)).alias("forecast"),
        )
    )


def _aggregate_queue_history(
    intervals: DataFrame, trained_through: date, horizon_days: int, decay: float
) -> DataFrame:
    """Return each known queue's weighted training calls and its ``actuals`` keyed by days ahead."""
    age_days = F.datediff(F.lit(trained_through), "row_date")
    weighted_calls = F.when(
        age_days >= 0,
        F.greatest("entered", F.lit(0)) * F.pow(decay, F.floor(age_days / 7)),
    )
    by_weekday = [
        total(F.when(F.weekday("row_date") == day, weighted_calls)) for day in WEEKDAYS
    ]
    horizon_entry = F.when(
        age_days.between(-horizon_days, -1), F.struct(-age_days, "entered")
    )
    return (
        aggregate_queue_totals(intervals, "row_date", "entered")
        .groupBy("vq_name")
        .agg(
            total(weighted_calls).alias("calls"),
            F.array(*by_weekday).alias("by_weekday"),
            ((F.max(age_days) + 1) / 7).alias("weeks"),
            F.map_from_entries(F.collect_list(horizon_entry)).alias("actuals"),
        )
        .filter(F.col("weeks") > 0)
    )
