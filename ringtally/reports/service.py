"""Service metrics: wait times, abandonment, transfers and handle time."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add, pooled_rate, ratio, totals
from ringtally.functions.periods import month_start
from ringtally.sources.schemas import ANSWER_BANDS

# Answer bands in ascending order of wait time, including the 91-180 band missing from the source.
BAND_LABELS = {
    "ans_0_to_10": "0-10",
    "ans_11_to_20": "11-20",
    "ans_21_to_30": "21-30",
    "ans_31_to_45": "31-45",
    "ans_46_to_60": "46-60",
    "ans_61_to_90": "61-90",
    "ans_91_to_180": "91-180",
    "ans_181_to_360": "181-360",
    "ans_360_and_above": "360+",
}


def rolling_service_level(
    fact: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each queue's share of calls answered within 30 seconds over rolling calendar days."""
    queue_window = Window.partitionBy("vq_name").orderBy("day_number")
    windows = {days: queue_window.rangeBetween(1 - days, 0) for days in window_days}
    offered = {days: F.sum("offered").over(windows[days]) for days in window_days}
    in_sla = {
        days: F.sum("ans_within_30sec").over(windows[days]) for days in window_days
    }
    return (
        fact.dropna(subset="ans_within_30sec")
        .groupBy("vq_name", "row_date")
        .agg(*totals("offered", "ans_within_30sec"))
        .withColumn("day_number", F.unix_date("row_date"))
        .select(
            "vq_name",
            "row_date",
            *[offered[days].alias(f"offered_{days}d") for days in window_days],
            *[
                ratio(in_sla[days], offered[days]).alias(f"level_{days}d")
                for days in window_days
            ],
        )
    )


def worst_queues(fact: DataFrame, top_n: int = 5, min_offered: int = 30) -> DataFrame:
    """Return the queues with the highest abandonment rate per month and line of business."""
    rank_window = Window.partitionBy("month", "lob").orderBy(
        F.desc("abandon_rate"), F.desc("offered"), "vq_name"
    )
    return (
        fact.dropna(subset="abncalls")
        .groupBy(month_start(), "lob", "vq_name")
        .agg(F.sum("offered_abr_denominator").alias("offered"), *totals("abncalls"))
        .filter(F.col("offered") >= min_offered)
        .withColumn("abandon_rate", ratio("abncalls", "offered"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "month", "lob", "position", "vq_name", "offered", "abncalls", "abandon_rate"
        )
    )


def transfer_and_hold_rates(fact: DataFrame) -> DataFrame:
    """Compute transfer, hold and long-wait rates per quarter and call reason."""
    quarter = F.trunc("row_date", "quarter").alias("quarter")
    return fact.groupBy(quarter, "ent_function_vq", "ent_subfunction").agg(
        *totals("handled"),
        pooled_rate("transferred", "handled").alias("transfer_rate"),
        pooled_rate("transferred_calc", "handled").alias("handoff_rate"),
        pooled_rate("hold_calls", "handled").alias("hold_rate"),
        pooled_rate("ans_after_3mins", "handled").alias("long_wait_rate"),
        pooled_rate("offered_withconsult", "offered").alias("consult_factor"),
    )


def handle_time_mix_shift(fact: DataFrame) -> DataFrame:
    """Decompose each line of business's monthly change in average handle time (AHT).

    ``aht_at_prior_mix`` weights each queue's current AHT by its prior-month call volume. The change
    from ``prior_aht`` to that value is the rate effect, and the rest, up to ``aht``, the mix effect.
    """

    def next_month_value(column: str, window: WindowSpec) -> Column:
        is_consecutive = F.lead("month").over(window) == F.add_months("month", 1)
        return F.when(is_consecutive, F.lead(column).over(window))

    queue_window = Window.partitionBy("lob", "vq_name").orderBy("month")
    lob_window = Window.partitionBy("lob").orderBy("month")
    next_aht = F.coalesce(next_month_value("pace", queue_window), "pace")
    return (
        fact.filter(F.isnotnull("aht_numerator") & (F.col("aht_denominator") > 0))
        .groupBy("lob", "vq_name", month_start())
        .agg(*totals("aht_numerator", "aht_denominator"))
        .withColumn("pace", ratio("aht_numerator", "aht_denominator"))
        .withColumn("work_at_next_pace", next_aht * F.col("aht_denominator"))
        .groupBy("lob", "month")
        .agg(
            pooled_rate("aht_numerator", "aht_denominator").alias("prior_aht"),
            pooled_rate("work_at_next_pace", "aht_denominator").alias(
                "aht_at_prior_mix"
            ),
        )
        .withColumn("aht", next_month_value("prior_aht", lob_window))
        .withColumn("month", F.add_months("month", 1))
        .dropna(subset="aht")
    )


def answer_percentile_bands(
    intervals: DataFrame, percentiles: tuple[int, ...] = (50, 80, 95)
) -> DataFrame:
    """Find the wait band containing each percentile of answered calls, per month and queue.

    Answered calls not counted in any source band are assigned to the 91-180 second band.
    """
    cumulative_calls = list(accumulate(map(F.col, BAND_LABELS)))

    def find_percentile_band(percentile: int) -> Column:
        candidate_bands = [
            F.when(calls * 100 >= F.col("calls") * percentile, label)
            for calls, label in zip(cumulative_calls, BAND_LABELS.values())
        ]
        return F.coalesce(*candidate_bands).alias(f"p{percentile}_band")

    zero = F.lit(0)
    return (
        intervals.dropna(subset="row_date")
        .groupBy(month_start(), "vq_name")
        .agg(
            *[
                F.greatest(F.sum(name), zero).alias(name)
                for name in ("accepted", *ANSWER_BANDS)
            ]
        )
        .withColumn(
            "ans_91_to_180", F.greatest(F.col("accepted") - add(*ANSWER_BANDS), zero)
        )
        .withColumn("calls", cumulative_calls[-1])
        .filter(F.col("calls") > 0)
        .select(
            "month",
            "vq_name",
            "calls",
            "ans_91_to_180",
            *map(find_percentile_band, percentiles),
        )
    )
