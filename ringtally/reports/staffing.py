"""Call arrival patterns and staffing requirements for shift planning.

Intervals are first aggregated per queue and half hour or day, so later stages scale with the
number of queues and the length of the history rather than with call volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add, ratio, totals
from ringtally.functions.erlang import agents_needed
from ringtally.functions.periods import (
    SLOTS_PER_DAY,
    calendar_date,
    half_hour_slot,
    iso_weekday,
)
from ringtally.operators.rollup import aggregate_queue_totals
from ringtally.operators.series import fill_missing_days, smooth_by_weekday

INTERVAL_SECONDS = 1800


def intraday_profile(intervals: DataFrame) -> DataFrame:
    """Compute each queue's call volume and share for all 336 half-hour slots of the week."""
    start = F.col("interval_start")
    slot = F.col("week_slot")
    week_slot = (iso_weekday(start) - 1) * SLOTS_PER_DAY + half_hour_slot(start)
    entered = F.coalesce(F.try_element_at("calls", slot), F.lit(0))
    return (
        intervals.dropna(subset=["vq_name", "interval_start"])
        .groupBy("vq_name", week_slot.alias("week_slot"))
        .agg(*totals("entered"))
        .groupBy("vq_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(slot, "entered"))).alias(
                "calls"
            ),
            F.sum("entered").alias("week_calls"),
        )
        .withColumn(
            "week_slot", F.explode(F.sequence(F.lit(0), F.lit(7 * SLOTS_PER_DAY - 1)))
        )
        .select(
            "vq_name",
            (F.floor(slot / SLOTS_PER_DAY) + 1).cast("int").alias("weekday"),
            (slot % SLOTS_PER_DAY).alias("slot"),
            entered.alias("entered"),
            ratio(entered, "week_calls").alias("week_share"),
        )
    )


def busy_hour(intervals: DataFrame) -> DataFrame:
    """Find each queue's busiest 60 minutes per calendar day, breaking ties by earliest start."""
    hour_calls = F.expr("""
        sum(entered) OVER (
            PARTITION BY vq_name, day ORDER BY interval_start
            RANGE BETWEEN CURRENT ROW AND INTERVAL '59:59.999999' MINUTE TO SECOND FOLLOWING
        )
        """)
    peak_hour = F.min(F.struct(-F.col("hour_calls"), "interval_start"))
    return (
        aggregate_queue_totals(intervals, "interval_start", "entered")
        .withColumn("day", calendar_date("interval_start"))
        .withColumn("hour_calls", hour_calls)
        .groupBy("vq_name", "day")
        .agg(
            peak_hour["interval_start"].alias("busy_start"),
            F.max("hour_calls").alias("busy_calls"),
            F.sum("entered").alias("day_calls"),
        )
        .withColumn("busy_share", ratio("busy_calls", "day_calls"))
    )


def volume_anomalies(
    intervals: DataFrame,
    weeks: int = 8,
    min_deviation: int = 20,
    mad_threshold: float = 5,
) -> DataFrame:
    """Detect days when a queue's call volume is an outlier against the same weekday in prior weeks.

    ``expected`` is the median of those weeks and ``spread`` their median absolute deviation (MAD),
    so a single earlier spike neither inflates the baseline nor masks the next spike.
    """

    def array_median(sorted_column: str) -> Column:
        return (
            F.col(sorted_column)[(weeks - 1) // 2] + F.col(sorted_column)[weeks // 2]
        ) / 2

    def sort_array_where(condition: Column, values: Column) -> Column:
        # Explode drops non-matching rows and, unlike a filter, is not inlined into every later use.
        return F.explode(F.when(condition, F.array(F.sort_array(values))))

    queue_window = Window.partitionBy("vq_name").orderBy("row_date")
    weekly_lags = [
        F.lag("entered", 7 * (week + 1)).over(queue_window) for week in range(weeks)
    ]
    prior_volumes = F.col("earlier")
    expected = F.col("expected")
    abs_deviations = F.array(
        *[F.abs(prior_volumes[week] - expected) for week in range(weeks)]
    )
    deviation = F.col("entered") - expected
    return (
        fill_missing_days(
            aggregate_queue_totals(intervals, "row_date", "entered"),
            "vq_name",
            "entered",
        )
        .withColumn("earlier", F.array(*weekly_lags))
        .withColumn(
            "history",
            sort_array_where(prior_volumes[weeks - 1].isNotNull(), prior_volumes),
        )
        .withColumn("expected", array_median("history"))
        .withColumn(
            "distances",
            sort_array_where(F.abs(deviation) > min_deviation, abs_deviations),
        )
        .withColumn("spread", array_median("distances"))
        .filter(F.abs(deviation) > mad_threshold * F.col("spread"))
        .withColumn("direction", F.when(deviation > 0, "surge").otherwise("drop"))
        .drop("earlier", "history", "distances")
    )


def smoothed_weekday_volume(intervals: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Return each queue's daily call volume with an exponentially smoothed weekday baseline."""
    daily = aggregate_queue_totals(intervals, "row_date", "entered").withColumn(
        "entered", F.greatest("entered", F.lit(0))
    )
    series = fill_missing_days(daily, "vq_name", "entered")
    return smooth_by_weekday(series, "vq_name", "entered", alpha)


def required_agents(
    intervals: DataFrame, target_level: float = 0.8, target_seconds: float = 20
) -> DataFrame:
    """Compute the agents required per queue and half hour to meet the service-level target."""
    handle_time_cols = ("engage_time", "hold_time", "wrap_time")
    handle_seconds = F.col("handle_seconds")
    staffing = agents_needed(
        F.col("traffic"), handle_seconds, target_level, target_seconds
    )
    return (
        aggregate_queue_totals(
            intervals, "interval_start", "entered", "accepted", *handle_time_cols
        )
        .filter(F.least("entered", "accepted", add(*handle_time_cols)) > 0)
        .withColumn("handle_seconds", ratio(add(*handle_time_cols), "accepted"))
        .withColumn("traffic", F.col("entered") * handle_seconds / INTERVAL_SECONDS)
        .withColumn("staffing", staffing)
        .select(
            "vq_name",
            "interval_start",
            "traffic",
            "staffing.agents",
            "staffing.service_level",
        )
    )
