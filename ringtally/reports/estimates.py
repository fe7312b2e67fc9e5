"""Distinct counts, percentiles and heavy hitters computed from sketches and compact aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.cleansing import is_missing
from ringtally.functions.periods import month_start
from ringtally.sources.schemas import CLIENT_GROUP

# A sketch retains the 2^12 smallest hashes in at most 32 KB. It is exact up to that cardinality
# and has a standard error of 1.6% above it. Duplicates and row order do not affect the result.
SKETCH_LOG_SIZE = 12

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def calling_group_sketches(intervals: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the client groups with calls, by queue and month."""
    has_missing_key = F.greatest(*[is_missing(F.col(name)) for name in CLIENT_GROUP])
    return (
        intervals.dropna(subset=["vq_name", "row_date"])
        .filter((F.col("entered") > 0) & ~has_missing_key)
        .groupBy("vq_name", month_start())
        .agg(
            F.theta_sketch_agg(F.xxhash64(*CLIENT_GROUP), SKETCH_LOG_SIZE).alias(
                "sketch"
            )
        )
    )


def estimate_calling_groups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct client groups by queue and month; a null month marks the all-time count.

    Reads only the sketches. Multiple sketches for a month, e.g. for late-arriving rows, are merged.
    """
    merged_sketch = F.theta_union_agg("sketch", SKETCH_LOG_SIZE)
    return sketches.groupingSets(
        [["vq_name", "month"], ["vq_name"]], "vq_name", "month"
    ).agg(F.theta_sketch_estimate(merged_sketch).alias("client_groups"))


def approx_wait_quantiles(
    intervals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the maximum wait before answer per interval, by queue and year."""
    probabilities = [percentile / 100 for percentile in percentiles]
    wait_quantiles = F.percentile_approx(
        "max_accepted_time", probabilities, PERCENTILE_ACCURACY
    )
    return (
        intervals.dropna(subset=["row_date", "max_accepted_time"])
        .filter(F.col("accepted") > 0)
        .groupBy("vq_name", F.year("row_date").alias("year"))
        .agg(
            F.count("*").alias("observations"),
            *[
                wait_quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def busiest_numbers(intervals: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return the dialled numbers that account for at least ``1 / share_denominator`` of all calls.

    The counts are exact. Each task shuffles only one partial sum per number, so the savings from
    a sketch would not justify its approximation error.
    """
    call_counts = (
        intervals.filter((F.col("entered") > 0) & ~is_missing(F.col("ent_toaddress")))
        .groupBy("ent_toaddress")
        .agg(F.sum("entered").alias("calls"))
    )
    return call_counts.withColumn(
        "total_calls", call_counts.agg(F.sum("calls")).scalar()
    ).filter(F.col("calls") * share_denominator >= F.col("total_calls"))
