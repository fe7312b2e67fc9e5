"""Validation of each queue's recorded service threshold against its call counters.

Service levels depend on ``accepted_thr``, which the phone system computes with its own threshold.
The answer-time bands bound that count, so they show when the recorded threshold cannot be in use.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add, total
from ringtally.functions.metrics import QUICK_ANSWER_BANDS

COMPARED_COLUMNS = ("accepted", "accepted_thr", *QUICK_ANSWER_BANDS.values())


def threshold_audit(intervals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return a ``status`` and supporting counts per named queue and distinct ``threshold_seconds``.

    Queues are joined on trimmed, lower-case names. A threshold is ``consistent`` if
    ``accepted_thr`` lies between its bounds, ``fewest_in_time`` and ``most_in_time``, and
    ``contradicted`` otherwise. It is ``invalid`` unless positive, and ``missing`` if not recorded.
    Rows with a null counter are excluded from the comparison and counted in ``incomplete_rows``.
    A queue with no answered calls in its complete rows is ``untested``.
    """
    is_complete = add(*COMPARED_COLUMNS).isNotNull()
    seconds = F.col("threshold_seconds")
    queue_totals = (
        intervals.dropna(subset="vq_name")
        .groupBy("vq_name")
        .agg(
            *[
                total(F.when(is_complete, F.col(name))).alias(name)
                for name in COMPARED_COLUMNS
            ],
            F.count_if(~is_complete).alias("incomplete_rows"),
        )
    )
    join_key = F.lower(F.trim("vq_name"))
    threshold_lookup = thresholds.select(
        join_key.alias("listed_as"), seconds
    ).distinct()

    cumulative = list(
        zip(QUICK_ANSWER_BANDS, accumulate(map(F.col, QUICK_ANSWER_BANDS.values())))
    )
    lower_bounds = [
        F.when(seconds >= limit, calls) for limit, calls in reversed(cumulative)
    ]
    upper_bounds = [F.when(seconds <= limit, calls) for limit, calls in cumulative]
    bounds = {
        "fewest_in_time": F.when(seconds > 0, F.coalesce(*lower_bounds, F.lit(0))),
        "most_in_time": F.when(seconds > 0, F.coalesce(*upper_bounds, "accepted")),
    }
    status = (
        F.when(F.isnull("listed_as"), "missing")
        .when(F.isnull("most_in_time"), "invalid")
        .when(F.col("accepted") <= 0, "untested")
        .when(F.col("accepted_thr").between(*map(F.col, bounds)), "consistent")
        .otherwise("contradicted")
        .alias("status")
    )
    return (
        queue_totals.join(threshold_lookup, join_key == F.col("listed_as"), "left")
        .withColumns(bounds)
        .select("vq_name", seconds, status, "accepted_thr", *bounds, "incomplete_rows")
    )
