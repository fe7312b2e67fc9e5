"""Deduplicate repeated deliveries of the same interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add
from ringtally.sources.schemas import COUNTERS, INTERVAL_KEYS, SUMMED_COUNTERS

DEDUP_KEYS = ("interval_start", *INTERVAL_KEYS)


def get_current_deliveries(intervals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the current records for each half-hour interval and key, in one shuffle and sort.

    ``standing`` is an array of those records, each with ``loaded_at``, ``entered``, the
    ``passthrough_cols`` and a ``deliveries`` count. The other columns are totals over all input rows.

    A row with any negative additive counter is a reversal rather than a duplicate. The latest
    delivery is kept, along with the latest reversal unless it applies to an earlier delivery. Ties
    on ``loaded_at`` go to the row with the most calls. A reversal loaded together with a correction
    applies to the first delivery if it cancels that delivery exactly. Rows with a null
    ``interval_start`` cannot be deduplicated and are all kept.
    """
    is_reversal = F.coalesce(F.least(*SUMMED_COUNTERS) < 0, F.lit(False))
    counter_sum = add(*[F.coalesce(name, F.lit(0)) for name in SUMMED_COUNTERS]).alias(
        "amount"
    )
    payload = F.struct("loaded_at", "entered", counter_sum, *passthrough_cols)
    null_interval_key = F.when(F.isnull("interval_start"), payload)
    projected = intervals.select(*DEDUP_KEYS, null_interval_key, payload, is_reversal)
    keys = [*DEDUP_KEYS, "untimed"]
    load_order = F.struct("content.loaded_at", "content.amount")

    def get_latest_record(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("content"))).withField(
            "deliveries", F.count_if(condition)
        )

    grouped = (
        projected.toDF(*keys, "content", "is_reversal")
        # The keys are nearly unique, so partial aggregation before the shuffle would only add a sort.
        .repartition(*keys)
        .groupBy(*keys)
        .agg(
            get_latest_record(~F.col("is_reversal")).alias("delivery"),
            get_latest_record(F.col("is_reversal")).alias("reversal"),
            F.min(F.when(~F.col("is_reversal"), load_order)).alias("original"),
            F.count("*").alias("interval_rows"),
            F.sum("content.entered").alias("entered"),
        )
    )
    is_stale_reversal = F.expr("""
        reversal.loaded_at < delivery.loaded_at OR reversal.loaded_at = delivery.loaded_at
            AND reversal.amount = -original.amount AND delivery.amount != original.amount
        """)
    latest_records = F.array_compact(F.array("delivery", "reversal"))
    all_copies = F.array_repeat(
        latest_records[0].withField("deliveries", F.lit(1).cast("long")),
        F.col("interval_rows").cast("int"),
    )
    has_interval = F.isnotnull("interval_start")
    current = (
        F.when(~has_interval, all_copies)
        .when(is_stale_reversal, F.array("delivery"))
        .otherwise(latest_records)
    )
    resent_count = F.when(
        has_interval, F.col("interval_rows") - F.size(latest_records)
    ).otherwise(0)
    return grouped.withColumns(
        {"standing": current, "resent_rows": resent_count}
    ).select(*DEDUP_KEYS, "standing", "interval_rows", "resent_rows", "entered")


def latest_intervals(intervals: DataFrame) -> DataFrame:
    """Return the full rows kept by :func:`get_current_deliveries`, each with a ``deliveries`` count.

    A refresh sums every input row, so apply this first if the feed resends, corrects or reverses
    rows.
    """
    current = get_current_deliveries(
        intervals, *[name for name in COUNTERS if name != "entered"]
    )
    return current.select(*DEDUP_KEYS, F.inline("standing")).select(
        *intervals.columns, "deliveries"
    )
