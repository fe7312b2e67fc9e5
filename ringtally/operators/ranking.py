"""Global ranking without shuffling the whole table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import ratio
from ringtally.sources.folders import materialize


def rank_with_cumulative_share(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add each row's one-based ``position`` and its ``cumulative_share`` of ``amount_col``.

    ``order_by`` must have no ties. Rows are range-partitioned, ranked within each partition, then
    offset by the totals of the preceding partitions. The partitioned data is materialized because
    range boundaries are sampled, and both passes must see the same ones.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    # Safe to collect: one row per partition.
    partition_totals = (
        partitioned.groupBy("_range").agg(F.count("*"), F.sum(amount_col)).collect()
    )
    totals_by_id = {partition_id: totals for partition_id, *totals in partition_totals}
    counts, amounts = zip(
        *[totals_by_id.get(n, (0, 0)) for n in range(max(totals_by_id, default=0) + 1)]
    )

    def get_partition_offset(values: Sequence[int]) -> Column:
        return F.lit(list(accumulate(values, initial=0)))[F.col("_range")]

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_amount = get_partition_offset(amounts) + F.sum(amount_col).over(
        running_window
    )
    return partitioned.withColumns(
        {
            "position": get_partition_offset(counts)
            + F.count("*").over(running_window),
            "cumulative_share": ratio(running_amount, F.lit(sum(amounts))),
        }
    ).drop("_range")
