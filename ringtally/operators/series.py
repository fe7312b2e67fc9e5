"""Daily time series. Each key has at most one row per day, so the date range bounds group size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(series: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add a zero-valued row for each missing ``row_date`` between a key's first and last dates."""
    next_date = F.lead("row_date").over(Window.partitionBy(key).orderBy("row_date"))
    offset = F.col("_offset")
    # An explicit partition count stops AQE from coalescing partitions by their pre-explode size.
    num_partitions = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        series.repartition(num_partitions, key)
        .withColumn(
            "_absent", F.coalesce(F.datediff(next_date, "row_date") - 1, F.lit(0))
        )
        .withColumn("_offset", F.explode(F.sequence(F.lit(0), "_absent")))
        .select(
            key,
            F.date_add("row_date", offset).alias("row_date"),
            F.when(offset == 0, F.col(value_col)).otherwise(0).alias(value_col),
        )
    )


def smooth_by_weekday(
    series: DataFrame, key: str, value_col: str, alpha: float
) -> DataFrame:
    """Add an exponentially smoothed ``baseline`` per key and weekday.

    ``alpha`` weights each day's value against the baseline from a week earlier. The series must
    have no gaps. In the first week, the baseline equals the value.
    """

    def append_baseline(acc: Column, day: Column) -> Column:
        previous_baseline = F.try_element_at(acc, F.lit(-1))
        smoothed = alpha * day[value_col] + (1 - alpha) * previous_baseline
        return F.concat(acc, F.array(F.coalesce(smoothed, day[value_col])))

    baselines = F.aggregate("_days", F.array().cast("array<double>"), append_baseline)
    return (
        series.groupBy(key, F.weekday("row_date"))
        .agg(
            F.sort_array(F.collect_list(F.struct("row_date", value_col))).alias("_days")
        )
        .select(key, "_days", F.posexplode(baselines).alias("_week", "baseline"))
        .withColumn("_day", F.col("_days")[F.col("_week")])
        .select(key, "_day.*", "baseline")
    )
