"""Range joins, merging and overlap resolution for inclusive date or timestamp ranges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prepare_skew_join_lookup(lookup: DataFrame) -> DataFrame:
    """Prepare the smaller side of a join whose larger side may be skewed.

    Spark broadcasts the lookup if it is small enough. Otherwise, AQE can split a skewed partition
    only when both sides come directly from a shuffle. A side already partitioned by the join key
    is not shuffled, so the rebalance hint discards that partitioning.
    """
    return lookup.hint("rebalance")


def join_effective_dated(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str] = ("vq_name",),
    date_col: str = "row_date",
    valid_from: str = "startdate",
    valid_to: str = "enddate",
    how: str = "left",
) -> DataFrame:
    """Join each row to the versions in effect for its keys on its date.

    Nulls never match, and overlapping versions produce one row per match. This is an equi-join on
    the keys, with the date range as a residual predicate.
    """
    aliases = {name: f"_version_{name}" for name in (*keys, valid_from, valid_to)}
    key_conditions = [F.col(key) == F.col(aliases[key]) for key in keys]
    is_effective = F.col(date_col).between(
        F.col(aliases[valid_from]), F.col(aliases[valid_to])
    )
    lookup = prepare_skew_join_lookup(versions).withColumnsRenamed(aliases)
    return df.join(lookup, [*key_conditions, is_effective], how).drop(*aliases.values())


def merge_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_threshold: Column,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Merge each key's ranges that overlap or are less than ``gap_threshold`` apart.

    A key's ranges are sorted in one task, so pre-aggregate them to a calendar grain. ``measures``
    are aggregate expressions evaluated over each group of merged ranges.
    """
    window_spec = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_range = F.when(
        F.col(start) < previous_max_end + gap_threshold, 0
    ).otherwise(1)
    return (
        ranges.withColumn("_opens", starts_new_range)
        .withColumn("_stretch", F.sum("_opens").over(window_spec))
        .groupBy(*keys, "_stretch")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *measures)
        .drop("_stretch")
    )


def _coverage_changes(
    versions: DataFrame, key: str, valid_from: str, valid_to: str
) -> DataFrame:
    """Return each key's net change in active versions on start dates and days after end dates."""
    start_event = F.struct(
        F.col(valid_from).alias("first_day"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        F.date_add(valid_to, 1).alias("first_day"), F.lit(-1).alias("change")
    )
    return (
        versions.filter(F.col(valid_from) <= F.col(valid_to))
        .select(key, F.inline(F.array(start_event, end_event)))
        .groupBy(key, "first_day")
        .agg(F.sum("change").alias("change"))
    )


def _build_coverage_segments(changes: DataFrame, key: str) -> DataFrame:
    """Return the segments between each key's consecutive changes, with active version counts."""
    window_spec = Window.partitionBy(key).orderBy("first_day")
    return changes.select(
        key,
        "first_day",
        F.date_sub(F.lead("first_day").over(window_spec), 1).alias("last_day"),
        F.sum("change").over(window_spec).alias("versions"),
    ).dropna(subset="last_day")


def compute_coverage_runs(
    versions: DataFrame, key: str, valid_from: str, valid_to: str
) -> DataFrame:
    """Return maximal ``first_day`` to ``last_day`` ranges with a constant active version count.

    Only range endpoints are processed, so the cost is independent of range length.
    """
    changes = _coverage_changes(versions, key, valid_from, valid_to)
    return _build_coverage_segments(changes.filter(F.col("change") != 0), key)


def resolve_overlaps(
    versions: DataFrame,
    agg_expr: Column,
    key: str = "vq_name",
    valid_from: str = "startdate",
    valid_to: str = "enddate",
) -> DataFrame:
    """Split a version history into non-overlapping ranges with one value each.

    ``agg_expr`` aggregates the versions in effect during each range. Overlaps are resolved on the
    small side, so joining the result to calls cannot duplicate rows and also works in streaming.
    """
    segments = _build_coverage_segments(
        _coverage_changes(versions, key, valid_from, valid_to), key
    )
    return (
        join_effective_dated(
            segments, versions, [key], "first_day", valid_from, valid_to, "inner"
        )
        .groupBy(
            key,
            F.col("first_day").alias("startdate"),
            F.col("last_day").alias("enddate"),
        )
        .agg(agg_expr)
    )
