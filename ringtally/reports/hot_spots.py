"""Find combinations of call attributes with unusually high abandonment rates.

Uses Apriori-style pruning: a value below the minimum support (share of calls) cannot be part of a
combination that meets it. Such values are set to null first, which shrinks the table before it is
expanded into all combinations, without losing any results.
"""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import add, ratio, totals
from ringtally.functions.cleansing import is_missing
from ringtally.sources.folders import materialize

ATTRIBUTES = (
    "vq_name",
    "ent_sector",
    "ent_language",
    "ent_contactconstituenttype",
    "ent_function",
    "ent_subfunction",
    "media_name",
)
COUNTERS = ("entered", "abandoned")


def abandon_hot_spots(
    intervals: DataFrame,
    min_share: Fraction = Fraction("0.005"),
    min_lift: Fraction = Fraction("1.25"),
    max_attributes: int = 3,
) -> DataFrame:
    """Return attribute combinations with at least ``min_share`` of calls and ``lift >= min_lift``.

    Lift is a combination's abandonment rate divided by the overall rate. Attributes that are not
    part of a combination are null.
    """
    base_counts = materialize(
        intervals.filter((F.col("entered") > 0) & F.isnotnull("abandoned"))
        .groupBy(*ATTRIBUTES)
        .agg(*totals(*COUNTERS))
    )
    total_entered, total_abandoned = base_counts.agg(*totals(*COUNTERS)).first()
    meets_min_share = F.col("entered") >= math.ceil(total_entered * min_share)

    # Cross-multiply as decimals so that rounding cannot exclude a lift exactly at the threshold.
    observed = F.col("abandoned").cast("decimal(38,0)") * total_entered
    expected = F.col("entered").cast("decimal(38,0)") * total_abandoned
    meets_min_lift = (expected > 0) & (
        observed * min_lift.denominator >= expected * min_lift.numerator
    )
    return (
        _aggregate_combinations(
            _nullify_rare_values(base_counts, meets_min_share), max_attributes
        )
        .filter(meets_min_share & meets_min_lift)
        .withColumn("lift", ratio(observed.cast("double"), expected.cast("double")))
    )


def _nullify_rare_values(base_counts: DataFrame, meets_min_share: Column) -> DataFrame:
    """Replace missing and infrequent attribute values with null, then re-aggregate the counts."""
    # Safe to collect: each attribute has at most 1 / min_share frequent values.
    frequent_values = (
        base_counts.unpivot("entered", list(ATTRIBUTES), "attribute", "value")
        .filter(~is_missing(F.col("value")))
        .groupBy("attribute", "value")
        .agg(*totals("entered"))
        .filter(meets_min_share)
        .collect()
    )

    def nullify_if_rare(attribute: str) -> Column:
        values = [row.value for row in frequent_values if row.attribute == attribute]
        return F.when(F.col(attribute).isin(values), F.col(attribute)).alias(attribute)

    return base_counts.groupBy(*map(nullify_if_rare, ATTRIBUTES)).agg(
        *totals(*COUNTERS)
    )


def _aggregate_combinations(base_counts: DataFrame, max_attributes: int) -> DataFrame:
    """Aggregate counts for every combination of up to ``max_attributes`` non-null values."""
    sizes = range(1, max_attributes + 1)
    grouping_sets = [
        list(names) for size in sizes for names in combinations(ATTRIBUTES, size)
    ]
    null_count = add(*[F.isnull(attribute).cast("int") for attribute in ATTRIBUTES])
    return (
        base_counts.groupingSets(grouping_sets, *ATTRIBUTES)
        .agg(*totals(*COUNTERS), F.bit_count(F.grouping_id()).alias("free_columns"))
        .filter(null_count == F.col("free_columns"))
        .drop("free_columns")
    )
