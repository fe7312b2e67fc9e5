"""Call volumes by line of business, organisation and caller segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import ratio, totals
from ringtally.functions.periods import month_start
from ringtally.operators.hierarchy import build_organisation_timeline
from ringtally.operators.ranges import join_effective_dated
from ringtally.operators.rollup import rollup_queue_days
from ringtally.sources.schemas import LEVELS

CALLER_SEGMENTS = (
    "lob",
    "ent_language",
    "ent_contactconstituenttype",
    "ent_marketsegment",
)


def daily_lob_volumes(fact: DataFrame) -> DataFrame:
    """Sum offered, handled and abandoned calls per day and line of business, with daily share."""
    daily_total = F.sum("offered").over(Window.partitionBy("row_date"))
    return (
        fact.groupBy("row_date", "lob")
        .agg(*totals("offered", "handled", "abandoned"))
        .withColumn("abandon_rate", ratio("abandoned", "offered"))
        .withColumn("day_share", ratio("offered", daily_total))
    )


def hierarchy_subtotals(intervals: DataFrame, attributes: DataFrame) -> DataFrame:
    """Roll up monthly calls to each organisation level, using the hierarchy as of the call date.

    Pre-aggregates to one row per month, path and queue before expanding the five grouping sets.
    """
    call_totals = totals("entered", "accepted", "abandoned")
    grouping_sets = [["month", *LEVELS[:depth]] for depth in range(len(LEVELS) + 1)]
    depth = len(LEVELS) - F.bit_count(F.grouping_id())
    return (
        join_effective_dated(
            rollup_queue_days(intervals), build_organisation_timeline(attributes)
        )
        .groupBy(month_start(), *LEVELS, "vq_name")
        .agg(*call_totals)
        .groupingSets(grouping_sets, "month", *LEVELS)
        .agg(
            depth.alias("depth"),
            *call_totals,
            F.count_distinct("vq_name").alias("queues"),
        )
        .select("month", "depth", *LEVELS, "entered", "accepted", "abandoned", "queues")
    )


def caller_segment_cube(fact: DataFrame) -> DataFrame:
    """Compute volume, service level and exact client count for every caller segment combination.

    ``totalled`` is the grouping ID, with a bit set for each rolled-up segment to distinguish a
    subtotal from a stored null. The fact is pre-aggregated by segment and client before the cube.
    """
    return (
        fact.groupBy(*CALLER_SEGMENTS, F.lower("ent_client").alias("client"))
        .agg(
            *totals("offered", "acceptable"),
            F.sum(F.when(F.isnotnull("acceptable"), F.col("offered"))).alias(
                "measured"
            ),
        )
        .cube(*CALLER_SEGMENTS)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            *totals("offered"),
            ratio(F.sum("acceptable"), F.sum("measured")).alias("service_level"),
            F.count_distinct("client").alias("client_count"),
        )
        .select(
            "totalled", *CALLER_SEGMENTS, "offered", "service_level", "client_count"
        )
    )
