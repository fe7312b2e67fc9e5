"""Audits of client attribution and client name consistency.

Rows are pre-aggregated by raw name, so that each name is normalised once per group rather than
once per interval.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import total, totals
from ringtally.functions.cleansing import UNASSIGNED, client_key, is_missing
from ringtally.functions.periods import month_start
from ringtally.operators.matching import connected_components, find_single_edit_pairs
from ringtally.operators.ranges import prepare_skew_join_lookup

CLIENT_COLUMNS = ("ent_client", "cagtfn_ent_client")


def client_attribution_shift(intervals: DataFrame) -> DataFrame:
    """Return each client's monthly calls gained and lost by using derived over original client."""
    original_client, derived_client = (
        F.coalesce(client_key(F.col(column)), F.lit(UNASSIGNED))
        for column in CLIENT_COLUMNS
    )
    is_derived = F.col("role") == 1
    is_moved = F.col("moved")

    def sum_calls_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("entered")))

    return (
        intervals.dropna(subset="row_date")
        .groupBy(month_start(), *CLIENT_COLUMNS)
        .agg(*totals("entered"))
        .withColumn("moved", original_client != derived_client)
        .select(
            "*",
            F.posexplode(F.array(original_client, derived_client)).alias(
                "role", "client"
            ),
        )
        .groupBy("month", "client")
        .agg(
            sum_calls_if(~is_derived).alias("original_calls"),
            sum_calls_if(is_derived).alias("derived_calls"),
            sum_calls_if(is_derived & is_moved).alias("gained_calls"),
            sum_calls_if(~is_derived & is_moved).alias("lost_calls"),
        )
    )


def similar_client_names(intervals: DataFrame) -> DataFrame:
    """Find pairs of client names that are one edit apart, with the row count for each name."""
    name_counts = (
        intervals.groupBy("ent_client")
        .count()
        .groupBy(client_key(F.col("ent_client")).alias("name"))
        .agg(F.sum("count").alias("rows"))
    )
    return find_single_edit_pairs(name_counts)


def client_families(intervals: DataFrame) -> DataFrame:
    """Group client names into connected components, using (original, derived) pairs as edges.

    Each family is labelled with its lexicographically smallest name.
    """
    raw_pairs = intervals.select(*CLIENT_COLUMNS).distinct()
    members = connected_components(
        raw_pairs.select(*map(client_key, map(F.col, CLIENT_COLUMNS)))
    )
    families = members.groupBy("component").agg(
        F.min("node").alias("family"), F.count("*").alias("family_size")
    )
    return members.join(prepare_skew_join_lookup(families), "component").select(
        F.col("node").alias("client"), "family", "family_size"
    )


def assign_unassigned_calls(intervals: DataFrame) -> DataFrame:
    """For unassigned rows, propose the most frequent client for that dialled number and month.

    ``support`` is the proposed client's share of the rows that have a client.
    """
    client = F.col("client")
    row_count = F.col("count")
    assigned_count = F.when(client.isNotNull(), row_count)
    most_frequent_client = F.min(
        F.when(client.isNotNull(), F.struct(-row_count, client))
    )["client"]
    return (
        intervals.filter(F.isnotnull("row_date") & ~is_missing(F.col("ent_toaddress")))
        .groupBy(month_start(), "ent_toaddress", "cagtfn_ent_client")
        .count()
        .groupBy(
            "month",
            "ent_toaddress",
            client_key(F.col("cagtfn_ent_client")).alias("client"),
        )
        .agg(*totals("count"))
        .groupBy("month", "ent_toaddress")
        .agg(
            F.sum(F.when(client.isNull(), row_count)).alias("unassigned_rows"),
            most_frequent_client.alias("proposed_client"),
            (F.max(assigned_count) / F.sum(assigned_count)).alias("support"),
        )
        .dropna(subset="unassigned_rows")
    )
