"""Fact table audits: reconciliation, validation and the impact of refreshes or rule changes."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.dates import DateWindow
from ringtally.functions.arithmetic import add, total, totals
from ringtally.functions.classification import resolve_lob
from ringtally.functions.cleansing import call_attributes, is_missing, scrubbed_clients
from ringtally.functions.metrics import offered_calls
from ringtally.functions.periods import date_literal, month_start
from ringtally.operators.exclusions import attach_queue_status
from ringtally.operators.fact import (
    build_daily_fact,
    group_duplicate_rows,
    project_fact_columns,
)
from ringtally.operators.hierarchy import attach_lob_buckets, build_lob_dimension
from ringtally.operators.ranges import join_effective_dated, resolve_overlaps
from ringtally.operators.rollup import filter_date_window, rollup_intervals
from ringtally.operators.sampling import get_row_locator, stratified_sample
from ringtally.rules import RULES, Rules
from ringtally.sources.schemas import PLACEHOLDER_MEASURES


def source_to_fact_reconciliation(
    intervals: DataFrame,
    attributes: DataFrame,
    window: DateWindow,
    rules: Rules = RULES,
) -> DataFrame:
    """Reconcile daily answered calls between the source and the rebuilt fact table.

    Excluded queues and rows with no offered calls are filtered out. Overlapping queue versions
    cause join fan-out, and identical fact rows are then deduplicated. Each effect is measured by
    running the rows through the refresh steps once, tagging them instead of dropping them.
    """
    as_of = date_literal(window.start)
    outcome = F.col("fate")
    rollup = rollup_intervals(filter_date_window(intervals, window))
    tagged = attach_queue_status(rollup, attributes, as_of, rules).withColumn(
        "fate",
        F.when(F.col("status") == "excluded", "excluded")
        .when(offered_calls(as_of, rules) > 0, "reported")
        .otherwise("unoffered"),
    )
    versions = F.collect_list(F.struct("lobbucket")).alias("versions")
    timeline = resolve_overlaps(build_lob_dimension(attributes, rules), versions)
    matches = F.posexplode_outer(F.when(outcome == "reported", F.col("versions")))
    fanned_out = (
        join_effective_dated(tagged, timeline)
        .select("*", matches.alias("match", "version"))
        .withColumn("lobbucket", F.col("version.lobbucket"))
    )
    fact = project_fact_columns(
        fanned_out, as_of, F.lit(False), rules, carried=["fate", "match"]
    )
    deduplicated = group_duplicate_rows(fact, fact.drop("match").columns).agg(
        F.count("*").alias("copies"), F.count_if(F.col("match") > 0).alias("added")
    )

    source_row_count = F.col("copies") - F.col("added")
    weights = {
        "source_calls": source_row_count,
        "excluded_calls": F.when(outcome == "excluded", source_row_count),
        "unoffered_calls": F.when(outcome == "unoffered", source_row_count),
        "fanout_calls": F.col("added"),
        "collapsed_calls": F.when(outcome == "reported", F.col("copies") - 1),
        "fact_calls": F.when(outcome == "reported", 1),
    }
    return deduplicated.groupBy("row_date").agg(
        *[
            total(F.col("handled") * weight).alias(name)
            for name, weight in weights.items()
        ]
    )


def monthly_volumes_by_rule_set(
    intervals: DataFrame,
    attributes: DataFrame,
    window: DateWindow,
    rule_sets: Mapping[str, Rules],
) -> DataFrame:
    """Build the fact table under each rule set and return monthly volumes per line of business."""
    measures = (
        "offered offered_withconsult handled abandoned abncalls offered_abr_denominator"
    )
    facts = [
        build_daily_fact(intervals, attributes, window, rules=rules).withColumn(
            "rule", F.lit(name)
        )
        for name, rules in rule_sets.items()
    ]
    return (
        reduce(DataFrame.union, facts)
        .groupBy("rule", month_start(), "lob")
        .agg(
            F.count("*").alias("fact_rows"),
            *[F.sum(c).alias(c) for c in measures.split()],
        )
    )


def compare_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two fact tables by day and lower-case queue name: added, removed, changed or same."""
    measures = {
        "rows": F.lit(1),
        "offered": F.col("offered"),
        "handled": F.col("handled"),
    }

    def get_side_totals(side: str) -> Column:
        return F.array(*[f"{side}_{name}" for name in measures])

    aggregations = {
        f"{side}_{name}": total(F.when(F.col("side") == side, measure))
        for name, measure in measures.items()
        for side in ("old", "new")
    }
    status = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(get_side_totals("old") == get_side_totals("new"), "same")
        .otherwise("changed")
    )
    return (
        old.withColumn("side", F.lit("old"))
        .unionByName(new.withColumn("side", F.lit("new")))
        .groupBy("row_date", F.lower("vq_name").alias("queue"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .select("row_date", "queue", status.alias("status"), *aggregations)
    )


def definition_change_impact(intervals: DataFrame) -> DataFrame:
    """Return each client's monthly offered calls under all three definitions used to date.

    A rollup row that a refresh would drop under a definition counts as 0 for that definition.
    """
    definitions = {
        "offered_legacy": F.col("entered") - F.col("abandoned_short"),
        "offered_waiting": add("accepted", "abandoned"),
        "offered_ringing": add("accepted", "abandoned", "abandoned_invite"),
    }
    return (
        rollup_intervals(intervals.dropna(subset="row_date"))
        .withColumns(
            {name: F.greatest(expr, F.lit(0)) for name, expr in definitions.items()}
        )
        .groupBy(month_start(), "cagtfn_ent_client")
        .agg(
            *totals(*definitions),
            F.count("*").alias("rollup_rows"),
            F.count_if(F.least(*definitions) != F.greatest(*definitions)).alias(
                "differing_rows"
            ),
        )
    )


def fact_rule_breaks(fact: DataFrame) -> DataFrame:
    """Count stored rows that violate a refresh invariant, by month and rule.

    Such rows were written by another process or predate the rule.
    """

    def is_distinct_from(left: str, right: str | Column) -> Column:
        return ~F.equal_null(left, right)

    violations = {
        "nothing_offered": F.col("offered") <= 0,
        "offered_copies_differ": is_distinct_from("offered", "offered_abr_denominator"),
        "handled_copies_differ": is_distinct_from("handled", "aht_denominator"),
        "abandoned_copies_differ": is_distinct_from("abandoned", "abncalls"),
        "attribute_missing": F.greatest(
            *[is_missing(F.col(name)) for name in call_attributes()]
        ),
        "client_not_scrubbed": F.greatest(
            *starmap(is_distinct_from, scrubbed_clients().items())
        ),
        "placeholder_filled": F.coalesce(*PLACEHOLDER_MEASURES).isNotNull(),
    }
    return (
        fact.groupBy(month_start())
        .agg(
            F.count("*").alias("fact_rows"),
            *[
                F.count_if(condition).alias(rule)
                for rule, condition in violations.items()
            ],
        )
        .unpivot(["month", "fact_rows"], list(violations), "rule", "breaking_rows")
        .filter(F.col("breaking_rows") > 0)
        .select("month", "rule", "breaking_rows", "fact_rows")
    )


def outdated_lobs(
    fact: DataFrame, attributes: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Summarise rows whose stored ``lob`` no longer matches the hierarchy, by queue and ``lob``.

    If versions overlap, a match with any of their lines of business is accepted.
    """
    keys = ["vq_name", "row_date", "ent_sector", "lob"]
    daily_totals = fact.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"), *totals("offered")
    )
    lob_matches = F.equal_null(
        "lob", resolve_lob(F.col("lobbucket"), F.col("ent_sector"))
    )
    return (
        attach_lob_buckets(daily_totals, build_lob_dimension(attributes, rules))
        .groupBy(*daily_totals.columns)
        .agg(F.bool_or(lob_matches).alias("up_to_date"))
        .filter(~F.col("up_to_date"))
        .groupBy("vq_name", "lob")
        .agg(
            F.min("row_date").alias("first_day"),
            F.max("row_date").alias("last_day"),
            *totals("fact_rows", "offered"),
        )
    )


def audit_sample(fact: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """Return a reproducible, weighted sample of rows, stratified by month and line of business."""
    columns = (
        month_start(),
        "lob",
        "row_date",
        "vq_name",
        "ent_client",
        "offered",
        "handled",
    )
    row_locator = get_row_locator(fact)
    return stratified_sample(
        fact.select(*columns), ["month", "lob"], size, seed, row_locator
    )
