"""Build the daily call fact table, without side effects.

Intervals are shuffled once, after partial aggregation to daily grain. The only other large shuffle
deduplicates fact rows. Both hash-partition on the full key, so skew in a queue, client or day does
not cause straggler tasks.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ringtally.dates import DateWindow
from ringtally.functions import classification, cleansing, metrics
from ringtally.functions.periods import date_literal
from ringtally.operators.exclusions import (
    prefilter_excluded_queues,
    filter_reportable_queues,
)
from ringtally.operators.hierarchy import attach_lob_buckets, build_lob_dimension
from ringtally.operators.rollup import filter_date_window, rollup_intervals
from ringtally.rules import RULES, Rules
from ringtally.sources.scans import conform_to_schema
from ringtally.sources.schemas import DAILY_FACT_SCHEMA, PLACEHOLDER_MEASURES

METRIC_TYPE = "vq_call_metrics"

# Fact columns that are compared case-insensitively during deduplication.
CASE_INSENSITIVE_COLUMNS = (
    "vq_name",
    "ent_client",
    "or_ent_client",
    "cagtfn_ent_client",
    "ent_consortium",
)


def rollup_reportable(
    intervals: DataFrame, attributes: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Roll intervals up to daily grain, prefiltering excluded queues before the shuffle."""
    return rollup_intervals(prefilter_excluded_queues(intervals, attributes, rules))


def filter_positive_offered(
    rollup: DataFrame, as_of: Column, rules: Rules = RULES
) -> DataFrame:
    """Keep rollup rows with a positive offered call count. Consultation-only rows are dropped."""
    return rollup.filter(metrics.offered_calls(as_of, rules) > 0)


def project_fact_columns(
    classified: DataFrame,
    as_of: Column,
    use_original_client: Column,
    rules: Rules = RULES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Project rollup rows that have a ``lobbucket`` to the non-constant fact columns.

    The ``carried`` columns are appended unchanged.
    """
    queue = F.col("vq_name")
    queue_function = classification.classify_queue_function(
        queue, F.col("ent_function"), rules
    )
    columns = {
        "row_date": F.col("row_date"),
        "vq_name": queue,
        "ent_sector": F.col("ent_sector"),
        "ent_function_vq": queue_function,
        **classification.lob_columns(),
        **cleansing.client_columns(
            F.col("ent_client"), F.col("cagtfn_ent_client"), use_original_client
        ),
        **cleansing.call_attributes(rules),
        **metrics.volume_measures(as_of, rules),
        **metrics.handling_measures(as_of, rules),
        **metrics.wait_measures(),
    }
    return classified.select(*columns.values(), *carried).toDF(*columns, *carried)


def group_duplicate_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    case_insensitive_cols: Sequence[str] = CASE_INSENSITIVE_COLUMNS,
) -> GroupedData:
    """Group rows by ``key_cols``, comparing ``case_insensitive_cols`` in lowercase."""
    lowercase_cols = {
        f"_folded_{name}": F.lower(name) for name in case_insensitive_cols
    }
    keys = [
        *(name for name in key_cols if name not in case_insensitive_cols),
        *lowercase_cols,
    ]
    # The rows are nearly unique, so partial aggregation before the shuffle would only add a sort.
    return df.withColumns(lowercase_cols).repartition(*keys).groupBy(*keys)


def distinct_fact_rows(
    df: DataFrame, case_insensitive_cols: Sequence[str] = CASE_INSENSITIVE_COLUMNS
) -> DataFrame:
    """Deduplicate rows, comparing ``case_insensitive_cols`` in lowercase.

    The lexicographically smallest variant is kept, so the result does not depend on input order.
    """
    return (
        group_duplicate_rows(df, df.columns, case_insensitive_cols)
        .agg(F.min(F.struct(*case_insensitive_cols)).alias("_spelling"))
        .selectExpr(
            *[
                f"_spelling.`{n}`" if n in case_insensitive_cols else f"`{n}`"
                for n in df.columns
            ]
        )
    )


def pad_null_columns(df: DataFrame) -> DataFrame:
    """Add null columns for measures in the fact schema that this source does not provide."""
    return df.withColumns(
        dict.fromkeys(PLACEHOLDER_MEASURES, F.lit(None).cast("bigint"))
    )


def source_high_water_mark(intervals: DataFrame, since: date = date.min) -> DataFrame:
    """Return one row with the source's ``latest_day``, null if no row is on or after ``since``.

    A window with fact rows also has source rows, so the latest day cannot precede it. Passing the
    window start therefore gives the same result and avoids scanning years of files on a daily refresh.
    """
    recent = filter_date_window(intervals, DateWindow(since, date.max))
    return recent.agg(F.max("row_date").alias("latest_day"))


def add_source_freshness(df: DataFrame, latest_day: Column) -> DataFrame:
    """Add the source's high-water mark at build time to every row."""
    return df.withColumn("skilldatalastupdatedate", latest_day)


def build_fact_from_rollup(
    rollup: DataFrame,
    attributes: DataFrame,
    *,
    as_of: Column,
    use_original_client: Column,
    latest_day: Column,
    rules: Rules = RULES,
) -> DataFrame:
    """Build fact rows from the daily rollup.

    ``as_of`` selects the metric definitions and the transfer-queue exceptions. Both it and
    ``use_original_client`` are columns, so one pass can build days from different refreshes.

    Two legacy behaviours are preserved. Rollup rows that differ only in keys omitted from the fact
    are deduplicated if their measures also match. Client names are scrubbed after deduplication, so
    any duplicates created by scrubbing are kept.
    """
    offered = filter_positive_offered(rollup, as_of, rules)
    reportable = filter_reportable_queues(offered, attributes, as_of, rules)
    classified = attach_lob_buckets(reportable, build_lob_dimension(attributes, rules))
    projected = project_fact_columns(classified, as_of, use_original_client, rules)
    fact = distinct_fact_rows(projected).withColumns(
        {**cleansing.scrubbed_clients(), "metrictype": F.lit(METRIC_TYPE)}
    )
    return conform_to_schema(
        add_source_freshness(pad_null_columns(fact), latest_day), DAILY_FACT_SCHEMA
    )


def build_daily_fact(
    intervals: DataFrame,
    attributes: DataFrame,
    window: DateWindow,
    use_original_client: bool = False,
    rules: Rules = RULES,
) -> DataFrame:
    """Build the 62-column fact table for a window, using the definitions effective on its first day."""
    return build_fact_from_rollup(
        rollup_reportable(filter_date_window(intervals, window), attributes, rules),
        attributes,
        as_of=date_literal(window.start),
        use_original_client=F.lit(use_original_client),
        latest_day=source_high_water_mark(intervals, window.start).scalar(),
        rules=rules,
    )
