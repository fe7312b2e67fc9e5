"""Queue exclusion rules for reporting.

Transfer and shared IVR queues are excluded to avoid double-counting calls. The pharmacy
organisation's transfer queues are an exception for as long as they are listed in the hierarchy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.classification import contains_any
from ringtally.operators.ranges import prepare_skew_join_lookup
from ringtally.rules import RULES, Rules

EXCEPTION_HASH_BUCKETS = 4096


def get_queue_exceptions(attributes: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return one row per transfer queue exempt from exclusion, with its latest expiration date."""
    return (
        attributes.filter(contains_any(F.col("vq_name"), rules.excepted_name_part))
        .filter(contains_any(F.col("level_1"), rules.excepted_organisation_part))
        .groupBy("vq_name")
        .agg(F.max("row_expiration_dt").alias("excepted_until"))
    )


def attach_queue_status(
    df: DataFrame, attributes: DataFrame, as_of: Column, rules: Rules = RULES
) -> DataFrame:
    """Add a ``status`` of ``plain``, ``excepted`` or ``excluded``. Null queue names are excluded.

    An exception applies unless it expired before ``as_of``, the start of the refresh window.
    """
    status = (
        F.when(F.isnull("vq_name"), "excluded")
        .when(~contains_any(F.col("vq_name"), *rules.excluded_name_parts), "plain")
        .when(F.col("excepted_until") >= as_of, "excepted")
        .otherwise("excluded")
    )
    return (
        df.join(
            prepare_skew_join_lookup(get_queue_exceptions(attributes, rules)),
            "vq_name",
            "left",
        )
        .withColumn("status", status)
        .drop("excepted_until")
    )


def filter_reportable_queues(
    df: DataFrame, attributes: DataFrame, as_of: Column, rules: Rules = RULES
) -> DataFrame:
    """Keep rows for ``plain`` and ``excepted`` queues, without introducing duplicates."""
    with_status = attach_queue_status(df, attributes, as_of, rules)
    return with_status.filter(F.col("status") != "excluded").drop("status")


def prefilter_excluded_queues(
    df: DataFrame, attributes: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Drop nearly all rows that are excluded in every refresh window, without a join.

    Exceptions are reduced to a bounded set of hash buckets, so this can run before raw rows are
    shuffled, regardless of hierarchy size. :func:`filter_reportable_queues` applies the exact filter.
    """
    hash_bucket = F.pmod(F.hash("vq_name"), F.lit(EXCEPTION_HASH_BUCKETS))
    exception_buckets = (
        get_queue_exceptions(attributes, rules).agg(F.collect_set(hash_bucket)).scalar()
    )
    is_plain = ~contains_any(F.col("vq_name"), *rules.excluded_name_parts)
    return df.filter(is_plain | F.array_contains(exception_buckets, hash_bucket))
