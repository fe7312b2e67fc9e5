"""Suggest a queue's line-of-business bucket from its caller types and call reasons.

The model is naive Bayes, which only needs counts. Subtracting a queue's own counts gives its
leave-one-out model, so every queue is classified in a single pass without label leakage.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import total, totals
from ringtally.functions.cleansing import call_attributes
from ringtally.operators.hierarchy import build_lob_dimension
from ringtally.rules import RULES, Rules
from ringtally.sources.folders import materialize

FEATURE_COLUMNS = ("ent_function", "ent_subfunction", "ent_contactconstituenttype")

# Rows from the same queue are correlated, so cap each queue's effective sample size.
MAX_EFFECTIVE_ROWS = 20

# Fixed-point scale for row weights. Integer weights keep addition and subtraction exact.
UNITS_PER_ROW = 1000


def suggest_queue_lob(
    intervals: DataFrame, attributes: DataFrame, day: date, rules: Rules = RULES
) -> DataFrame:
    """Return each queue's ``known_bucket`` on ``day`` and a ``suggested_bucket`` based on its traffic.

    The suggestion is null only if no other queue has a known bucket.
    """
    labels = (
        build_lob_dimension(attributes, rules)
        .filter(F.lit(day).between(F.col("startdate"), F.col("enddate")))
        .groupBy("vq_name")
        .agg(F.min("lobbucket").alias("known_bucket"))
    )
    feature_counts = materialize(_count_feature_values(intervals, rules))
    queues = materialize(
        feature_counts.filter(F.col("clue") == FEATURE_COLUMNS[0])
        .groupBy("vq_name")
        .agg(F.sum("count").alias("rows"))
        .withColumn(
            "evidence", F.least("rows", F.lit(MAX_EFFECTIVE_ROWS)) * UNITS_PER_ROW
        )
        .join(labels, "vq_name", "left")
    )
    features = feature_counts.join(queues, "vq_name").withColumn(
        "weight", F.ceil(F.col("evidence") * F.col("count") / F.col("rows"))
    )
    return _predict_bucket(features, queues, rules.lob_buckets)


def _count_feature_values(intervals: DataFrame, rules: Rules) -> DataFrame:
    """Count rows per queue, feature name (``clue``) and cleaned ``value``."""
    cleaned_cols = {
        name: value
        for name, value in call_attributes(rules).items()
        if name in FEATURE_COLUMNS
    }
    return (
        intervals.dropna(subset="vq_name")
        .groupBy("vq_name", *FEATURE_COLUMNS)
        .count()
        .withColumns(cleaned_cols)
        .unpivot(["vq_name", "count"], list(FEATURE_COLUMNS), "clue", "value")
        .groupBy("vq_name", "clue", F.lower("value").alias("value"))
        .agg(*totals("count"))
    )


def _predict_bucket(
    features: DataFrame, queues: DataFrame, buckets: Sequence[str]
) -> DataFrame:
    weight = F.col("weight")
    queue_weight = F.col("evidence")
    label = F.col("known_bucket")

    def sum_by_bucket(amount: Column | int) -> Column:
        return F.array(*[total(F.when(label == bucket, amount)) for bucket in buckets])

    value_weights = features.groupBy("clue", "value").agg(
        sum_by_bucket(weight).alias("bucket_weights"),
        F.sum(weight).alias("overall_weight"),
    )
    total_weight, bucket_totals, bucket_queue_counts = queues.agg(
        total(queue_weight), sum_by_bucket(queue_weight), sum_by_bucket(1)
    ).first()

    def score_bucket(index: int, bucket: str) -> Column:
        in_bucket = F.when(label == bucket, 1).otherwise(0)
        peer_value_weight = F.col("bucket_weights")[index] - in_bucket * weight
        peer_total = bucket_totals[index] - in_bucket * queue_weight
        peer_count = bucket_queue_counts[index] - in_bucket
        # Smooth with one queue's weight of the overall distribution to avoid zero probabilities.
        smoothing = MAX_EFFECTIVE_ROWS * UNITS_PER_ROW
        likelihood = (
            peer_value_weight + smoothing * F.col("overall_weight") / total_weight
        ) / (peer_total + smoothing)
        score = F.log(peer_count) * UNITS_PER_ROW + F.sum(
            F.floor(weight * F.log(likelihood))
        )
        return F.when(
            peer_count > 0,
            F.struct(score.alias("score"), F.lit(bucket).alias("bucket")),
        )

    best = F.array_max(
        F.array(*[score_bucket(index, name) for index, name in enumerate(buckets)])
    )
    return (
        features.join(value_weights, ["clue", "value"])
        .groupBy("vq_name", "known_bucket")
        .agg(best["bucket"].alias("suggested_bucket"))
    )
