"""Predict call abandonment probability by queue, time and load."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import totals
from ringtally.functions.periods import calendar_date, iso_weekday
from ringtally.models.features import hash_categories
from ringtally.operators.rollup import aggregate_queue_totals
from ringtally.sources.folders import materialize

# L2 regularization strength, relative to the log loss summed over all calls.
PENALTY = 20.0

# Clip predicted probabilities by this margin so that they are never exactly 0 or 1.
RISK_MARGIN = 1e-6


def _build_features(df: DataFrame) -> DataFrame:
    return hash_categories(df, ("vq_name",), ("weekday",), ("hour",), ("load",))


def abandon_risk(intervals: DataFrame, scored_from: date) -> DataFrame:
    """Score each queue's half-hour intervals from ``scored_from`` onward, training on earlier ones.

    The model is a logistic regression on queue, weekday, hour and the log2 bucket of the number of
    entered calls.
    """
    is_valid = (F.col("entered") > 0) & F.col("abandoned").between(0, F.col("entered"))
    interval_totals = aggregate_queue_totals(
        intervals.filter(is_valid), "interval_start", "entered", "abandoned"
    )
    with_features = interval_totals.withColumns(
        {
            "weekday": iso_weekday("interval_start"),
            "hour": F.hour("interval_start"),
            "load": F.floor(F.log2("entered")),
        }
    )
    is_scored = calendar_date("interval_start") >= F.lit(scored_from)
    scoring_df = with_features.filter(is_scored)
    training_df = materialize(
        with_features.filter(~is_scored)
        .groupBy("vq_name", "weekday", "hour", "load")
        .agg(*totals("entered", "abandoned"))
    )

    total_calls, abandoned_calls = training_df.agg(
        *totals("entered", "abandoned")
    ).first()
    if 0 < abandoned_calls < total_calls:
        class_counts = F.array(F.col("entered") - F.col("abandoned"), "abandoned")
        examples = training_df.select(
            "*", F.posexplode(class_counts).alias("label", "calls")
        )
        estimator = LogisticRegression(
            weightCol="calls",
            regParam=PENALTY / total_calls,
            standardization=False,
            maxIter=30,
        )
        model = estimator.fit(_build_features(examples.filter(F.col("calls") > 0)))
        scoring_df = model.transform(_build_features(scoring_df))
        risk = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes in the training data, so fall back to the smoothed base rate.
        risk = F.lit((abandoned_calls + 1) / (total_calls + 2))
    clipped_risk = F.least(F.greatest(risk, F.lit(RISK_MARGIN)), F.lit(1 - RISK_MARGIN))
    return scoring_df.select(*interval_totals.columns, clipped_risk.alias("risk"))
