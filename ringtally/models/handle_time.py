"""Predict average handle time by queue, language and call reason."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import pooled_rate, total
from ringtally.models.features import hash_categories
from ringtally.sources.folders import materialize

ATTRIBUTES = ("vq_name", "ent_language", "ent_subfunction")

# L2 regularization strength: the weight, in calls, of a prior that each coefficient is zero.
PRIOR_CALLS = 5.0

# Fallback prediction when there is no training data.
DEFAULT_SECONDS = 300.0


def _build_feature_rows(fact: DataFrame) -> DataFrame:
    aggregated = fact.groupBy(*ATTRIBUTES).agg(
        F.sum("aht_denominator").alias("calls"),
        pooled_rate("aht_numerator", "aht_denominator").alias("actual_seconds"),
    )
    return hash_categories(aggregated, *[(attribute,) for attribute in ATTRIBUTES])


def handle_time_model(fact: DataFrame, scored_from: date) -> DataFrame:
    """Return actual and predicted seconds per call from ``scored_from`` on, training on earlier days.

    Attribute effects are multiplicative, so the model is a ridge regression on log handle time.
    Predictions are rescaled to match the total handle time of the training data.
    """
    valid_df = fact.filter(
        (F.col("aht_numerator") > 0) & (F.col("aht_denominator") > 0)
    )
    is_scored = F.col("row_date") >= F.lit(scored_from)
    scoring_df = _build_feature_rows(valid_df.filter(is_scored))
    training_df = materialize(_build_feature_rows(valid_df.filter(~is_scored)))

    predicted = F.lit(DEFAULT_SECONDS)
    if total_calls := training_df.agg(total("calls")).first()[0]:
        estimator = LinearRegression(
            weightCol="calls",
            regParam=PRIOR_CALLS / total_calls,
            standardization=False,
            maxIter=30,
        )
        model = estimator.fit(training_df.withColumn("label", F.log("actual_seconds")))
        actual_total = F.sum(F.col("actual_seconds") * F.col("calls"))
        fitted_total = F.sum(F.exp("prediction") * F.col("calls"))
        scale = model.transform(training_df).agg(actual_total / fitted_total).first()[0]
        scoring_df = model.transform(scoring_df)
        predicted = F.exp("prediction") * scale
    return scoring_df.select(
        *ATTRIBUTES, "calls", "actual_seconds", predicted.alias("predicted_seconds")
    )
