"""Tests for model accuracy on held-out data and the absence of data leakage."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringtally.config import REPORTING_DAY
from ringtally.models import queue_shapes
from ringtally.models.abandonment import abandon_risk
from ringtally.models.forecast import volume_forecast
from ringtally.models.handle_time import DEFAULT_SECONDS, handle_time_model
from ringtally.models.lob_suggestions import suggest_queue_lob
from ringtally.models.patience import caller_patience_curves
from ringtally.sources.scans import Tables
from ringtally.sources.schemas import ANSWER_BANDS
from tests.comparison import assert_same_rows
from tests.tables import (
    DAY,
    attributes,
    make_fact_df,
    make_df,
    intervals,
    settings,
    values,
)

pytestmark = pytest.mark.usefixtures("spark")


def overwrite_from_date(
    df, start_date: date, column: str, value, date_column: str = "row_date"
):
    on_or_after_start = F.col(date_column).cast("date") >= F.lit(start_date)
    return df.withColumn(
        column, F.when(on_or_after_start, value).otherwise(F.col(column))
    )


def test_forecast_beats_zero_and_seasonal_naive_baselines(sample):
    cutoff = date(2022, 9, 2)
    daily_df = sample.intervals.groupBy("vq_name", "row_date").sum("entered")
    daily_calls = {(name, day): entered or 0 for name, day, entered in values(daily_df)}
    squared_errors = Counter()
    rows = values(volume_forecast(sample.intervals, cutoff))
    for name, day, actual, forecast in rows:
        assert actual == daily_calls.get((name, day), 0) and 0 <= forecast < math.inf
        last_week = daily_calls.get(
            (name, cutoff - timedelta((cutoff - day).days % 7)), 0
        )
        for method, prediction in {
            "model": forecast,
            "zero": 0,
            "repeat": last_week,
        }.items():
            squared_errors[method] += (actual - prediction) ** 2
    assert squared_errors["model"] < min(
        squared_errors["zero"], squared_errors["repeat"]
    )
    known_queues = {
        name for name, day in daily_calls if name is not None and day and day <= cutoff
    }
    assert len(rows) == 28 * len(known_queues)


def test_forecast_reproduces_weekly_pattern_and_ignores_rows_after_cutoff():
    weekly_pattern = [50, 40, 40, 30, 30, 10, 0]
    days = [DAY + timedelta(n) for n in range(70)]
    history = [
        {"row_date": day, "entered": weekly_pattern[day.weekday()]} for day in days
    ]
    holdout_row = {"row_date": date(2021, 5, 10), "entered": 9999}
    intervals_df = intervals(*history, holdout_row, {**holdout_row, "vq_name": "new"})
    forecast_df = volume_forecast(intervals_df, days[-1], horizon_days=7)
    assert [row[2:] for row in values(forecast_df)] == [
        (9999 if weekday == 0 else 0, pytest.approx(volume))
        for weekday, volume in enumerate(weekly_pattern)
    ]


def test_abandon_risk_beats_base_rate_without_target_leakage(sample):
    cutoff = date(2022, 7, 1)
    intervals_df = sample.intervals.where(
        "entered > 0 AND abandoned BETWEEN 0 AND entered"
    )
    train_df = intervals_df.dropna(subset="vq_name").where(
        f"interval_start < '{cutoff}'"
    )
    (base_rate,) = values(train_df, F.sum("abandoned") / F.sum("entered"))
    scored_pdf = (
        abandon_risk(sample.intervals, cutoff)
        .sort("vq_name", "interval_start")
        .toPandas()
    )

    def log_loss(risk):
        not_abandoned = scored_pdf.entered - scored_pdf.abandoned
        return -(
            scored_pdf.abandoned * np.log(risk) + not_abandoned * np.log(1 - risk)
        ).sum()

    assert log_loss(scored_pdf.risk) < 0.98 * log_loss(base_rate)
    all_abandoned_df = overwrite_from_date(
        intervals_df, cutoff, "abandoned", F.col("entered"), "interval_start"
    )
    rescored_pdf = (
        abandon_risk(all_abandoned_df, cutoff)
        .sort("vq_name", "interval_start")
        .toPandas()
    )
    assert list(rescored_pdf.risk) == pytest.approx(list(scored_pdf.risk), abs=1e-9)


def test_abandon_risk_is_nonzero_when_training_data_has_no_abandoned_calls():
    intervals_df = intervals(
        {}, {"vq_name": "new", "interval_start": datetime(2022, 1, 1)}
    )
    (risk,) = values(abandon_risk(intervals_df, date(2022, 1, 1)), "risk")
    assert 0 < risk < 0.5


def test_handle_time_model_beats_global_mean_without_target_leakage(sample):
    cutoff = date(2022, 4, 1)
    fact_df = sample.stored_fact.where("aht_numerator > 0 AND aht_denominator > 0")
    train_df = fact_df.where(f"row_date < '{cutoff}'")
    (global_mean,) = values(train_df, F.sum("aht_numerator") / F.sum("aht_denominator"))
    scored_df = handle_time_model(sample.stored_fact, cutoff)
    ((model_error, baseline_error),) = values(
        scored_df,
        F.sum(
            scored_df.calls
            * (scored_df.actual_seconds - scored_df.predicted_seconds) ** 2
        ),
        F.sum(scored_df.calls * (scored_df.actual_seconds - global_mean) ** 2),
    )
    assert model_error < 0.4 * baseline_error
    rescored_df = handle_time_model(
        overwrite_from_date(fact_df, cutoff, "aht_numerator", 1), cutoff
    )
    assert_same_rows(
        rescored_df.drop("actual_seconds"), scored_df.drop("actual_seconds")
    )


def test_handle_time_for_unseen_queue_falls_back_to_global_mean_or_default():
    train_row = {"aht_numerator": 240, "aht_denominator": 2}
    holdout_row = {**train_row, "vq_name": "new", "row_date": date(2022, 1, 1)}
    for history, expected in [([train_row], 120), ([], DEFAULT_SECONDS)]:
        scored_df = handle_time_model(
            make_fact_df(*history, holdout_row), date(2022, 1, 1)
        )
        assert values(scored_df, "predicted_seconds") == [pytest.approx(expected)]


def test_each_queue_is_assigned_to_nearest_centroid(sample):
    profiles_df = queue_shapes.build_hourly_profiles(sample.intervals, 100).drop(
        "calls"
    )
    clustered_df = queue_shapes.queue_shape_clusters(sample.intervals)
    queues_pdf = clustered_df.join(profiles_df, "vq_name").sort("vq_name").toPandas()
    assert list(queues_pdf.cluster.unique()) == [0, 1, 2, 3]

    points = np.stack(queues_pdf.profile)
    centroids = np.stack(
        [
            points[queues_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(4)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(distances.min(axis=1)) == pytest.approx(list(queues_pdf.distance))
    assert (queues_pdf.distance**2).sum() < 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_clusters_are_independent_of_input_partitioning(sample):
    expected_df = queue_shapes.queue_shape_clusters(sample.intervals, clusters=7)
    with settings({"spark.sql.shuffle.partitions": "3"}):
        actual_df = queue_shapes.queue_shape_clusters(
            sample.intervals.repartition(5), clusters=7
        )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "hours, clusters", [([20, 8, 20], [0, 1, 0]), ([9, 9, 9], [0, 0, 0])]
)
def test_few_distinct_profiles_get_one_cluster_each(hours, clusters):
    rows = [
        {
            "vq_name": name,
            "interval_start": datetime(2021, 3, 1, hour),
            "entered": 100 + hour,
        }
        for name, hour in zip("abc", hours)
    ]
    clustered_df = queue_shapes.queue_shape_clusters(intervals(*rows, {"entered": 99}))
    assert [row[2:] for row in values(clustered_df)] == [
        (cluster, 0.0) for cluster in clusters
    ]


def test_missing_cluster_is_seeded_from_farthest_profile():
    shares = {"a": 0.1, "b": 0.2, "c": 0.9}
    rows = [
        (name, 100, [share, 1 - share] + [0.0] * 22, 5)
        for name, share in shares.items()
    ]
    grouped_df = make_df(
        "vq_name string, calls long, profile array<double>, group int", rows
    )
    clustered_df = queue_shapes.assign_cluster_ids(grouped_df, wanted=2)
    assert values(clustered_df, "vq_name", "cluster") == [("a", 0), ("b", 0), ("c", 1)]


def test_suggested_buckets_beat_majority_class_baseline(sample):
    suggestions_df = suggest_queue_lob(
        sample.intervals, sample.attributes, REPORTING_DAY
    )
    row_counts_df = sample.intervals.groupBy("vq_name").count()
    queues_pdf = suggestions_df.join(row_counts_df, "vq_name").toPandas()
    assert len(queues_pdf) == row_counts_df.dropna().count()
    assert set(queues_pdf.suggested_bucket) <= set(queues_pdf.known_bucket.dropna())

    eval_pdf = queues_pdf[queues_pdf["count"] >= 20].dropna()
    baseline_accuracy = eval_pdf.known_bucket.value_counts(normalize=True).max()
    assert (
        eval_pdf.known_bucket == eval_pdf.suggested_bucket
    ).mean() > baseline_accuracy + 0.3


def test_lob_suggestion_excludes_own_label():
    intervals_df = intervals(
        *[{"vq_name": name, "ent_function": name} for name in ("a", "b", None)]
    )
    suggestions_df = suggest_queue_lob(intervals_df, attributes({"vq_name": "a"}), DAY)
    assert values(suggestions_df) == [
        ("a", "specialty", None),
        ("b", None, "specialty"),
    ]

    both_labeled_df = attributes(
        {"vq_name": "a"}, {"vq_name": "b", "level_1": "Rx Prior Auth Member"}
    )
    assert values(suggest_queue_lob(intervals_df, both_labeled_df, DAY)) == [
        ("a", "specialty", "custservc"),
        ("b", "custservc", "specialty"),
    ]


def simulate_queue_counters(
    name, mean_patience, mean_delay, impatient_share, calls=200_000, seed=7
) -> dict:
    """Simulate queue counters from known patience; ``impatient_share`` of callers wait at most 5 s."""
    rng = np.random.default_rng(seed)
    patience = rng.exponential(mean_patience, calls)
    patience[: int(impatient_share * calls)] = rng.uniform(
        0, 5, int(impatient_share * calls)
    )
    delay = rng.exponential(mean_delay, calls)
    answer_times = delay[delay <= patience]
    abandon_times = patience[patience < delay]
    band_counts, _ = np.histogram(
        answer_times, [0, 10, 20, 30, 45, 60, 90, 180, 360, np.inf]
    )
    return {
        "vq_name": name,
        "accepted": len(answer_times),
        **dict(zip(ANSWER_BANDS, np.delete(band_counts, 6).tolist())),
        "abandoned": len(abandon_times),
        "abandoned_short": int((abandon_times <= 5).sum()),
        "abn_10": int((abandon_times > 10).sum()),
        "abandoned_time": int(abandon_times.sum()),
    }


def test_recovers_true_patience_regardless_of_answer_speed():
    true_params = {
        "quick": (120, 20, 0.0),
        "slow": (120, 150, 0.0),
        "hasty": (60, 40, 0.2),
    }
    intervals_df = intervals(
        *[
            simulate_queue_counters(name, *params)
            for name, params in true_params.items()
        ]
    )
    curves = values(caller_patience_curves(intervals_df))
    assert len(curves) == 27
    for name, wait, survival, _, _, median, *_ in curves:
        mean_patience, _, impatient_share = true_params[name]
        assert survival == pytest.approx(
            (1 - impatient_share) * math.exp(-wait / mean_patience), abs=0.01
        )
        assert median == pytest.approx(
            mean_patience * math.log(2 * (1 - impatient_share)), rel=0.03
        )


def test_patience_confidence_interval_coverage_for_small_queues():
    queues = [
        simulate_queue_counters(f"q{seed}", 120, 30, 0.0, calls=60, seed=seed)
        for seed in range(300)
    ]
    curves_df = caller_patience_curves(intervals(*queues))
    is_covered = F.exp(-curves_df.wait_seconds / 120).between(
        curves_df.willing_low, curves_df.willing_high
    )
    coverage_df = curves_df.groupBy("wait_seconds").agg(
        F.avg(is_covered.cast("int")).alias("held")
    )
    assert 0.9 < min(values(coverage_df, "held")) < 1


def test_patience_is_null_beyond_longest_observed_wait():
    intervals_df = intervals({"ans_0_to_10": 1}, {"vq_name": None})
    curve = values(
        caller_patience_curves(intervals_df), "wait_seconds", "willing_share"
    )
    assert curve[:3] == [(5, 1.0), (10, 1.0), (20, None)]


def test_rows_with_null_counters_contribute_to_patience_curve():
    complete_row = simulate_queue_counters("whole", 120, 20, 0.0)
    overrides = [{"abn_10": None}, {"ans_0_to_10": None}, {"abandoned_time": None}, {}]
    partial_rows = [
        complete_row | override | {"vq_name": "patchy"} for override in overrides
    ]
    null_band_row = complete_row | {"vq_name": "unbanded", "ans_360_and_above": None}
    curves_df = caller_patience_curves(
        intervals(complete_row, *partial_rows, null_band_row)
    ).where("wait_seconds = 60")
    survival_by_queue = dict(values(curves_df, "vq_name", "willing_share"))
    assert survival_by_queue["patchy"] == pytest.approx(survival_by_queue["whole"])
    assert survival_by_queue["unbanded"] == pytest.approx(
        survival_by_queue["whole"], abs=0.03
    )
    assert values(curves_df, "incomplete_calls") == [0, 200_000, 600_000]


def test_every_call_is_used_or_reported_as_unplaced(spark, awkward_dir):
    intervals_df = Tables(spark, awkward_dir).intervals.dropna(subset="vq_name")
    assert (
        caller_patience_curves(intervals_df).count()
        == 9 * intervals_df.select("vq_name").distinct().count()
    )

    answer_counts = {"accepted": 9, "ans_0_to_10": 4, "ans_11_to_20": None}
    abandon_counts = {"abandoned": 3, "abandoned_short": 1, "abn_10": None}
    curve_df = caller_patience_curves(intervals(answer_counts | abandon_counts)).where(
        "wait_seconds = 5"
    )
    assert values(curve_df, "calls", "abandoned", "unplaced_calls") == [(5, 1, 7)]


def test_extrapolated_median_is_flagged():
    queues = simulate_queue_counters("calm", 900, 40, 0.0), simulate_queue_counters(
        "tense", 90, 40, 0.0
    )
    flags_df = caller_patience_curves(intervals(*queues)).select(
        "vq_name", "median_extrapolated"
    )
    assert values(flags_df.distinct()) == [("calm", True), ("tense", False)]
