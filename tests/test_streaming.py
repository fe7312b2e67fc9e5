"""Test the streaming jobs across multiple micro-batches, restarts and batch replays."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringtally.dates import ONE_DAY
from ringtally.plans.refresh import Mart
from ringtally.portable_sql import load_sql
from ringtally.sources.folders import Storage
from ringtally.sources.scans import Tables, stream_queue_intervals
from ringtally.sources.schemas import QUEUE_INTERVAL_SCHEMA
from ringtally.streaming import batches
from ringtally.streaming.alerts import AbandonAlerts
from ringtally.streaming.daily_fact import read_intervals_for_days, start_fact_refresh
from ringtally.streaming.episodes import AbandonEpisodes
from ringtally.streaming.lob_hourly import HourlyTotals
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    DAY,
    make_arrow_table,
    files_by_day,
    make_interval_row,
    intervals,
    rewritten_days,
    values,
)

MIDNIGHT = datetime(2021, 4, 1)


def at(minutes: float, **counters):
    return {"interval_start": MIDNIGHT + timedelta(minutes=minutes), **counters}


def test_results_are_independent_of_batching_order_and_restarts(
    spark, awkward_dir, tmp_path
):
    hourly_totals = HourlyTotals(spark, str(tmp_path / "board"))
    alerts = AbandonAlerts(spark, str(tmp_path / "alerts"))
    episodes = AbandonEpisodes(spark, str(tmp_path / "episodes"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    shuffled = pq.read_table(f"{awkward_dir}/queue_interval.parquet")
    for run_batches in [
        [shuffled[:900], shuffled[900:903]],
        [shuffled[:0], shuffled[903:]],
    ]:
        for batch in run_batches:
            pq.write_table(
                batch, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        stream_df = stream_queue_intervals(spark, str(input_dir), files_per_batch=1)
        hourly_queries = hourly_totals.start(
            stream_df, Tables(spark, awkward_dir).attributes
        )
        batches.await_all(
            *hourly_queries, alerts.start(stream_df), episodes.start(stream_df)
        )

    for query_name, actual_df in {
        "stream_lob_hourly": hourly_totals.hours(),
        "set_aside_intervals": hourly_totals.set_aside(),
        "stream_abandon_alerts": alerts.alerts(),
        "stream_abandon_episodes": episodes.episodes(),
    }.items():
        assert_same_rows(actual_df, run_sql(load_sql(query_name), awkward_dir))


def test_later_rows_retract_alerts_across_midnight_and_replay_is_idempotent(
    spark, tmp_path
):
    job = AbandonAlerts(spark, str(tmp_path))
    for _ in range(2):
        job.apply_batch(
            intervals(at(-30, entered=20, abandoned=4, abandoned_invite=1)), 0
        )
    assert values(job.alerts(), "entered", "lost") == [(20, 5)] * 4

    job.apply_batch(intervals(at(0, entered=5)), 1)
    assert values(job.alerts(), "period_end") == [MIDNIGHT]


def test_late_row_merges_episodes_across_midnight_and_replay_is_idempotent(
    spark, tmp_path
):
    job = AbandonEpisodes(spark, str(tmp_path))
    multi_day_rows = [at(-60 * hour, abandoned=1) for hour in range(1, 101)]
    job.apply_batch(
        intervals(*multi_day_rows, at(30, abandoned=5, max_abandoned_time=9)), 0
    )
    assert values(job.episodes(), "interval_rows") == [1, 100]

    for _ in range(2):
        job.apply_batch(intervals(at(29.99, abandoned=2, max_abandoned_time=None)), 1)
    first_start = MIDNIGHT - timedelta(hours=100)
    last_start = MIDNIGHT + timedelta(minutes=30)
    assert values(job.episodes().drop("vq_name")) == [
        (first_start, last_start, 102, 107, 9)
    ]


def test_new_file_fully_recomputes_only_affected_partitions(spark, empty_dir, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_number, days in enumerate([[DAY, DAY + ONE_DAY], [DAY, None]]):
        batch = make_arrow_table(
            QUEUE_INTERVAL_SCHEMA, [make_interval_row(row_date=day) for day in days]
        )
        pq.write_table(batch, input_dir / f"{file_number}.parquet")
        attributes_path = Tables(spark, empty_dir).path("queue_attributes")
        files_before = files_by_day(mart.fact.path)
        batches.await_all(start_fact_refresh(str(input_dir), attributes_path, mart))

    assert values(mart.summary.read(), "row_date", "offered") == [
        (DAY, 2),
        (DAY + ONE_DAY, 1),
    ]
    assert rewritten_days(mart.fact.path, files_before) == [DAY]


def test_partitioned_source_is_pruned_to_affected_and_latest_days(spark, tmp_path):
    days = [DAY + n * ONE_DAY for n in range(5)]
    intervals_df = intervals(*[{"row_date": day} for day in [*days, None]])
    intervals_df.write.partitionBy("row_date").parquet(f"{tmp_path}/source")
    pruned_df = read_intervals_for_days(spark, f"{tmp_path}/source", [days[1]])
    assert (len(pruned_df.inputFiles()), values(pruned_df, "row_date")) == (
        2,
        [days[1], days[4]],
    )


def test_row_75_days_late_rewrites_only_its_episode_partitions(spark, tmp_path):
    job = AbandonEpisodes(spark, str(tmp_path))
    minutes_per_day = 24 * 60
    job.apply_batch(
        intervals(*[at(n * minutes_per_day - 30, abandoned=1) for n in range(77)]), 0
    )
    files_before = files_by_day(f"{tmp_path}/episodes")

    job.apply_batch(intervals(at(minutes_per_day + 30, abandoned=2)), 1)
    affected_days = [MIDNIGHT.date(), MIDNIGHT.date() + ONE_DAY]
    assert rewritten_days(f"{tmp_path}/episodes", files_before) == affected_days
    assert values(job.episodes(), "abandoned") == [1] * 76 + [3]


def test_batch_retry_after_failed_partition_swap_is_idempotent(
    spark, tmp_path, monkeypatch
):
    job = AbandonEpisodes(spark, str(tmp_path))
    original_move = Storage.move
    job.apply_batch(intervals(at(0, abandoned=1)), 0)

    def move_then_fail(*args):
        original_move(*args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Storage, "move", move_then_fail)
        job.apply_batch(intervals(at(30, abandoned=2)), 1)
    job.apply_batch(intervals(at(30, abandoned=2)), 1)
    assert values(job.episodes(), "interval_rows", "abandoned") == [(2, 3)]


def run_streaming_copy(spark, base_dir):
    writer = Tables(spark, str(base_dir)).interval_stream.writeStream
    writer = writer.format("parquet").option("path", f"{base_dir}/copy")
    batches.await_all(batches.start(writer, f"{base_dir}/checkpoint", every=None))
    return spark.read.parquet(f"{base_dir}/copy")


def test_streaming_partitioned_source_preserves_row_date(spark, tmp_path):
    intervals_df = intervals({}, {"row_date": None, "entered": 2})
    intervals_df.write.partitionBy("row_date").parquet(
        f"{tmp_path}/queue_interval.parquet"
    )
    assert_same_rows(run_streaming_copy(spark, tmp_path), intervals_df)


def test_late_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "queue_interval.parquet"
    input_dir.mkdir()
    for file_number, age in enumerate([timedelta(0), timedelta(days=75)], start=1):
        pq.write_table(
            make_arrow_table(QUEUE_INTERVAL_SCHEMA, [make_interval_row()]),
            input_dir / f"{file_number}.parquet",
        )
        mtime = (datetime.now() - age).timestamp()
        os.utime(input_dir / f"{file_number}.parquet", (mtime, mtime))
        assert run_streaming_copy(spark, tmp_path).count() == file_number


def test_one_failing_query_stops_the_others(spark, awkward_dir, tmp_path):
    stream_df = Tables(spark, awkward_dir).interval_stream
    failing_df = stream_df.selectExpr("assert_true(entered > 1000)")
    queries = [
        batches.start(
            df.writeStream.format("noop"), str(tmp_path / name), every="1 second"
        )
        for name, df in [("healthy", stream_df), ("broken", failing_df)]
    ]
    with pytest.raises(StreamingQueryException):
        batches.await_all(*queries)
    assert not any(query.isActive for query in queries)
