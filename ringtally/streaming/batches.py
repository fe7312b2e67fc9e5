"""Shared streaming helpers for running queries and applying micro-batches exactly once."""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ringtally.dates import dates_to_windows
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.folders import Storage
from ringtally.sources.scans import conform_to_schema

COMPLETION_MARKER = "_COMPLETE"


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``5 minutes``.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached_with_days(batch: DataFrame) -> Iterator[list[date]]:
    """Cache a micro-batch within the ``with`` block and yield its distinct ``day`` values."""
    batch.persist()
    try:
        yield [row.day for row in batch.select("day").distinct().collect()]
    finally:
        batch.unpersist()


def apply_batch_idempotently(
    table: DailyTable,
    batch_id: int,
    compute_changes: Callable[[], tuple[DataFrame, Collection[date]]],
) -> None:
    """Overwrite date partitions using the rows and days returned by ``compute_changes``.

    Spark replays the last micro-batch after a failure, when it may already be partly or fully
    applied. The result is therefore staged first, and a replay only rewrites the staged result.
    """
    batch_dir = f"{table.path}.batches/{batch_id}"
    date_column = table.date_column
    storage = Storage(table.spark, batch_dir)
    attempt_paths = (f"{batch_dir}/{name}" for name in storage.names(batch_dir))
    staging_path = next(
        (
            path
            for path in attempt_paths
            if storage.exists(f"{path}/{COMPLETION_MARKER}")
        ),
        None,
    )
    if staging_path is None:
        df, days = compute_changes()
        # Add a marker row for each overwritten day, since it may have no data rows.
        days_array = F.from_json(
            F.lit(json.dumps([str(day) for day in days])), "array<date>"
        )
        markers = table.spark.range(1).select(
            F.explode(days_array).alias(date_column), F.lit(True).alias("mark")
        )
        staging_path = f"{batch_dir}/{uuid.uuid4().hex}"
        df = conform_to_schema(df, table.schema)
        df.unionByName(markers, allowMissingColumns=True).write.parquet(staging_path)
        storage.create(f"{staging_path}/{COMPLETION_MARKER}", b"")
    staged_df = table.spark.read.parquet(staging_path)
    days = [
        row[date_column]
        for row in staged_df.filter("mark").select(date_column).collect()
    ]
    table.replace_date_range(staged_df.filter(F.isnull("mark")), dates_to_windows(days))
