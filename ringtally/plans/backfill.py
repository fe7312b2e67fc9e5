"""Backfill a long history in resumable chunks, so a failure loses only the chunks in progress."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.dates import DateWindow
from ringtally.functions.periods import date_literal
from ringtally.operators.fact import (
    build_fact_from_rollup,
    rollup_reportable,
    source_high_water_mark,
)
from ringtally.rules import RULES, Rules
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.folders import Storage


def backfill_history(
    intervals: DataFrame,
    attributes: DataFrame,
    fact: DailyTable,
    window: DateWindow,
    use_original_client: bool = False,
    *,
    run_name: str = "backfill",
    months_per_piece: int = 3,
    max_pieces: int | None = None,
    max_workers: int = 4,
    after_piece: Callable[[DateWindow], None] | None = None,
    rules: Rules = RULES,
) -> list[DateWindow]:
    """Backfill the pending chunks of a date window and return them. Call again to resume.

    The combined result equals one refresh of the whole window, because every chunk uses the
    definitions in effect on the window's start date. A completion marker is written next to the
    table only after a chunk's rows are written, so an interrupted chunk is rebuilt on resume.

    Args:
        run_name: Chunks completed under this name and these arguments are skipped. Use a new
            name to rebuild the same window.
        max_pieces: Maximum number of chunks to process, for example to fit a maintenance window.
        max_workers: Number of concurrent chunks, so straggler tasks don't leave the cluster idle.
        after_piece: Callback run before each chunk is marked complete, such as to summarise it.
    """
    client_mode = "original" if use_original_client else "derived"
    marker_dir = (
        f"{fact.path}.backfills/{quote(run_name, safe='')}-{window}-{client_mode}"
    )
    storage = Storage(fact.spark, marker_dir)
    completed = set(storage.names(marker_dir))
    pending = [
        chunk for chunk in window.split(months_per_piece) if str(chunk) not in completed
    ]
    pending = pending[:max_pieces]
    if not pending:
        return []

    # Each chunk's date filter is pushed down through this plan, so it scans only its own days.
    fact_rows = build_fact_from_rollup(
        rollup_reportable(intervals, attributes, rules),
        attributes,
        as_of=date_literal(window.start),
        use_original_client=F.lit(use_original_client),
        latest_day=date_literal(
            source_high_water_mark(intervals, window.start).first().latest_day
        ),
        rules=rules,
    )

    @inheritable_thread_target(intervals.sparkSession)
    def backfill_chunk(chunk: DateWindow) -> None:
        fact.replace_date_range(fact_rows, [chunk])
        if after_piece:
            after_piece(chunk)
        storage.create(f"{marker_dir}/{chunk}", b"")

    with ThreadPoolExecutor(max_workers) as pool:
        list(pool.map(backfill_chunk, pending))
    return pending
