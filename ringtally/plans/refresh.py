"""Rebuild a date window of the fact table from the sources, then refresh its summary."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringtally.dates import DateWindow
from ringtally.operators.fact import build_daily_fact
from ringtally.operators.rollup import daily_summary
from ringtally.rules import RULES, Rules
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.folders import empty_dataframe
from ringtally.sources.schemas import DAILY_FACT_SCHEMA, DAILY_SUMMARY_SCHEMA

logger = logging.getLogger(__name__)


def log_progress(table: str, label: str) -> None:
    """Log a completed table write."""
    logger.info("%s: %s written", label, table)


@dataclass(frozen=True)
class Mart:
    """Data mart containing the daily fact and summary tables, stored under ``path``.

    ``on_written`` is called after each write with ``fact`` or ``summary`` and the job label.
    If ``name`` is set, the tables are available in SQL as ``NAME_fact`` and ``NAME_summary``.
    """

    spark: SparkSession
    path: str
    on_written: Callable[[str, str], None] = log_progress
    name: str | None = None

    @property
    def fact(self) -> DailyTable:
        """Fact table of calls by day, queue and combination of call attributes."""
        return self._table("fact", DAILY_FACT_SCHEMA, "vq_name", "ent_client")

    @property
    def summary(self) -> DailyTable:
        """Summary table of calls by day, line of business and client."""
        return self._table("summary", DAILY_SUMMARY_SCHEMA, "lob", "ent_client")

    def publish(
        self, fact_rows: DataFrame, windows: Sequence[DateWindow], label: str
    ) -> None:
        """Overwrite the date windows in the fact table, then in the summary.

        If the job fails between the two writes, the summary is stale until the job is rerun.
        """
        self.fact.replace_date_range(fact_rows, windows)
        self.on_written("fact", label)
        self.summarise(windows, label)

    def summarise(self, windows: Sequence[DateWindow], label: str) -> None:
        """Rebuild the summary for the given date windows from the stored fact table."""
        refresh_daily_summary(self.fact.read(windows), self.summary, windows)
        self.on_written("summary", label)

    def delete(self, window: DateWindow) -> None:
        """Delete a date window from both tables."""
        self.publish(empty_dataframe(self.spark, DAILY_FACT_SCHEMA), [window], "delete")

    def _table(self, kind: str, schema: StructType, *sort_columns: str) -> DailyTable:
        path = f"{self.path}/daily_{kind}"
        name = self.name and f"{self.name}_{kind}"
        return DailyTable(
            self.spark, path, schema, sort_columns=sort_columns, name=name
        )


def refresh_daily_summary(
    fact: DataFrame, summary: DailyTable, windows: Sequence[DateWindow]
) -> None:
    """Overwrite the date windows in the summary. Days with no fact rows are cleared."""
    summary.replace_date_range(daily_summary(fact), windows)


def refresh_window(
    intervals: DataFrame,
    attributes: DataFrame,
    mart: Mart,
    window: DateWindow,
    use_original_client: bool = False,
    rules: Rules = RULES,
) -> None:
    """Rebuild one date window of the fact and summary tables from the sources.

    The refresh is idempotent and does not depend on the window's existing data. To recover from
    any failure, rerun it with the same arguments.
    """
    fact_rows = build_daily_fact(
        intervals, attributes, window, use_original_client, rules
    )
    mart.publish(fact_rows, [window], "refresh")
