"""A plain Parquet table, partitioned by date, that supports partition overwrites.

Any tool that reads ``TABLE/row_date=.../*.parquet`` sees exactly the current rows. As in Spark's
dynamic partition overwrite, new partitions are written to a staging directory and then renamed
into place. Unlike Spark, this also clears partitions that receive no new rows, and it deletes no
files: replaced partitions are backed up in ``TABLE.writes/<id>/replaced``.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringtally.dates import ALL_TIME, DateWindow
from ringtally.functions.periods import in_date_windows
from ringtally.session import TUNING_SETTINGS, tuned
from ringtally.sources.folders import Storage, empty_dataframe
from ringtally.sources.scans import conform_to_schema

# Each date partition needs a file however few rows it has, so even small writes should use all cores.
MULTI_DAY_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


@dataclass(frozen=True)
class DailyTable:
    """A date-partitioned table at ``path``, which reads as empty until it is first written.

    Overwrites of different partitions may run concurrently. Rows within a partition are sorted by
    ``sort_columns``, which greatly improves compression. If ``name`` is set, every write also syncs
    an external table of that name in the session catalog.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str = "row_date"
    sort_columns: tuple[str, ...] = ()
    name: str | None = None

    def days(self, windows: Sequence[DateWindow] = (ALL_TIME,)) -> list[date]:
        """Return the partition dates within the windows, using a single directory listing."""
        partition_dates = self._days_in(self.path)
        return [
            day for day in partition_dates if any(day in window for window in windows)
        ]

    def read(self, windows: Sequence[DateWindow] = (ALL_TIME,)) -> DataFrame:
        """Read the rows within the windows, without listing or opening other partitions."""
        partition_paths = [self._folder(self.path, day) for day in self.days(windows)]
        if not partition_paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).to(self.schema)

    def replace_date_range(self, df: DataFrame, windows: Sequence[DateWindow]) -> None:
        """Overwrite the partitions within the windows with ``df``, leaving all others unchanged.

        Partitions with no new rows are cleared, and rows outside the windows are ignored. All rows
        are staged before the table is modified, so ``df`` may be derived from the table itself.
        """
        if not windows:
            return
        work_dir = f"{self.path}.writes/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging_dir = f"{work_dir}/staged"
        backup_dir = f"{work_dir}/replaced"
        self._append(
            df.filter(in_date_windows(windows, self.date_column)),
            staging_dir,
            sum(map(len, windows)),
        )

        storage = Storage(self.spark, self.path)
        existing_days = set(self.days(windows))
        staged_days = set(self._days_in(staging_dir))
        storage.make_folders(self.path, backup_dir)
        for day in sorted(existing_days | staged_days):
            if day in existing_days:
                storage.move(
                    self._folder(self.path, day), self._folder(backup_dir, day)
                )
            if day in staged_days:
                storage.move(
                    self._folder(staging_dir, day), self._folder(self.path, day)
                )
        self._update_catalog()

    def delete_date_range(self, window: DateWindow) -> None:
        """Delete all rows within the window."""
        self.replace_date_range(empty_dataframe(self.spark, self.schema), [window])

    def update_date_range(
        self, window: DateWindow, assignments: Mapping[str, Column]
    ) -> None:
        """Update columns within the window. All expressions use the pre-update values."""
        self._require_known(assignments)
        if self.date_column in assignments:
            raise ValueError("an update cannot move rows to another day")
        self.replace_date_range(
            self.read([window]).withColumns(dict(assignments)), [window]
        )

    def insert_columns(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append rows to the table, filling omitted columns with null.

        ``columns`` maps input columns to table columns by position. If it is omitted, columns are
        matched by name. A null date in any row fails the whole insert.
        """
        renamed_df = df if columns is None else df.toDF(*columns)
        self._require_known(renamed_df.columns)
        padded_df = renamed_df.unionByName(
            empty_dataframe(self.spark, self.schema), allowMissingColumns=True
        )
        day = F.coalesce(
            self.date_column, F.raise_error(f"{self.date_column} must not be null")
        )
        self._append(
            padded_df.withColumn(self.date_column, day), self.path, len(ALL_TIME)
        )
        self._update_catalog()

    def _append(self, df: DataFrame, path: str, num_days: int) -> None:
        """Repartition and append, so skewed dates span several tasks and no task opens many files.

        Rebalancing by date computes the rows once and sizes tasks by bytes. Range partitioning
        samples the data, which runs the last stage twice, so it is only used for writes with no
        date bounds, such as imports.
        """
        df = conform_to_schema(df, self.schema)
        sort_keys = (self.date_column, *self.sort_columns)
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if num_days >= len(ALL_TIME):
            df = df.repartitionByRange(num_partitions, *sort_keys)
        else:
            df = df.hint("rebalance", self.date_column)
        writer = df.sortWithinPartitions(*sort_keys).write.partitionBy(self.date_column)
        with tuned(
            self.spark,
            (
                TUNING_SETTINGS | MULTI_DAY_WRITE_SETTINGS
                if num_days > num_partitions
                else TUNING_SETTINGS
            ),
        ):
            writer.mode("append").parquet(path)

    def _update_catalog(self) -> None:
        if self.name:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()})"
                f" USING parquet PARTITIONED BY (`{self.date_column}`) LOCATION :path",
                {
                    "name": self.name,
                    "path": Storage(self.spark, self.path).uri(self.path),
                },
            )
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": self.name}
            )

    def _folder(self, table_path: str, day: date) -> str:
        return f"{table_path}/{self.date_column}={day}"

    def _days_in(self, table_path: str) -> list[date]:
        specs = (
            name.partition("=")
            for name in Storage(self.spark, table_path).names(table_path)
        )
        days = (
            day
            for column, _, day in specs
            if column == self.date_column and day[0].isdigit()
        )
        return sorted(map(date.fromisoformat, days))

    def _require_known(self, columns: Sequence[str] | Mapping[str, Column]) -> None:
        unknown = [name for name in columns if name not in self.schema.names]
        if unknown:
            raise ValueError(f"the table has no such columns: {', '.join(unknown)}")
