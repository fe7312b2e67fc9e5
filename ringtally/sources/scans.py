"""Readers that load the input tables and enforce their declared schemas.

A source is a Parquet path on any file system that Spark can reach, ``table:NAME`` for a table or
view in the session catalog, or ``csv:PATH`` for CSV files with exactly the declared columns.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringtally.sources import schemas
from ringtally.sources.csv_files import read_csv
from ringtally.sources.folders import Storage

# Maximum files per micro-batch, so a failure during a backlog reprocesses only one batch.
FILES_PER_BATCH = 10_000

# By default Spark skips files over a week older than the latest, even if they have just arrived.
MAX_FILE_AGE = "36500d"


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema. Names are case-insensitive.

    Missing columns raise an error, since reading them as null would silently null derived measures.
    """
    input_columns = {name.lower() for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in input_columns]
    if missing:
        raise MissingColumnsError(
            f"the table lacks declared columns: {', '.join(missing)}"
        )
    return df.to(schema)


def _read_source(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    source_type, _, location = source.partition(":")
    if source_type == "table":
        return spark.table(location)
    if source_type == "csv":
        return read_csv(spark, location, schema)
    return spark.read.parquet(source)


def scan(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a source and conform it to the schema."""
    return conform_to_schema(_read_source(spark, source, schema), schema)


def scan_queue_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Read call counters per queue, combination of call attributes and half hour.

    The two timestamp columns are optional. Without them, only jobs and reports that use them fail.
    """
    df = _read_source(spark, source, schemas.QUEUE_INTERVAL_SCHEMA)
    missing = set(schemas.INTERVAL_TIMES) - {name.lower() for name in df.columns}
    return conform_to_schema(
        df,
        StructType([f for f in schemas.QUEUE_INTERVAL_SCHEMA if f.name not in missing]),
    )


def scan_daily_fact(spark: SparkSession, source: str) -> DataFrame:
    """Read an existing daily fact table, renaming legacy wait columns such as ``10Sec``."""
    df = _read_source(spark, source, schemas.DAILY_FACT_SCHEMA)
    return conform_to_schema(
        df.withColumnsRenamed(schemas.WAIT_COLUMN_RENAMES), schemas.DAILY_FACT_SCHEMA
    )


def scan_queue_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Read the queue hierarchy history, which is duplicated per source system."""
    return scan(spark, source, schemas.QUEUE_ATTRIBUTES_SCHEMA)


def stream_queue_intervals(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream interval rows from Parquet files that arrive in a directory or match a glob."""
    if Storage(spark, path).is_file(path):
        # The file source only accepts a single file as a glob, so wrap the name in braces.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    reader = spark.readStream.schema(schemas.QUEUE_INTERVAL_SCHEMA)
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
    return conform_to_schema(reader.parquet(path), schemas.QUEUE_INTERVAL_SCHEMA)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class Tables:
    """The input tables in a directory, each a Parquet file or dataset named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def intervals(self) -> DataFrame:
        """Half-hourly call counters."""
        return scan_queue_intervals(self.spark, self.path("queue_interval"))

    @property
    def attributes(self) -> DataFrame:
        """The queue hierarchy and its history."""
        return scan_queue_attributes(self.spark, self.path("queue_attributes"))

    @property
    def stored_fact(self) -> DataFrame:
        """The daily fact table written by previous loads."""
        return scan_daily_fact(self.spark, self.path("stored_fact"))

    @property
    def changes(self) -> DataFrame:
        """Pending changes to the queue hierarchy."""
        return scan(
            self.spark, self.path("queue_changes"), schemas.QUEUE_CHANGES_SCHEMA
        )

    @property
    def requests(self) -> DataFrame:
        """Pending refresh requests."""
        return scan(
            self.spark, self.path("refresh_requests"), schemas.REFRESH_REQUESTS_SCHEMA
        )

    @property
    def thresholds(self) -> DataFrame:
        """The configured service threshold for each queue."""
        return scan(
            self.spark, self.path("queue_thresholds"), schemas.QUEUE_THRESHOLDS_SCHEMA
        )

    @property
    def interval_stream(self) -> DataFrame:
        """Half-hourly call counters as a stream."""
        return stream_queue_intervals(self.spark, self.path("queue_interval"))

    def path(self, table: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{table}.parquet"
