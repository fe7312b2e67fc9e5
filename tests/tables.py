"""Building small tables for tests. Columns that a row does not mention are null."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from ringtally.sources import schemas

SCHEMAS = {
    "queue_interval": schemas.QUEUE_INTERVAL_SCHEMA,
    "queue_attributes": StructType(
        [*schemas.QUEUE_ATTRIBUTES_SCHEMA, *schemas.fields(LongType(), "source_sk")]
    ),
    "stored_fact": schemas.DAILY_FACT_SCHEMA,
    "queue_changes": schemas.QUEUE_CHANGES_SCHEMA,
    "refresh_requests": schemas.REFRESH_REQUESTS_SCHEMA,
    "queue_thresholds": schemas.QUEUE_THRESHOLDS_SCHEMA,
}

DAY = date(2021, 3, 1)
QUEUE = "VQ_North_General_ENG"


def make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    """The rows as an Arrow table. A misspelt column name fails."""
    assert all(row.keys() <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(schema: StructType | str, rows: Sequence[dict | tuple]) -> DataFrame:
    """A DataFrame in the running session, from rows given by name or by position."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    named = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, named), schema
    )


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all input tables. Those without given rows are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_interval_row(**overrides: object) -> dict:
    """An interval row with one answered call."""
    return {
        **dict.fromkeys(schemas.COUNTERS, 0),
        "row_date": DAY,
        "vq_name": QUEUE,
        "entered": 1,
        "accepted": 1,
        "interval_start": datetime(2021, 3, 1, 9),
        "loaded_at": datetime(2021, 3, 1, 10),
        **overrides,
    }


def intervals(*rows: dict) -> DataFrame:
    """Interval rows, each given by how it differs from :func:`interval`."""
    return make_df(
        schemas.QUEUE_INTERVAL_SCHEMA, [make_interval_row(**row) for row in rows]
    )


def attributes(*rows: dict) -> DataFrame:
    """Queue versions, each given by how it differs from an open, eligible specialty version."""
    usual = {
        "vq_name": QUEUE,
        "level_1": "Rx Specialty",
        "level_2": "Front Line",
        "level_3": "Tier One",
        "row_effective_dt": date(2021, 1, 1),
        "row_expiration_dt": date(2099, 12, 31),
        "included_in_executive_reporting": 1,
    }
    return make_df(schemas.QUEUE_ATTRIBUTES_SCHEMA, [{**usual, **row} for row in rows])


def make_fact_df(*rows: dict) -> DataFrame:
    """Fact rows, each given by how it differs from one with a single offered call."""
    usual = {
        "metrictype": "vq_call_metrics",
        "row_date": DAY,
        "vq_name": QUEUE,
        "offered": 1,
    }
    return make_df(schemas.DAILY_FACT_SCHEMA, [{**usual, **row} for row in rows])


def values(rows: DataFrame, *columns: Column | str) -> list:
    """The rows as sorted tuples, nulls first; of a single column, just its values."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


@contextmanager
def settings(changes: dict[str, str]) -> Iterator[None]:
    """Run a block with other session settings."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in changes}
    for name, value in changes.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def files_by_day(table_path: str) -> dict[date, set[str]]:
    """The names of a daily table's files, which change whenever a day is rewritten."""
    return {
        date.fromisoformat(folder.name.partition("=")[2]): {
            file.name for file in folder.iterdir()
        }
        for folder in Path(table_path).glob("*=*")
    }


def rewritten_days(table_path: str, before: dict[date, set[str]]) -> list[date]:
    """The days that have been added, rewritten or cleared since ``files_by_day`` gave this."""
    after = files_by_day(table_path)
    return sorted(day for day in before | after if before.get(day) != after.get(day))
