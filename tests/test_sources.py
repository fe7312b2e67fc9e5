"""Tests for source readers, working directories and the date-partitioned ``DailyTable``."""

from dataclasses import replace
from datetime import date
from itertools import count, product
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringtally.dates import ALL_TIME, ONE_DAY, DateWindow, dates_to_windows
from ringtally.operators.fact import build_daily_fact
from ringtally.plans.validation import validate_intervals
from ringtally.session import TUNING_SETTINGS, apply_tuning_defaults
from ringtally.sources import scans
from ringtally.sources.csv_files import read_csv, write_csv
from ringtally.sources.daily_table import DailyTable
from ringtally.sources.folders import (
    Storage,
    new_work_folder,
    get_shared_folder,
    write_new,
)
from tests.comparison import assert_same_rows
from tests.tables import (
    DAY,
    attributes,
    make_fact_df,
    files_by_day,
    make_df,
    intervals,
    rewritten_days,
    settings,
    values,
)

SOURCE_SCHEMA = "row_date date, name string, calls long"
DAYS = [DAY + n * ONE_DAY for n in range(4)]
MIDDLE_WINDOW = DateWindow(DAYS[1], DAYS[2])
LONG_WINDOW = DateWindow(DAY, DAY + 900 * ONE_DAY)


def rows(*records: tuple):
    return make_df(SOURCE_SCHEMA, records)


def read_parquet_bytes(directory: Path) -> set[bytes]:
    return {path.read_bytes() for path in directory.rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    table = DailyTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(SOURCE_SCHEMA)
    )
    table.insert_columns(rows(*[(day, "old", 1) for day in DAYS]))
    return table


def test_catalog_scan_selects_columns_case_insensitively_in_schema_order(spark):
    versions_df = attributes({})
    uppercase_columns = [
        F.col(name).alias(name.upper()) for name in reversed(versions_df.columns)
    ]
    scans.stage_table(spark.range(1), "hierarchy")
    scans.stage_table(
        versions_df.select(*uppercase_columns, F.lit(1).alias("SOURCE_SK")), "hierarchy"
    )
    scanned_df = scans.scan_queue_attributes(spark, "table:hierarchy")
    assert (scanned_df.columns, values(scanned_df)) == (
        versions_df.columns,
        values(versions_df),
    )


def test_scan_raises_on_missing_required_column(spark, tmp_path):
    write_new(intervals({}).drop("hold_time"), str(tmp_path / "source"))
    with pytest.raises(scans.MissingColumnsError, match="hold_time"):
        scans.scan_queue_intervals(spark, str(tmp_path / "source"))


def test_fact_can_be_built_from_a_source_without_timestamps(spark):
    scans.stage_table(intervals({}).drop("interval_start", "loaded_at"), "untimed")
    intervals_df = scans.scan_queue_intervals(spark, "table:untimed")
    assert values(
        build_daily_fact(intervals_df, attributes({}), ALL_TIME), "offered"
    ) == [1]


def test_fact_scan_supports_legacy_column_names(spark):
    legacy_df = make_fact_df({"ans_within_20sec": 4}).withColumnRenamed(
        "ans_within_20sec", "20SEC"
    )
    scans.stage_table(legacy_df, "older")
    assert values(scans.scan_daily_fact(spark, "table:older"), "ans_within_20sec") == [
        4
    ]


def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    # Synthetic names that exercise CSV parsing edge cases.
    names = [
        "a\rb",
        "a\r",
        "\r\n",
        '"',
        '""',
        'a",b',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#a",
        " ",
        "",
    ]
    edge_case_df = intervals(
        *[{"ent_client": name, "row_date": None} for name in names]
    )
    intervals_df = scans.Tables(spark, awkward_dir).intervals.union(edge_case_df)
    write_csv(intervals_df, str(tmp_path / "calls"))
    assert_same_rows(
        scans.scan_queue_intervals(spark, f"csv:{tmp_path}/calls"), intervals_df
    )

    boundary_fields_df = make_df(
        "first string, last string", list(product([*names, None], repeat=2))
    )
    write_csv(boundary_fields_df, str(tmp_path / "ends"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "ends"), boundary_fields_df.schema),
        boundary_fields_df,
    )


@pytest.mark.parametrize(
    "text",
    [
        "row_date,client,calls\n2021-03-01,a,1\n",
        "row_date,name,calls\n2021-03-01,a,many\n",
    ],
    ids=["other header", "text for a number"],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "rows.csv").write_text(text)
    with pytest.raises(Exception, match="CSV header does not conform|MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SOURCE_SCHEMA)).collect()


def test_tuning_defaults_do_not_override_explicit_config(spark):
    conf_key = "spark.sql.codegen.maxFields"
    assert spark.conf.get(conf_key) == TUNING_SETTINGS[conf_key]
    with settings({conf_key: "100"}):
        apply_tuning_defaults(spark)
        assert spark.conf.get(conf_key) == "100"


def test_opening_tables_does_not_modify_session_config(spark, empty_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert scans.Tables(session, empty_dir).intervals.columns
    new_work_folder(session, "job")
    assert session.conf.getAll == original_conf


def test_wide_writes_apply_tuning_and_restore_session_config(
    spark, empty_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.maxFields"
    tables = scans.Tables(session, empty_dir)
    original_conf = session.conf.getAll

    def raise_with_conf_value(*_):
        raise ConnectionError(session.conf.get(conf_key))

    monkeypatch.setattr(DataFrameWriter, "parquet", raise_with_conf_value)
    fact_table = DailyTable(session, str(tmp_path), tables.stored_fact.schema)
    with pytest.raises(ConnectionError, match=TUNING_SETTINGS[conf_key]):
        fact_table.replace_date_range(tables.stored_fact, [LONG_WINDOW])
    with pytest.raises(ConnectionError, match=TUNING_SETTINGS[conf_key]):
        validate_intervals(tables.intervals, str(tmp_path))
    assert session.conf.getAll == original_conf


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_work_folder(spark, "job")
    second_path = new_work_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_unwritten_table_is_empty(spark, tmp_path):
    df = DailyTable(
        spark, str(tmp_path / "none"), StructType.fromDDL(SOURCE_SCHEMA)
    ).read()
    assert (df.dtypes, df.count()) == (rows().dtypes, 0)


def test_replace_clears_partitions_without_new_rows_only_within_window(table, tmp_path):
    original_files = files_by_day(table.path)
    original_contents = read_parquet_bytes(tmp_path)
    new_df = rows((DAYS[1], "new", 2), (DAYS[3], "outside", 3), (None, "undated", 4))
    expected = [(DAYS[0], "old", 1), (DAYS[1], "new", 2), (DAYS[3], "old", 1)]
    for _ in range(2):
        table.replace_date_range(new_df, [MIDDLE_WINDOW])
        assert values(table.read()) == expected
    assert rewritten_days(table.path, original_files) == DAYS[1:3]
    assert original_contents <= read_parquet_bytes(tmp_path)


def test_delete_removes_only_rows_in_window(table):
    table.delete_date_range(MIDDLE_WINDOW)
    assert values(table.read(), "row_date") == [DAYS[0], DAYS[3]]
    table.delete_date_range(ALL_TIME)
    assert values(table.read()) == []


def test_update_uses_original_values_and_affects_only_rows_in_window(table):
    assignments = {"name": F.col("calls").cast("string"), "calls": F.length("name")}
    table.update_date_range(MIDDLE_WINDOW, assignments)
    assert [row[1:] for row in values(table.read())] == [
        ("old", 1),
        ("1", 3),
        ("1", 3),
        ("old", 1),
    ]
    for column in ("row_date", "misspelt"):
        with pytest.raises(ValueError):
            table.update_date_range(MIDDLE_WINDOW, {column: F.lit(DAY)})


def test_insert_maps_columns_by_position_and_preserves_existing_rows(table):
    table.insert_columns(
        make_df("total int, day date", [(9, DAY)]), ["calls", "row_date"]
    )
    assert values(table.read([DateWindow(DAY, DAY)])) == [
        (DAY, None, 9),
        (DAY, "old", 1),
    ]


def test_failed_write_leaves_table_unchanged(table):
    original_rows = values(table.read())
    with pytest.raises(PySparkException, match="row_date must not be null"):
        table.insert_columns(rows((DAY, "fine", 1), (None, "undated", 1)))
    assert values(table.read()) == original_rows


@pytest.mark.parametrize("finished_moves", [0, 1, 2])
def test_interrupted_replace_recovers_on_retry(table, monkeypatch, finished_moves):
    new_df = rows((DAYS[1], "new", 2))
    original_move = Storage.move
    move_counter = count()

    def move_or_fail(*args):
        if next(move_counter) >= finished_moves:
            raise ConnectionError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Storage, "move", move_or_fail)
        table.replace_date_range(new_df, [MIDDLE_WINDOW])
    assert len(values(table.read(dates_to_windows([DAYS[1]])))) <= 1

    table.replace_date_range(new_df, [MIDDLE_WINDOW])
    assert values(table.read(), "name") == ["new", "old", "old"]


def test_changes_are_visible_to_external_readers_and_sql(spark, table):
    catalog_table = replace(table, name="named_calls")
    operations = [
        lambda: catalog_table.replace_date_range(
            rows((DAYS[1], "new", 2)), [MIDDLE_WINDOW]
        ),
        lambda: catalog_table.update_date_range(MIDDLE_WINDOW, {"calls": F.lit(3)}),
        lambda: catalog_table.delete_date_range(DateWindow(DAYS[0], DAYS[0])),
        lambda: catalog_table.insert_columns(rows((DAYS[2], "added", 4))),
    ]
    for operation, expected_calls in zip(
        operations, [[1, 1, 2], [1, 1, 3], [1, 3], [1, 3, 4]]
    ):
        operation()
        assert values(table.read(), "calls") == expected_calls
        for df in (spark.read.parquet(table.path), spark.table("named_calls")):
            assert values(df, *table.schema.names) == values(table.read())
        duckdb_query = f"SELECT row_date, name, calls FROM '{table.path}/**/*.parquet' ORDER BY ALL"
        assert duckdb.sql(duckdb_query).fetchall() == values(table.read())


def test_read_scans_only_requested_partitions_after_repeated_writes(table):
    for calls in range(3):
        table.replace_date_range(rows((DAYS[2], "new", calls)), [MIDDLE_WINDOW])
    (input_file,) = table.read([MIDDLE_WINDOW]).inputFiles()
    assert f"/table/row_date={DAYS[2]}/" in input_file


def test_skewed_partition_is_split_across_tasks(spark, table):
    row_date = F.when(F.col("id") % 3 == 0, F.lit(DAY)).otherwise(
        F.date_add(F.lit(DAY), "offset")
    )
    skewed_df = spark.range(3000).withColumn("offset", (F.col("id") % 20).cast("int"))
    skewed_df = skewed_df.select(row_date, F.col("id").cast("string"), "id").toDF(
        *table.schema.names
    )
    replace(table, sort_columns=("name",)).replace_date_range(skewed_df, [ALL_TIME])
    assert len(table.read(dates_to_windows([DAY])).inputFiles()) > 1


def test_long_window_replace_evaluates_input_once(spark, table):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def track_evaluation(value):
        evaluation_count.add(1)
        return value

    row_date = F.date_add(F.lit(DAY), (F.col("id") % 20).cast("int"))
    new_df = spark.range(0, 100, 1, 2).select(
        row_date, F.lit("new"), track_evaluation("id")
    )
    table.replace_date_range(new_df.toDF(*table.schema.names), [LONG_WINDOW])
    assert evaluation_count.value == 100
    assert values(table.read(), "calls") == list(range(100))


def test_skewed_partition_in_long_window_is_split_across_tasks(spark, table):
    skewed_df = spark.range(0, 8000, 1, 8).select(
        F.lit(DAY), F.col("id").cast("string"), "id"
    )
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        table.replace_date_range(skewed_df.toDF(*table.schema.names), [LONG_WINDOW])
    assert len(table.read().inputFiles()) > 1
    assert table.read().count() == 8000


def test_replaces_hundreds_of_noncontiguous_partitions_in_one_load(table):
    dates = [date(2018, 1, 1) + n * ONE_DAY for n in range(1000)]
    table.replace_date_range(rows(*[(day, "old", 1) for day in dates]), [ALL_TIME])
    table.replace_date_range(
        rows(*[(day, "new", 1) for day in dates]), dates_to_windows(dates[::2])
    )
    assert [name for _, name, _ in values(table.read())] == ["new", "old"] * 500
