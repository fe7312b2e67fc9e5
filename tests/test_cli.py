"""Tests for the CLI, covering import, routine jobs and export."""

from datetime import date

import pytest

from ringtally.catalog import all_queries
from ringtally.cli import main
from ringtally.plans.refresh import Mart
from ringtally.sources.scans import scan_daily_fact
from ringtally.streaming.episodes import AbandonEpisodes
from tests.comparison import assert_same_rows
from tests.tables import values


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    options = {
        "--intervals": f"{awkward_dir}/queue_interval.parquet",
        "--attributes": f"{awkward_dir}/queue_attributes.parquet",
        "--requests": f"{awkward_dir}/refresh_requests.parquet",
        "--changes": f"{awkward_dir}/queue_changes.parquet",
        "--fact": f"{awkward_dir}/stored_fact.parquet",
        "--mart": str(tmp_path / "mart"),
        "--output": str(tmp_path / "output"),
    }

    def run_command(command: str) -> str:
        main(
            [
                f"{arg}={options[arg]}" if arg in options else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())


def test_reversed_window_is_rejected_before_writing(run, tmp_path):
    with pytest.raises(SystemExit):
        run("refresh 2020-01-02..2020-01-01 --intervals --attributes --mart")
    assert list(tmp_path.iterdir()) == []


def test_query_prints_or_saves_result(spark, run, awkward_dir, tmp_path):
    assert "excepted" in run(f"query reportable_queues {awkward_dir}")
    run(f"query lob_dimension {awkward_dir} --save {tmp_path}/saved")
    saved_df = spark.read.parquet(f"{tmp_path}/saved")
    assert_same_rows(saved_df, all_queries()["lob_dimension"](spark, awkward_dir))


def test_mart_is_imported_corrected_refreshed_and_exported(spark, run, tmp_path):
    run("import 2019-12-31..2020-01-02 --fact --mart")
    run("scrub-clients 2020-01-02 --mart")
    run("restate-lob 2020-01-02 --attributes --mart")
    assert "fact rows" in run(
        "refresh 1/1/2020 --intervals --attributes --mart --original-client"
    )
    run("delete 2019-12-31 --mart --serve-as served")
    assert spark.table("served_summary").count() > 0

    run("export 2020-01-01..2020-12-31 --mart --output")
    fact = Mart(spark, f"{tmp_path}/mart").fact.read()
    assert set(values(fact, "row_date")) == {date(2020, 1, 1), date(2020, 1, 2)}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/daily_fact").select(fact.columns), fact
    )

    run("hand-over 2020-01-01..2020-12-31 --mart --output")
    assert_same_rows(scan_daily_fact(spark, f"{tmp_path}/output/rows"), fact)


@pytest.mark.parametrize(
    "command, report",
    [
        (
            "backfill 1/1/2020..12/31/2020 --intervals --attributes --mart --max-pieces 1",
            "built 1",
        ),
        ("late-days --intervals --attributes --mart", "refreshed 52 days"),
        ("replay --requests --intervals --attributes --mart", "requests rejected"),
        (
            "gated-load 1/1/2020..1/9/2020 --intervals --attributes --mart",
            "days no_source",
        ),
        ("propagate-edits --attributes --changes --mart --output", "rewrote 0 days"),
        ("validate --intervals --output", "quarantined"),
        ("merge-changes --attributes --changes --output", "versions written"),
    ],
)
def test_job_prints_run_summary(run, command, report):
    assert report in run(command)


def test_follow_output_is_exported_as_csv(spark, run, tmp_path):
    run("follow --intervals --attributes --mart --original-client")
    run("export 2022-07-01 --mart --output --csv")
    exported_df = scan_daily_fact(spark, f"csv:{tmp_path}/output/daily_fact")
    assert exported_df.count() > 0
    stored_df = Mart(spark, f"{tmp_path}/mart").fact.read()
    assert_same_rows(exported_df, stored_df.filter("row_date = '2022-07-01'"))


def test_streams_process_available_data(spark, run, tmp_path):
    run("stream --intervals --attributes --output")
    assert AbandonEpisodes(spark, f"{tmp_path}/output/episodes").episodes().count() > 0
