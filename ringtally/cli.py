"""Run the contact-centre jobs and queries.

A SOURCE is a Parquet path, csv:PATH or table:NAME. A window is START..END or a single day, with
dates written as 2020-05-24 or 5/24/2020.
"""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringtally.catalog import all_queries
from ringtally.dates import DateWindow
from ringtally.plans import (
    backfill,
    export,
    gated_load,
    late_days,
    propagation,
    queue_history,
    refresh,
    replay,
    restate,
    validation,
)
from ringtally.plans.refresh import Mart
from ringtally.session import build_session
from ringtally.sources import scans, schemas
from ringtally.sources.csv_files import write_csv
from ringtally.sources.folders import write_new
from ringtally.streaming.alerts import AbandonAlerts
from ringtally.streaming.batches import await_all
from ringtally.streaming.daily_fact import start_fact_refresh
from ringtally.streaming.episodes import AbandonEpisodes
from ringtally.streaming.lob_hourly import HourlyTotals


def _parse_window(text: str) -> DateWindow:
    try:
        return DateWindow.parse(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


ARGUMENTS = {
    "window": {"type": _parse_window, "help": "START..END, both included"},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "a query shown by 'list'",
    },
    "data_dir": {"help": "folder with the input tables, each as NAME.parquet"},
    "--intervals": {
        "required": True,
        "metavar": "SOURCE",
        "help": "half-hourly queue counters",
    },
    "--attributes": {
        "required": True,
        "metavar": "SOURCE",
        "help": "the queue hierarchy",
    },
    "--requests": {
        "required": True,
        "metavar": "SOURCE",
        "help": "waiting refresh requests",
    },
    "--changes": {
        "required": True,
        "metavar": "SOURCE",
        "help": "waiting hierarchy edits",
    },
    "--fact": {"required": True, "metavar": "SOURCE", "help": "an existing daily fact"},
    "--mart": {
        "required": True,
        "metavar": "PATH",
        "help": "folder of the fact and summary",
    },
    "--output": {"required": True, "metavar": "PATH", "help": "folder to write to"},
    "--save": {"metavar": "PATH", "help": "write all rows to this new folder"},
    "--original-client": {
        "action": "store_true",
        "help": "report by the client on the call",
    },
    "--csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
    "--serve-as": {
        "metavar": "NAME",
        "help": "keep NAME_fact and NAME_summary in the catalog",
    },
    "--like-refresh": {
        "action": "store_true",
        "help": "classify exactly as a refresh does",
    },
    "--limit": {
        "type": float,
        "default": 5,
        "help": "percent of a day's rows that may be bad",
    },
    "--run-name": {"default": "backfill", "help": "use the same name again to resume"},
    "--max-pieces": {
        "type": int,
        "metavar": "N",
        "help": "stop after this many quarters",
    },
    "--every": {
        "metavar": "TIME",
        "help": "such as '5 minutes'; without it, stop when caught up",
    },
}

Handler = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        implied_arguments = ("--serve-as",) if "--mart" in arguments else ()
        COMMANDS[name] = (handler, arguments + implied_arguments)
        return handler

    return register


def _open_mart(spark: SparkSession, args: Namespace) -> Mart:
    return Mart(spark, args.mart, name=args.serve_as)


def _read_sources(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    intervals = scans.scan_queue_intervals(spark, args.intervals)
    return intervals, scans.scan_queue_attributes(spark, args.attributes)


@_command(
    "refresh", "window", "--intervals", "--attributes", "--mart", "--original-client"
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact and summary tables for a date window."""
    mart = _open_mart(spark, args)
    refresh.refresh_window(
        *_read_sources(spark, args), mart, args.window, args.original_client
    )
    print(f"refreshed {args.window}: {mart.fact.read([args.window]).count()} fact rows")


@_command(
    "gated-load",
    "window",
    "--intervals",
    "--attributes",
    "--mart",
    "--original-client",
    "--limit",
)
def _load_with_quality_gate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid intervals and rebuild the days in a window that pass the quality gate."""
    load_args = *_read_sources(spark, args), _open_mart(spark, args), args.window
    statuses = gated_load.gated_load(*load_args, args.original_client, args.limit)
    for status, day_count in sorted(statuses.groupBy("status").count().collect()):
        print(f"{day_count} days {status}")


@_command("late-days", "--intervals", "--attributes", "--mart", "--original-client")
def _refresh_late_arrivals(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the days that have received new rows since this command last ran."""
    mart = _open_mart(spark, args)
    days = late_days.refresh_late_days(
        *_read_sources(spark, args), mart, args.original_client
    )
    print(f"refreshed {len(days)} days")


@_command("replay", "--requests", "--intervals", "--attributes", "--mart")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Process a backlog of refresh requests."""
    mart = _open_mart(spark, args)
    requests = scans.scan(spark, args.requests, schemas.REFRESH_REQUESTS_SCHEMA)
    day_count = replay.replay_refresh_requests(
        requests, *_read_sources(spark, args), mart
    ).count()
    print(
        f"refreshed {day_count} days; {replay.rejected_requests(mart).count()} requests rejected"
    )


@_command(
    "backfill",
    "window",
    "--intervals",
    "--attributes",
    "--mart",
    "--original-client",
    "--run-name",
    "--max-pieces",
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the fact and summary tables for a date window in resumable quarterly chunks."""
    mart = _open_mart(spark, args)
    built_chunks = backfill.backfill_history(
        *_read_sources(spark, args),
        mart.fact,
        args.window,
        args.original_client,
        run_name=args.run_name,
        max_pieces=args.max_pieces,
        after_piece=lambda chunk: mart.summarise([chunk], args.run_name),
    )
    print(f"built {len(built_chunks)} pieces")


@_command("restate-lob", "window", "--attributes", "--mart", "--like-refresh")
def _restate_lob(spark: SparkSession, args: Namespace) -> None:
    """Recompute the stored lines of business from the hierarchy for a date window."""
    attributes = scans.scan_queue_attributes(spark, args.attributes)
    restate.restate_lob(
        attributes, _open_mart(spark, args), args.window, like_refresh=args.like_refresh
    )


@_command("scrub-clients", "window", "--mart")
def _scrub_clients(spark: SparkSession, args: Namespace) -> None:
    """Remove unwanted characters from the stored client names in a date window."""
    restate.scrub_stored_clients(_open_mart(spark, args), args.window)


@_command("import", "window", "--fact", "--mart")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a date window of the mart with rows from an existing fact table."""
    fact = scans.scan_daily_fact(spark, args.fact)
    _open_mart(spark, args).publish(fact, [args.window], "import")


@_command("delete", "window", "--mart")
def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the fact and summary rows in a date window."""
    _open_mart(spark, args).delete(args.window)


@_command("export", "window", "--mart", "--output", "--csv")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a date window of the fact and summary tables to a new directory as Parquet or CSV."""
    mart = _open_mart(spark, args)
    for name, table in {"daily_fact": mart.fact, "daily_summary": mart.summary}.items():
        write = write_csv if args.csv else write_new
        write(table.read([args.window]), f"{args.output}/{name}")


@_command("hand-over", "window", "--mart", "--output")
def _export_to_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Export a date window of the fact table with warehouse column names and control totals."""
    export.export_target_layout(
        _open_mart(spark, args).fact.read([args.window]), args.output
    )


@_command("validate", "--intervals", "--output")
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split the intervals into valid and quarantined rows."""
    intervals = scans.scan_queue_intervals(spark, args.intervals)
    valid_rows, quarantined_rows = validation.validate_intervals(intervals, args.output)
    print(f"{valid_rows.count()} rows passed, {quarantined_rows.count()} quarantined")


@_command("merge-changes", "--attributes", "--changes", "--output")
def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge pending changes into the queue history and write the result."""
    attributes = scans.scan_queue_attributes(spark, args.attributes)
    changes = scans.scan(spark, args.changes, schemas.QUEUE_CHANGES_SCHEMA)
    history = queue_history.merge_queue_changes(attributes, changes, args.output)
    print(f"{history.count()} versions written")


@_command("propagate-edits", "--attributes", "--changes", "--mart", "--output")
def _propagate_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge pending hierarchy changes and reclassify the affected stored rows."""
    attributes = scans.scan_queue_attributes(spark, args.attributes)
    changes = scans.scan(spark, args.changes, schemas.QUEUE_CHANGES_SCHEMA)
    mart = _open_mart(spark, args)
    days = propagation.propagate_hierarchy_edits(attributes, changes, mart, args.output)
    print(f"rewrote {len(days)} days")


@_command(
    "follow", "--intervals", "--attributes", "--mart", "--original-client", "--every"
)
def _refresh_on_arrival(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the affected days of the mart as new interval files arrive."""
    sources = (args.intervals, args.attributes)
    mart = _open_mart(spark, args)
    await_all(start_fact_refresh(*sources, mart, args.original_client, args.every))


@_command("stream", "--intervals", "--attributes", "--output", "--every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream intervals from a directory to update hourly totals, abandon alerts and episodes."""
    intervals = scans.stream_queue_intervals(spark, args.intervals)
    attributes = scans.scan_queue_attributes(spark, args.attributes)
    await_all(
        *HourlyTotals(spark, f"{args.output}/board").start(
            intervals, attributes, args.every
        ),
        AbandonAlerts(spark, f"{args.output}/alerts").start(intervals, args.every),
        AbandonEpisodes(spark, f"{args.output}/episodes").start(intervals, args.every),
    )


@_command("query", "name", "data_dir", "--save")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and show its first rows or save the full result."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command. Defaults to the process's arguments."""
    parser = ArgumentParser(prog="ringtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ringtally").setLevel(logging.INFO)
    args.handler(build_session(), args)
