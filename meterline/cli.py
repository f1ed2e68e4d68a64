"""Command-line interface, with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from meterline.catalog import discover_queries, get_default_params, summary
from meterline.functions.hours import (
    EARLIEST_HOUR,
    LATEST_HOUR,
    SEED_HOUR,
    HourRange,
    is_label,
)
from meterline.plans import hourly
from meterline.plans.corrections import erase_subscribers, withdraw_records
from meterline.plans.full import STEP_GROUPS, load_pending
from meterline.plans.repair import repair_late_rows
from meterline.plans.resync import resync
from meterline.plans.run import LOAD_USER, Run
from meterline.plans.warehouse import LAYERS, Warehouse
from meterline.quality.checks import raw_checks, run_checks, target_checks
from meterline.session import start_local_session, start_session
from meterline.sources.raw import REGIONS, Sources
from meterline.sources.tables import StorageLocation
from meterline.streaming import alerts, dedupe, joins, sessions, windows
from meterline.streaming.feeds import BATCH_BYTES, Feeds
from meterline.streaming.live import Live

ADVANCE_STRATEGIES = {
    "tick": hourly.load_next_hour,
    "data": lambda run: run.each_region(hourly.load_while_matched),
}

STREAMS = {
    "enrich": joins.enrich,
    "daily_totals": joins.daily_totals,
    "unmetered_flows": joins.unmetered_flows,
    "flow_dedupe": dedupe.flow_dedupe,
    "hourly_traffic": windows.hourly_traffic,
    "sliding_cell_load": windows.sliding_cell_load,
    "application_sessions": sessions.application_sessions,
    "usage_alerts": alerts.usage_alerts,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status. Start a Spark session unless one is provided."""
    options = _parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(
                name,
                *(
                    f"[{parameter}={default}]"
                    for parameter, default in get_default_params(query).items()
                ),
            )
            print(f"    {summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    spark = spark or (
        start_local_session(options.local) if options.local else start_session()
    )
    return options.action(spark, options) or 0


def _load(spark: SparkSession, options: Options) -> None:
    """Load all pending data, from the raw tables through to the daily table."""
    with _run(spark, options) as run:
        load_pending(
            run, options.groups, options.wait_for_records, options.wait_for_regions
        )


def _hourly(spark: SparkSession, options: Options) -> None:
    """Load each region's next hour."""
    with _run(spark, options) as run:
        ADVANCE_STRATEGIES[options.advance](run)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild a range of hours in the regional tables."""
    with _run(spark, options) as run:
        hourly.backfill(run, HourRange(options.first, options.last))


def _repair(spark: SparkSession, options: Options) -> None:
    """Add matches that were missed because a row landed in a partition hours late or early."""
    with _run(spark, options) as run:
        run.each_region(
            repair_late_rows, options.since or options.seed_hour, options.reach
        )


def _resync(spark: SparkSession, options: Options) -> None:
    """Resync already loaded hours of the union and daily tables with the regional tables."""
    with _run(spark, options) as run:
        resync(run, options.since)


def _withdraw(spark: SparkSession, options: Options) -> None:
    """Remove the quota records in a range of hours from all loaded layers."""
    with _run(spark, options) as run:
        withdraw_records(run, HourRange(options.first, options.last))


def _erase(spark: SparkSession, options: Options) -> None:
    """Rewrite the loaded tables to delete the given subscribers' rows."""
    with _run(spark, options) as run:
        erase_subscribers(
            run,
            run.warehouse.targets(options.regions),
            spark.read.parquet(options.subscribers),
        )


def _check(spark: SparkSession, options: Options) -> int:
    """Run and audit data quality checks on the raw or loaded tables. Exit with status 1 if any check fails."""
    with _run(spark, options) as run:
        checks = (
            target_checks(run.warehouse, options.regions)
            if options.loaded
            else raw_checks(run.sources)
        )
        violations = run_checks(run, checks)
    return int(any(violations.values()))


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job that updates a live table as raw files arrive."""
    feeds = Feeds(
        spark,
        options.raw,
        options.regions,
        options.patience,
        options.thin_copies,
        options.batch_bytes,
    )
    history = (
        Sources(spark, options.history, options.regions) if options.history else None
    )
    writer = STREAMS[options.job](
        Live(feeds, Warehouse(spark, options.warehouse), options.checkpoints, history)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run one of the queries shown by `list`, without writing to any warehouse table."""
    result = discover_queries()[options.name](spark, options.raw, **options.parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _run(spark: SparkSession, options: Options) -> Run:
    warehouse = Warehouse(
        spark, options.warehouse, options.seed_hour, dict(options.layer)
    )
    return Run(
        Sources(spark, options.raw, options.regions),
        warehouse,
        options.run_id,
        options.load_user,
    )


def _parse_hour_label(text: str) -> str:
    if not is_label(text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an hour of the form yyyy-MM-dd--HH"
        )
    return text


def _parse_layer_location(text: str) -> tuple[str, StorageLocation]:
    layer, _, location_spec = text.partition("=")
    parts = [part or None for part in location_spec.split(",")]
    if layer not in LAYERS or parts[0] is None or len(parts) > 3:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not LAYER=LOCATION[,ROOT[,FORMAT]] with a layer among {LAYERS}"
        )
    return layer, StorageLocation(*parts)


def _parse_args(argv: Sequence[str] | None) -> Options:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "query":
        defaults = get_default_params(discover_queries()[options.name])
        try:
            overrides = dict(setting.split("=", 1) for setting in options.set)
            options.parameters = {
                name: type(defaults[name])(value) for name, value in overrides.items()
            }
        except (KeyError, ValueError):
            parser.error(
                f"--set takes PARAMETER=VALUE; the parameters of {options.name} default to {defaults}"
            )
    return options


def _build_parser() -> argparse.ArgumentParser:
    read_args = argparse.ArgumentParser(add_help=False)
    read_args.add_argument(
        "--raw", required=True, help="folder of the raw tables, or catalog:<namespace>"
    )
    read_args.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    write_args = argparse.ArgumentParser(add_help=False, parents=[read_args])
    write_args.add_argument(
        "--warehouse",
        required=True,
        help="folder of the loaded tables, or catalog:<namespace>",
    )
    write_args.add_argument(
        "--regions",
        nargs="+",
        default=REGIONS,
        help="each has a table flowlog_<region>",
    )
    load_args = argparse.ArgumentParser(add_help=False, parents=[write_args])
    load_args.add_argument(
        "--run-id",
        default=str(uuid.uuid4()),
        help="stamped on rows, control rows and audit rows",
    )
    load_args.add_argument("--load-user", default=LOAD_USER, help="stamped on rows")
    load_args.add_argument(
        "--seed-hour",
        type=_parse_hour_label,
        default=SEED_HOUR,
        help="where a target without history starts",
    )
    load_args.add_argument(
        "--layer",
        type=_parse_layer_location,
        action="append",
        default=[],
        metavar="LAYER=LOCATION[,ROOT[,FORMAT]]",
        help=f"keep one of {', '.join(LAYERS)} in a place of its own; may be repeated",
    )

    parser = argparse.ArgumentParser(
        prog="meterline", description="Load and query the usage warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, parent: argparse.ArgumentParser = load_args
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[parent], help=summary(action), description=summary(action)
        )
        subparser.set_defaults(action=action)
        return subparser

    load = add_command("load", _load)
    load.add_argument("--groups", nargs="+", choices=STEP_GROUPS, default=STEP_GROUPS)
    load.add_argument(
        "--wait-for-records",
        action="store_true",
        help="leave an hour until the next has records",
    )
    load.add_argument(
        "--wait-for-regions",
        action="store_true",
        help="hold the union back for a lagging region",
    )
    add_command("hourly", _hourly).add_argument(
        "--advance",
        choices=ADVANCE_STRATEGIES,
        default="tick",
        help="tick: one hour on; data: on until an hour has no match",
    )
    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--first", type=_parse_hour_label, default=EARLIEST_HOUR)
    backfill.add_argument("--last", type=_parse_hour_label, default=LATEST_HOUR)
    repair = add_command("repair", _repair)
    repair.add_argument(
        "--reach",
        type=int,
        metavar="HOURS",
        help="seek records only this far from the hours",
    )
    for correction_parser in (repair, add_command("resync", _resync)):
        correction_parser.add_argument(
            "--since",
            type=_parse_hour_label,
            help="first hour to look at; by default the seed",
        )
    withdraw = add_command("withdraw", _withdraw)
    withdraw.add_argument("--first", type=_parse_hour_label, required=True)
    withdraw.add_argument("--last", type=_parse_hour_label, required=True)
    add_command("erase", _erase).add_argument(
        "--subscribers", required=True, help="Parquet table with the column msisdn"
    )
    add_command("check", _check).add_argument(
        "--loaded", action="store_true", help="check the tables that loads write"
    )

    stream = add_command("stream", _stream, write_args)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--checkpoints",
        required=True,
        help="shared folder in which the job keeps its progress",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    stream.add_argument(
        "--history",
        help="earlier raw tables, in which a new join finds its heavy subscribers",
    )
    stream.add_argument(
        "--patience",
        type=int,
        default=1,
        help="hours by which a feed's labels may be out of order",
    )
    stream.add_argument(
        "--thin-copies",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="feeds with masses of equal rows",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most that a batch takes of a feed",
    )

    query = add_command("query", _query, read_args)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="may be repeated",
    )
    subparsers.add_parser(
        "list", help="Show the queries, their parameters and what each returns."
    )
    return parser
