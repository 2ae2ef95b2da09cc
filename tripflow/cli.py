"""Run warehouse jobs and queries. Commands are idempotent, so a scheduler can safely retry them."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tripflow.audits.deliveries import measure_backlogs
from tripflow.feeds import FEEDS, Feed
from tripflow.feeds.lookups import LOOKUPS, Lookup
from tripflow.plans import corrections
from tripflow.plans.catalog import WarehouseCatalog
from tripflow.plans.dimensions import Snapshot
from tripflow.plans.gold import LateTripPolicy
from tripflow.plans.names import publish, register_views, refresh_catalog_tables
from tripflow.plans.quality import CheckOutcome, check_silver
from tripflow.plans.refresh import Stage, refresh, run_monthly, run_stage
from tripflow.plans.warehouse import Warehouse
from tripflow.registry import all_queries
from tripflow.session import build_session
from tripflow.sources.landing import LandingResult, land
from tripflow.sources.lookup_files import read_lookup
from tripflow.sources.tables import write
from tripflow.streaming.ingest import ingest_feeds

# Distinct from a crash (1) and a usage error (2): the rest of the job completed, and a retry won't help.
EXIT_CHECKS_FAILED = 3
EXIT_FILES_UNREADABLE = 4

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    loads_lookups = arguments.command is _run or (
        arguments.command is _refresh and arguments.stage in (None, Stage.LOOKUPS)
    )
    if loads_lookups and not arguments.lookups:
        parser.error(
            "--lookups is required, except for a single stage other than lookups"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    return arguments.command(arguments) or 0


def _run(arguments: Arguments) -> int:
    """Run the full monthly job: land, ingest and refresh."""
    outcome = run_monthly(
        _open_warehouse(arguments),
        arguments.inbox,
        _lookups(arguments),
        arguments.late_trips,
    )
    return max(_checks_exit_code(outcome.checks), _landing_exit_code(outcome.landing))


def _land(arguments: Arguments) -> int:
    """Copy new and changed files from the inbox to the raw folders."""
    return _landing_exit_code(land(_session(), arguments.inbox, arguments.warehouse))


def _ingest(arguments: Arguments) -> None:
    """Stream new raw files into bronze."""
    warehouse = _open_warehouse(arguments)
    ingest_feeds(warehouse)
    refresh_catalog_tables(warehouse)


def _refresh(arguments: Arguments) -> int:
    """Update lookups, history tables, silver and gold from bronze and run the quality checks, or run a single stage."""
    warehouse = _open_warehouse(arguments)
    lookups = _lookups(arguments)
    late_trips = arguments.late_trips
    if arguments.stage:
        checks = run_stage(
            warehouse,
            arguments.stage,
            arguments.feeds,
            lookups=lookups,
            late_trips=late_trips,
        )
    else:
        checks = refresh(
            warehouse,
            WarehouseCatalog(warehouse).bronze_by_feed(arguments.feeds),
            lookups,
            late_trips,
        )
    return _checks_exit_code(checks) if checks else 0


def _check(arguments: Arguments) -> int:
    """Run the data quality checks on silver."""
    return _checks_exit_code(check_silver(_open_warehouse(arguments)))


def _publish(arguments: Arguments) -> None:
    """Register the tables in the session catalog for other jobs to query by name. Refreshes keep them up to date."""
    publish(_open_warehouse(arguments), arguments.prefix)


def _rebuild(arguments: Arguments) -> None:
    """Rebuild a feed's silver and gold tables from its full bronze history."""
    corrections.rebuild_feed(*_load_feed_inputs(arguments))


def _backfill(arguments: Arguments) -> None:
    """Backfill one pickup month of a feed from its full bronze history."""
    corrections.backfill(*_load_feed_inputs(arguments), arguments.month)


def _retract(arguments: Arguments) -> None:
    """Permanently roll back a delivery in silver and gold."""
    corrections.retract(
        *_load_feed_inputs(arguments),
        corrections.Delivery(arguments.file, arguments.arrived_at),
    )


def _status(arguments: Arguments) -> None:
    """Show each feed's high-water mark and the backlog for its next refresh."""
    warehouse = _open_warehouse(arguments)
    tables = {feed: warehouse.silver(feed) for feed in FEEDS}
    silver = {
        feed: table.read_complete() if table.exists() else table.read()
        for feed, table in tables.items()
    }
    measure_backlogs(WarehouseCatalog(warehouse).bronze_by_feed(), silver).show(
        truncate=False
    )


def _query(arguments: Arguments) -> None:
    """Run a registered query, then show the first rows or write the full result."""
    _write_or_show(
        all_queries()[arguments.name](_session(), arguments.data), arguments.out
    )


def _stream(arguments: Arguments) -> None:
    """Resume a streaming job on new bronze rows. Its tables are stored in the warehouse's live/ folder."""
    job_dir = f"{arguments.warehouse}/live/{arguments.job}"
    _write_or_show(
        all_queries()[f"stream_{arguments.job}"](
            _session(), arguments.warehouse, job_dir
        ),
        arguments.out,
    )


def _sql(arguments: Arguments) -> None:
    """Run Spark SQL on the warehouse tables, then show the first rows or write the full result."""
    register_views(_open_warehouse(arguments))
    _write_or_show(_session().sql(arguments.statement), arguments.out)


def _queries(_: Arguments) -> None:
    """List the registered queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__}")


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        write(df, output_dir, "errorifexists")
    else:
        df.show(truncate=False)


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(_session(), arguments.warehouse)


def _load_feed_inputs(arguments: Arguments) -> tuple[Warehouse, Feed, DataFrame]:
    warehouse = _open_warehouse(arguments)
    return warehouse, arguments.feed, WarehouseCatalog(warehouse).bronze(arguments.feed)


def _lookups(arguments: Arguments) -> dict[Lookup, Snapshot] | None:
    if not arguments.lookups:
        return None
    now = datetime.now(timezone.utc)
    return {
        lookup: Snapshot(read_lookup(_session(), arguments.lookups, lookup), now)
        for lookup in LOOKUPS
    }


def _checks_exit_code(checks: CheckOutcome) -> int:
    checks.report.filter("status != 'pass'").orderBy(
        "status", "feed", "column_name"
    ).show(100, truncate=False)
    return EXIT_CHECKS_FAILED if checks.failed else 0


def _landing_exit_code(landing: LandingResult) -> int:
    for name in landing.unreadable:
        print(f"Unreadable, and not landed: {name}")
    return EXIT_FILES_UNREADABLE if landing.unreadable else 0


def _parse_feed(name: str) -> Feed:
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    if name not in feeds_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(feeds_by_name)}")
    return feeds_by_name[name]


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "--warehouse": {"required": True, "help": "the warehouse's root folder"},
        "--inbox": {
            "required": True,
            "help": "the folder that trip files are delivered to",
        },
        "--lookups": {"help": "the folder with the five lookup CSV files"},
        "--feed": {
            "required": True,
            "type": _parse_feed,
            "help": ", ".join(feed.name for feed in FEEDS),
        },
        "--month": {"required": True, "type": _parse_month, "metavar": "YYYY-MM"},
        "--feeds": {
            "nargs": "+",
            "type": _parse_feed,
            "default": FEEDS,
            "help": "only these feeds",
        },
        "--stage": {"type": Stage, "choices": list(Stage), "help": "only this stage"},
        "--file": {"required": True, "help": "the delivery's source_file in bronze"},
        "--arrived-at": {
            "required": True,
            "type": datetime.fromisoformat,
            "help": "its ingestion_at, by default UTC",
        },
        "--prefix": {
            "default": "",
            "help": "what the namespaces' names start with, such as taxi_ for taxi_gold",
        },
        "--late-trips": {
            "type": LateTripPolicy,
            "default": LateTripPolicy.RECOMPUTE,
            "help": "recompute (the default) or replace the daily summary's groups that new trips fall into",
        },
        "name": {"choices": list(all_queries()), "metavar": "NAME"},
        "job": {
            "choices": [
                name.removeprefix("stream_")
                for name in all_queries()
                if name.startswith("stream_")
            ]
        },
        "statement": {"help": "for example 'SELECT count(*) FROM fact_yellow'"},
        "--data": {
            "required": True,
            "help": "a warehouse's root folder, or a bronze export",
        },
        "--out": {"help": "a new folder to write the result to, as Parquet"},
    }
    commands: dict[str, tuple[Callable[[Arguments], int | None], list[str]]] = {
        "run": (_run, ["--warehouse", "--inbox", "--lookups", "--late-trips"]),
        "land": (_land, ["--warehouse", "--inbox"]),
        "ingest": (_ingest, ["--warehouse"]),
        "refresh": (
            _refresh,
            ["--warehouse", "--lookups", "--late-trips", "--stage", "--feeds"],
        ),
        "check": (_check, ["--warehouse"]),
        "publish": (_publish, ["--warehouse", "--prefix"]),
        "rebuild": (_rebuild, ["--warehouse", "--feed"]),
        "backfill": (_backfill, ["--warehouse", "--feed", "--month"]),
        "retract": (_retract, ["--warehouse", "--feed", "--file", "--arrived-at"]),
        "status": (_status, ["--warehouse"]),
        "query": (_query, ["name", "--data", "--out"]),
        "stream": (_stream, ["job", "--warehouse", "--out"]),
        "sql": (_sql, ["statement", "--warehouse", "--out"]),
        "queries": (_queries, []),
    }
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in option_names:
            subparser.add_argument(option, **options[option])
    return parser
