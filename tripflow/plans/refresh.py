"""Warehouse refresh jobs. Each is idempotent and can be rerun from the start after a failure."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timezone
from enum import StrEnum, auto
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, DELIVERY_COLUMNS, FEEDS, YELLOW, Feed
from tripflow.feeds.lookups import LOOKUPS, Lookup
from tripflow.functions.expressions import named_columns
from tripflow.plans.catalog import Catalog, WarehouseCatalog
from tripflow.plans.dimensions import (
    Snapshot,
    load_snapshot,
    publish_dimension,
    update_dimension,
    update_history,
)
from tripflow.plans.gold import (
    DAILY_WATERMARK_COLUMN,
    LateTripPolicy,
    update_fact,
    update_summary,
)
from tripflow.plans.names import refresh_catalog_tables
from tripflow.plans.quality import CheckOutcome, check_silver
from tripflow.plans.silver import update_silver
from tripflow.plans.warehouse import Warehouse
from tripflow.session import run_concurrently
from tripflow.sources.landing import LandingResult, land
from tripflow.sources.monthly import MonthlyTable
from tripflow.sources.tables import DeclaredTable, create_empty_df
from tripflow.streaming.ingest import ingest_feeds

_TABLE_STATS_SCHEMA = {
    "table_name": "string",
    "row_count": "bigint",
    "latest_change": "timestamp",
}


class Stage(StrEnum):
    """The stages of a refresh, in execution order."""

    LOOKUPS = auto()
    HISTORIES = auto()
    SILVER = auto()
    GOLD = auto()
    CHECKS = auto()


class MonthlyRunResult(NamedTuple):
    """The result of an end-to-end run: the landed files, their ingestion timestamp and the check outcome."""

    landing: LandingResult
    arrived_at: datetime
    checks: CheckOutcome


def run_monthly(
    warehouse: Warehouse,
    inbox: str,
    lookups: Mapping[Lookup, Snapshot],
    late_trips: LateTripPolicy = LateTripPolicy.RECOMPUTE,
) -> MonthlyRunResult:
    """Land the inbox's new files, stream them into bronze with one ingestion timestamp, and refresh the warehouse."""
    landing = land(warehouse.spark, inbox, warehouse.root)
    arrived_at = datetime.now(timezone.utc)
    ingest_feeds(warehouse, arrived_at)
    bronze = WarehouseCatalog(warehouse).bronze_by_feed()
    return MonthlyRunResult(
        landing, arrived_at, refresh(warehouse, bronze, lookups, late_trips)
    )


def refresh(
    warehouse: Warehouse,
    bronze: Mapping[Feed, DataFrame],
    lookups: Mapping[Lookup, Snapshot],
    late_trips: LateTripPolicy = LateTripPolicy.RECOMPUTE,
) -> CheckOutcome:
    """Update lookups, histories, silver and gold, then run the data quality checks on silver.

    Lookups and feeds are independent, so they run concurrently, each going through its stages in order.
    The checks run last: they report on the data but don't block gold updates.
    """
    pipelines = [
        partial(update_dimension, warehouse, lookup, snapshot)
        for lookup, snapshot in lookups.items()
    ]
    pipelines += [
        partial(refresh_feed, warehouse, feed, df, late_trips)
        for feed, df in bronze.items()
    ]
    run_concurrently(warehouse.spark, pipelines)
    refresh_catalog_tables(warehouse)
    return check_silver(warehouse, bronze)


def run_stage(
    warehouse: Warehouse,
    stage: Stage,
    feeds: Sequence[Feed] = FEEDS,
    *,
    source: Catalog | None = None,
    lookups: Mapping[Lookup, Snapshot] | None = None,
    late_trips: LateTripPolicy = LateTripPolicy.RECOMPUTE,
) -> CheckOutcome | None:
    """Run one stage on the stored output of upstream stages, failing if it is missing or partially written.

    Only the first stage needs ``lookups``. Silver reads the bronze tables of ``source``, by default the warehouse's.
    """
    match stage:
        case Stage.LOOKUPS:
            if lookups is None:
                raise ValueError("Loading the lookups needs their files.")
            steps = [
                partial(load_snapshot, warehouse, *lookup_entry)
                for lookup_entry in lookups.items()
            ]
        case Stage.HISTORIES:
            steps = [
                partial(update_history, warehouse, lookup)
                for lookup in LOOKUPS
                if lookup.versioned
            ]
        case Stage.SILVER:
            bronze = (source or WarehouseCatalog(warehouse)).bronze_by_feed(feeds)
            steps = [
                partial(refresh_silver, warehouse, feed, bronze[feed]) for feed in feeds
            ]
        case Stage.GOLD:
            steps = [
                partial(refresh_gold, warehouse, feed, late_trips) for feed in feeds
            ]
            steps += [
                partial(publish_dimension, warehouse, lookup) for lookup in LOOKUPS
            ]
        case Stage.CHECKS:
            return check_silver(warehouse, feeds)
    run_concurrently(warehouse.spark, steps)
    refresh_catalog_tables(warehouse)
    return None


def refresh_feed(
    warehouse: Warehouse,
    feed: Feed,
    bronze: DataFrame,
    late_trips: LateTripPolicy = LateTripPolicy.RECOMPUTE,
) -> None:
    """Update one feed's silver and gold. Each table has its own watermark, so gold catches up even if silver is current."""
    refresh_silver(warehouse, feed, bronze)
    refresh_gold(warehouse, feed, late_trips)


def refresh_silver(warehouse: Warehouse, feed: Feed, bronze: DataFrame) -> None:
    update_silver(
        exclude_retracted(warehouse, feed, bronze), feed, warehouse.silver(feed)
    )


def refresh_gold(
    warehouse: Warehouse,
    feed: Feed,
    late_trips: LateTripPolicy = LateTripPolicy.RECOMPUTE,
) -> None:
    silver = warehouse.silver(feed)
    steps = [partial(update_fact, silver, warehouse.fact(feed))]
    if feed is YELLOW:
        steps.append(
            partial(update_summary, silver, warehouse.daily_summary(), late_trips)
        )
    run_concurrently(warehouse.spark, steps)


def exclude_retracted(warehouse: Warehouse, feed: Feed, bronze: DataFrame) -> DataFrame:
    """Filter out rows from retracted deliveries, which remain in bronze only for auditing."""
    retractions = warehouse.retractions(feed)
    return (
        bronze.join(retractions.read(), list(DELIVERY_COLUMNS), "left_anti")
        if retractions.exists()
        else bronze
    )


def latest_change(df: DataFrame) -> str:
    """Return an aggregate expression for a table's latest change timestamp, or null if it doesn't record one."""
    return f"max(CAST({_find_timestamp_column(df.columns)} AS TIMESTAMP))"


def describe_tables(
    tables: Mapping[str, DeclaredTable],
    checks: CheckOutcome | None = None,
    previous_stats: DataFrame | None = None,
) -> DataFrame:
    """Return each table's row count, latest change and, for silver, the number of ``checks`` that failed or warned.

    For monthly tables, only Parquet footers are read. ``previous_stats`` adds rows for other tables from an earlier result.
    """

    def compute_stats(name: str, table: DeclaredTable) -> DataFrame:
        if (
            isinstance(table, MonthlyTable)
            and (timestamp_column := _find_timestamp_column(table.schema))
            in table.schema
        ):
            df = table.totals_in_footers(timestamp_column)
            count_expr = "coalesce(sum(row_count), 0)"
        else:
            df, count_expr = table.read_complete(), "count(*)"
        return df.select(
            *named_columns(
                table_name=f"'{name}'",
                row_count=count_expr,
                latest_change=latest_change(df),
            )
        )

    # A union inherits the session of its first DataFrame, which must not be the session used to read footers.
    base_df = (
        create_empty_df(next(iter(tables.values())).spark, _TABLE_STATS_SCHEMA)
        if previous_stats is None
        else previous_stats.select(*_TABLE_STATS_SCHEMA)
    )
    stats = reduce(
        DataFrame.unionByName,
        (compute_stats(name, table) for name, table in tables.items()),
        base_df,
    )
    if checks is None:
        return stats.select(
            "*",
            *named_columns(failed_checks="bigint(NULL)", warned_checks="bigint(NULL)"),
        )
    check_counts = checks.report.groupBy(
        *named_columns(table_name="concat('silver_', feed)")
    ).agg(
        *named_columns(
            failed_checks="count_if(status = 'fail')",
            warned_checks="count_if(status = 'warn')",
        )
    )
    return stats.join(check_counts, "table_name", "left")


def _find_timestamp_column(columns: Collection[str]) -> str:
    return next(
        (
            column
            for column in (ARRIVAL, DAILY_WATERMARK_COLUMN, "valid_from")
            if column in columns
        ),
        "NULL",
    )
