"""Replay the history in a bronze export as a series of refreshes.

An incrementally maintained table depends on when its refreshes ran. Use a replay to reproduce such a table,
or to test a change to the incremental logic against historical data.
"""

from __future__ import annotations

from datetime import datetime, timezone

from tripflow.feeds import YELLOW, Feed
from tripflow.feeds.lookups import LOOKUPS, Lookup
from tripflow.plans.catalog import BronzeExport
from tripflow.plans.dimensions import Snapshot, publish_dimension, apply_snapshots
from tripflow.plans.gold import LateTripPolicy, update_fact, update_summary
from tripflow.plans.silver import update_silver
from tripflow.plans.warehouse import Warehouse

# Default cutoffs for the predefined replays and comparisons.
MARCH_2025 = datetime(2025, 3, 1, tzinfo=timezone.utc)
APRIL_2025 = datetime(2025, 4, 1, tzinfo=timezone.utc)


def runs(export: BronzeExport, *cutoffs: datetime) -> list[BronzeExport]:
    """Return the export as of each cutoff in chronological order, followed by the full export."""
    return [*map(export.before, sorted(cutoffs)), export]


def latest_snapshots(export: BronzeExport) -> dict[Lookup, Snapshot]:
    """Return the latest visible snapshot of each lookup, or an empty snapshot if it has none yet."""
    snapshots = {}
    for lookup in LOOKUPS:
        if lookup.versioned and (snapshot_times := export.snapshot_times(lookup)):
            snapshots[lookup] = Snapshot(
                export.snapshot(lookup, snapshot_times[-1]), snapshot_times[-1]
            )
        else:
            snapshots[lookup] = Snapshot(
                export.current(lookup), export.cutoff or datetime.now(timezone.utc)
            )
    return snapshots


def replay_silver(export: BronzeExport, feed: Feed, *cutoffs: datetime) -> Warehouse:
    """Replay the refreshes of the feed's silver table and return the resulting scratch warehouse."""
    warehouse = Warehouse.scratch(export.spark)
    for run_export in runs(export, *cutoffs):
        update_silver(run_export.bronze(feed), feed, warehouse.silver(feed))
    return warehouse


def replay_fact(export: BronzeExport, feed: Feed, *cutoffs: datetime) -> Warehouse:
    """Replay the refreshes of the feed's silver and fact tables and return the resulting scratch warehouse."""
    warehouse = Warehouse.scratch(export.spark)
    for run_export in runs(export, *cutoffs):
        update_silver(run_export.bronze(feed), feed, warehouse.silver(feed))
        update_fact(warehouse.silver(feed), warehouse.fact(feed))
    return warehouse


def replay_summary(
    export: BronzeExport, late_trips: LateTripPolicy, *cutoffs: datetime
) -> Warehouse:
    """Replay the refreshes of yellow silver and its daily summary and return the resulting scratch warehouse."""
    warehouse = Warehouse.scratch(export.spark)
    for run_export in runs(export, *cutoffs):
        update_silver(run_export.bronze(YELLOW), YELLOW, warehouse.silver(YELLOW))
        update_summary(warehouse.silver(YELLOW), warehouse.daily_summary(), late_trips)
    return warehouse


def replay_dimension(export: BronzeExport, lookup: Lookup) -> Warehouse:
    """Build a dimension by applying a lookup's snapshots in order and return the resulting scratch warehouse."""
    warehouse = Warehouse.scratch(export.spark)
    snapshots = [
        Snapshot(export.snapshot(lookup, taken_at), taken_at)
        for taken_at in export.snapshot_times(lookup)
    ]
    apply_snapshots(warehouse, lookup, *snapshots)
    publish_dimension(warehouse, lookup)
    return warehouse
