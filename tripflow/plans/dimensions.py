"""Building dimension tables from lookups, with SCD Type 2 history for versioned lookups."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.feeds.lookups import Lookup
from tripflow.functions.times import from_micros, to_micros
from tripflow.operators.history import diff_snapshot, versions
from tripflow.plans.warehouse import Warehouse
from tripflow.sources import files
from tripflow.sources.tables import IncompleteTableError


class Snapshot(NamedTuple):
    """The full contents of a lookup at a point in time."""

    rows: DataFrame
    taken_at: datetime


def load_lookup(warehouse: Warehouse, lookup: Lookup, df: DataFrame) -> DataFrame:
    """Overwrite a lookup table and return the stored rows.

    Null or duplicate codes are rejected before anything is written, since a non-unique join key would duplicate trips.
    """
    invalid_key = (
        df.groupBy(lookup.code)
        .count()
        .filter(f"count > 1 OR {lookup.code} IS NULL")
        .first()
    )
    if invalid_key is not None:
        raise ValueError(
            f"{lookup.name}: every row needs a {lookup.code} of its own, but found {invalid_key[0]}."
        )
    table = warehouse.lookup(lookup)
    table.replace(df)
    return table.read()


def load_snapshot(warehouse: Warehouse, lookup: Lookup, snapshot: Snapshot) -> None:
    """Store a lookup snapshot along with its timestamp, which the history uses as the effective time."""
    load_lookup(warehouse, lookup, snapshot.rows)
    files.write_note(
        warehouse.spark,
        _snapshot_time_path(warehouse, lookup),
        str(to_micros(snapshot.taken_at)),
    )


def apply_snapshots(warehouse: Warehouse, lookup: Lookup, *snapshots: Snapshot) -> None:
    """Apply snapshots to the stored history in order, opening, closing or superseding the versions of changed codes."""
    change_log = warehouse.change_log(lookup)
    for snapshot in snapshots:
        change_log.append(
            diff_snapshot(
                change_log.read(),
                snapshot.rows,
                lookup.code,
                lookup.texts,
                snapshot.taken_at,
            )
        )
    warehouse.history(lookup).replace(
        versions(change_log.read(), lookup.code, lookup.texts)
    )


def update_history(warehouse: Warehouse, lookup: Lookup) -> None:
    """Apply the stored lookup snapshot to its history."""
    table = warehouse.lookup(lookup)
    micros = files.read_text_file(
        warehouse.spark, _snapshot_time_path(warehouse, lookup)
    )
    if not micros:
        raise IncompleteTableError(table.path)
    apply_snapshots(
        warehouse, lookup, Snapshot(table.read_complete(), from_micros(int(micros)))
    )


def publish_dimension(warehouse: Warehouse, lookup: Lookup) -> None:
    """Overwrite a dimension with its lookup's history, or with the lookup itself if it is unversioned."""
    source = warehouse.history(lookup) if lookup.versioned else warehouse.lookup(lookup)
    warehouse.dimension(lookup).replace(source.read_complete())


def update_dimension(warehouse: Warehouse, lookup: Lookup, snapshot: Snapshot) -> None:
    """Load a lookup, update its history and publish its dimension."""
    load_snapshot(warehouse, lookup, snapshot)
    if lookup.versioned:
        update_history(warehouse, lookup)
    publish_dimension(warehouse, lookup)


def _snapshot_time_path(warehouse: Warehouse, lookup: Lookup) -> str:
    return f"{warehouse.lookup(lookup).path}/_taken_at"
