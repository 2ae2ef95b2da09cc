"""A common interface for querying either a warehouse or a bronze export."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.feeds import ARRIVAL, FEEDS, LEAN_YELLOW, Feed
from tripflow.feeds.lookups import Lookup
from tripflow.functions.expressions import literal
from tripflow.functions.times import from_micros
from tripflow.operators.history import build_change_log, versions
from tripflow.plans.gold import build_daily_summary
from tripflow.plans.silver import clean
from tripflow.plans.warehouse import Warehouse
from tripflow.sources import files
from tripflow.sources.tables import Schema, schema_to_ddl

SNAPSHOT_AT = "snapshot_at"


class Catalog(ABC):
    """Read access to the tables used by audits, reports and models."""

    @abstractmethod
    def bronze_path(self, feed: Feed) -> str:
        """Return the path to the feed's bronze files."""

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame:
        """Return every ingested row, with its source file and arrival time."""

    @abstractmethod
    def trips(self, feed: Feed) -> DataFrame:
        """Return the feed's cleaned trips, with the silver schema."""

    @abstractmethod
    def daily_summary(self) -> DataFrame:
        """Return the daily summary of yellow trips."""

    @abstractmethod
    def current(self, lookup: Lookup) -> DataFrame:
        """Return the current state of the lookup, with one row per code."""

    @abstractmethod
    def versions(self, lookup: Lookup) -> DataFrame:
        """Return the full SCD Type 2 history of a versioned lookup."""

    def bronze_by_feed(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.bronze(feed) for feed in feeds}

    def trips_by_feed(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.trips(feed) for feed in feeds}

    def lookups(self, *lookups: Lookup) -> dict[Lookup, DataFrame]:
        return {lookup: self.current(lookup) for lookup in lookups}


@dataclass(frozen=True)
class WarehouseCatalog(Catalog):
    """A catalog over a refreshed warehouse. Queries read its gold tables, and fail if one is missing or incomplete."""

    warehouse: Warehouse

    def bronze_path(self, feed: Feed) -> str:
        return self.warehouse.bronze(feed).path

    def bronze(self, feed: Feed) -> DataFrame:
        return (
            self.warehouse.bronze(feed).read_complete().selectExpr(*feed.bronze_schema)
        )

    def trips(self, feed: Feed) -> DataFrame:
        return self.warehouse.fact(feed).read_complete()

    def daily_summary(self) -> DataFrame:
        return self.warehouse.daily_summary().read_complete()

    def current(self, lookup: Lookup) -> DataFrame:
        dim_df = self.warehouse.dimension(lookup).read_complete()
        return (
            dim_df.filter("valid_to IS NULL").selectExpr(*lookup.schema)
            if lookup.versioned
            else dim_df
        )

    def versions(self, lookup: Lookup) -> DataFrame:
        return self.warehouse.dimension(lookup).read_complete()


@dataclass(frozen=True)
class BronzeExport(Catalog):
    """A folder with ``<feed>_trips.parquet`` for each feed and ``<lookup>.parquet`` for each lookup.

    A versioned lookup's table holds all of its snapshots, told apart by ``snapshot_at``. Nothing is
    stored beyond bronze, so cleaning becomes part of each query's plan.
    """

    spark: SparkSession
    folder: str
    cutoff: datetime | None = None

    def before(self, cutoff: datetime) -> BronzeExport:
        """Return a point-in-time view of the export, limited to data that arrived strictly before ``cutoff``."""
        return replace(self, cutoff=cutoff)

    def bronze_path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}_trips.parquet"

    def bronze(self, feed: Feed) -> DataFrame:
        return self._visible(
            self._read(self.bronze_path(feed), feed.bronze_schema), ARRIVAL
        )

    def trips(self, feed: Feed) -> DataFrame:
        return clean(self.bronze(feed), feed)

    def daily_summary(self) -> DataFrame:
        return build_daily_summary(self.trips(LEAN_YELLOW))

    def current(self, lookup: Lookup) -> DataFrame:
        if not lookup.versioned:
            return self._read(f"{self.folder}/{lookup.name}.parquet", lookup.schema)
        snapshots_df = self._snapshots(lookup)
        latest_time = snapshots_df.selectExpr(f"max({SNAPSHOT_AT})").scalar()
        return snapshots_df.filter(col(SNAPSHOT_AT) == latest_time).drop(SNAPSHOT_AT)

    def versions(self, lookup: Lookup) -> DataFrame:
        times = self.snapshot_times(lookup)
        log_df = build_change_log(
            self._snapshots(lookup), lookup.code, lookup.texts, SNAPSHOT_AT, times
        )
        return versions(log_df, lookup.code, lookup.texts)

    def snapshot_times(self, lookup: Lookup) -> list[datetime]:
        """Return a versioned lookup's snapshot timestamps in ascending order."""
        times_df = (
            self._snapshots(lookup).selectExpr(f"unix_micros({SNAPSHOT_AT})").distinct()
        )
        return sorted(from_micros(row[0]) for row in times_df.collect())

    def snapshot(self, lookup: Lookup, taken_at: datetime) -> DataFrame:
        """Return the snapshot of a versioned lookup at ``taken_at``."""
        return (
            self._snapshots(lookup)
            .filter(f"{SNAPSHOT_AT} = {literal(taken_at)}")
            .drop(SNAPSHOT_AT)
        )

    def _snapshots(self, lookup: Lookup) -> DataFrame:
        schema = lookup.schema | {SNAPSHOT_AT: "timestamp"}
        return self._visible(
            self._read(f"{self.folder}/{lookup.name}.parquet", schema), SNAPSHOT_AT
        )

    def _read(self, path: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(schema_to_ddl(schema)).parquet(
            files.escape_glob(path)
        )

    def _visible(self, df: DataFrame, time_col: str) -> DataFrame:
        return (
            df
            if self.cutoff is None
            else df.filter(f"{time_col} < {literal(self.cutoff)}")
        )


def open_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Return a catalog for ``data_dir``, which is either a warehouse root or a bronze export."""
    if any(files.exists(spark, f"{data_dir}/{layer}") for layer in ("bronze", "gold")):
        return WarehouseCatalog(Warehouse(spark, data_dir))
    return BronzeExport(spark, data_dir)
