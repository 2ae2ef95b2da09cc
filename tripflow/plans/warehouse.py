"""Storage layout of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum, auto

from pyspark.sql import SparkSession

from tripflow.feeds import DELIVERY_COLUMNS, FEEDS, Feed
from tripflow.feeds.lookups import LOOKUPS, Lookup
from tripflow.operators.history import CHANGE_LOG_COLUMNS, VERSION_COLUMNS
from tripflow.plans.gold import summary_table
from tripflow.session import new_scratch_path
from tripflow.sources.bronze import BronzeTable
from tripflow.sources.landing import raw_folder
from tripflow.sources.monthly import MonthlyTable
from tripflow.sources.tables import DeclaredTable, Table


class Layer(StrEnum):
    """Warehouse layers exposed to downstream consumers."""

    BRONZE = auto()
    SEEDS = auto()
    SNAPSHOTS = auto()
    SILVER = auto()
    GOLD = auto()


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under one root directory. Each table is created on its first write."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def raw_path(self, feed: Feed) -> str:
        return f"{self.root}/{raw_folder(feed)}"

    def audit_path(self, name: str) -> str:
        return f"{self.root}/audit/{name}"

    def bronze(self, feed: Feed) -> BronzeTable:
        return BronzeTable.of_feed(
            self.spark, f"{self.root}/bronze/bronze_{feed.name}", feed
        )

    def retractions(self, feed: Feed) -> Table:
        return Table(
            self.spark, self.audit_path(f"retracted_{feed.name}"), DELIVERY_COLUMNS
        )

    def silver(self, feed: Feed) -> MonthlyTable:
        return self._trips(f"silver/silver_{feed.name}", feed)

    def fact(self, feed: Feed) -> MonthlyTable:
        return self._trips(f"gold/fact_{feed.name}", feed)

    def daily_summary(self) -> MonthlyTable:
        return summary_table(self.spark, f"{self.root}/gold/yellow_daily")

    def lookup(self, lookup: Lookup) -> Table:
        return Table(self.spark, f"{self.root}/lookups/{lookup.name}", lookup.schema)

    def change_log(self, lookup: Lookup) -> Table:
        return Table(
            self.spark,
            f"{self.root}/history/{lookup.name}",
            lookup.schema | CHANGE_LOG_COLUMNS,
        )

    def history(self, lookup: Lookup) -> Table:
        name = f"{lookup.dimension.removeprefix('dim_')}_history"
        return Table(
            self.spark, f"{self.root}/history/{name}", lookup.schema | VERSION_COLUMNS
        )

    def dimension(self, lookup: Lookup) -> Table:
        schema = lookup.schema | (VERSION_COLUMNS if lookup.versioned else {})
        return Table(self.spark, f"{self.root}/gold/{lookup.dimension}", schema)

    def tables(self, *layers: Layer) -> dict[str, DeclaredTable]:
        """Return the tables in the given layers, keyed by name."""
        tables_by_layer = {
            Layer.BRONZE: map(self.bronze, FEEDS),
            Layer.SEEDS: map(self.lookup, LOOKUPS),
            Layer.SNAPSHOTS: [
                self.history(lookup) for lookup in LOOKUPS if lookup.versioned
            ],
            Layer.SILVER: map(self.silver, FEEDS),
            Layer.GOLD: [
                *map(self.fact, FEEDS),
                self.daily_summary(),
                *map(self.dimension, LOOKUPS),
            ],
        }
        return {
            table.path.rpartition("/")[2]: table
            for layer in layers
            for table in tables_by_layer[layer]
        }

    def _trips(self, relative_path: str, feed: Feed) -> MonthlyTable:
        return MonthlyTable(
            self.spark,
            f"{self.root}/{relative_path}",
            feed.silver_schema,
            (feed.id_column,),
            feed.pickup,
        )
