"""Tests that queries return the same results on a published warehouse and its bronze export, and handle empty tables."""

import pyarrow.parquet as pq
import pytest

from tests.awkward import EDGE_CASE_ROWS
from tests.comparison import as_arrow, assert_same_rows
from tripflow.feeds import LEAN_YELLOW, YELLOW
from tripflow.feeds.lookups import VENDORS
from tripflow.plans.catalog import BronzeExport, WarehouseCatalog, open_catalog
from tripflow.plans.dimensions import Snapshot, update_dimension
from tripflow.plans.refresh import refresh_feed
from tripflow.registry import all_queries
from tripflow.session import map_concurrently

# Queries that inspect their input data before building a query plan.
ADAPTIVE_QUERIES = (
    "base_networks",
    "dim_zone",
    "fastest_zone_paths",
    "near_duplicate_trips",
    "star_as_of_pickup",
    "stream_base_sessions",
    "yellow_daily_incremental",
    "zone_demand_clusters",
    "zone_rank",
)


def test_warehouse_tables_match_bronze_export(spark, sample_dir, warehouse):
    export_catalog = open_catalog(spark, sample_dir)
    refresh_feed(warehouse, YELLOW, export_catalog.bronze(YELLOW))
    for snapshot_time in export_catalog.snapshot_times(VENDORS):
        update_dimension(
            warehouse,
            VENDORS,
            Snapshot(export_catalog.snapshot(VENDORS, snapshot_time), snapshot_time),
        )

    warehouse_catalog = open_catalog(spark, warehouse.root)
    assert isinstance(export_catalog, BronzeExport) and isinstance(
        warehouse_catalog, WarehouseCatalog
    )
    assert_same_rows(
        warehouse_catalog.trips(LEAN_YELLOW), export_catalog.trips(LEAN_YELLOW)
    )
    assert_same_rows(warehouse_catalog.daily_summary(), export_catalog.daily_summary())
    assert_same_rows(
        warehouse_catalog.current(VENDORS), export_catalog.current(VENDORS)
    )
    assert_same_rows(
        warehouse_catalog.versions(VENDORS), export_catalog.versions(VENDORS)
    )


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in EDGE_CASE_ROWS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_queries_return_no_rows_for_empty_tables(spark, empty_dir):
    row_counts = map_concurrently(
        spark,
        lambda name: len(as_arrow(all_queries()[name](spark, empty_dir))),
        ADAPTIVE_QUERIES,
    )
    assert dict(zip(ADAPTIVE_QUERIES, row_counts)) == dict.fromkeys(ADAPTIVE_QUERIES, 0)
