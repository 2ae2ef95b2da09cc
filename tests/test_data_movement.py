"""Tests that jobs limit shuffle and I/O volume without changing results. All trips are synthetic."""

from collections.abc import Callable
from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.rows import FIRST, SECOND, data_files, make_trip, values, write_file
from tests.stages import count_input_rows, collect_stages
from tripflow.feeds import ARRIVAL, FHVHV
from tripflow.functions.expressions import literal
from tripflow.plans.corrections import backfill
from tripflow.plans.gold import update_fact
from tripflow.plans.quality import check_report, check_silver
from tripflow.plans.silver import clean, update_silver
from tripflow.sources.tables import schema_to_ddl, overwrite_table

NUM_TRIPS = 30_000
FIRST_DELIVERY_FILTER = f"{ARRIVAL} = {literal(FIRST)}"


@pytest.fixture(scope="module")
def rides(spark, tmp_path_factory):
    """Return two bronze deliveries, each with one high-volume day.

    The first also has duplicates and out-of-month or null pickups; the second also has a few redelivered trips.
    """

    def make_trips(pickup_at, count, **overrides):
        return [
            make_trip(FHVHV, pickup_at, trip_miles=1 + i / 1000, **overrides)
            for i in range(count)
        ]

    first_delivery = (
        make_trips("2025-01-15", NUM_TRIPS)
        + make_trips("2025-01-15", 50, tips=0.5)
        + make_trips("2025-02-15", 3)
        + make_trips(None, 2)
    )
    second_delivery = (
        make_trips("2025-02-15", NUM_TRIPS)
        + make_trips("2025-01-15", 40, tips=9.0)
        + make_trips("2025-01-15", 5, driver_pay=-1.0)
    )
    path = tmp_path_factory.mktemp("rides") / "rides.parquet"
    write_file(
        path,
        FHVHV.bronze_schema,
        *first_delivery,
        *(row | {ARRIVAL: SECOND} for row in second_delivery),
    )
    return spark.read.schema(schema_to_ddl(FHVHV.bronze_schema)).parquet(str(path))


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``job`` when no table is small enough to be broadcast."""
    return sum(stage.shuffleWriteBytes() for stage in collect_stages(spark, job))


def test_hex_ids_compress_to_near_binary_size(spark, tmp_path):
    overwrite_table(
        spark.range(NUM_TRIPS, numPartitions=1).selectExpr("md5(string(id)) AS id"),
        str(tmp_path / "ids"),
    )
    assert sum(path.stat().st_size for path in data_files(tmp_path)) < 22 * NUM_TRIPS


def test_initial_load_does_not_shuffle_unique_trips(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: update_silver(rides.filter(FIRST_DELIVERY_FILTER), FHVHV, silver),
        )
        < 20 * NUM_TRIPS
    )
    assert_same_rows(silver.read(), clean(rides.filter(FIRST_DELIVERY_FILTER), FHVHV))


def test_upsert_shuffles_only_rows_it_may_replace(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    silver.replace(clean(rides.filter(FIRST_DELIVERY_FILTER), FHVHV))
    assert (
        measure_shuffle_bytes(
            spark, lambda: silver.upsert(clean(rides.filter("tips = 9"), FHVHV))
        )
        < 5 * NUM_TRIPS
    )
    assert values(silver.read(), "count(*)", "count_if(tips = 9)") == [
        (NUM_TRIPS + 3, 40)
    ]


def test_checks_detect_duplicate_ids_without_shuffling_unique_ids(
    spark, warehouse, rides
):
    silver = warehouse.silver(FHVHV)
    trips_df = clean(rides.filter(FIRST_DELIVERY_FILTER), FHVHV)
    silver.replace(
        trips_df.union(trips_df.filter("tips = 0.5")).replace(
            {1.0: 0.0, 2.0: 0.0}, subset="trip_miles"
        )
    )
    assert (
        measure_shuffle_bytes(spark, lambda: check_silver(warehouse, [FHVHV]))
        < 20 * NUM_TRIPS
    )
    report_df = check_silver(warehouse, [FHVHV]).report
    assert values(report_df.filter("failures > 0"), "check_type", "failures") == [
        ("expression", 4),
        ("unique", 50),
    ]
    assert_same_rows(report_df, check_report({FHVHV: silver.read()}))


def test_backfill_does_not_shuffle_unique_trips(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    silver.replace(clean(rides.filter("tips = 0.5"), FHVHV))
    assert (
        measure_shuffle_bytes(
            spark, lambda: backfill(warehouse, FHVHV, rides, date(2025, 1, 1))
        )
        < 20 * NUM_TRIPS
    )
    assert_same_rows(
        silver.read(), clean(rides, FHVHV).filter("month(pickup_datetime) = 1")
    )
    assert silver.held_mark() == FIRST


def test_fact_update_matches_silver_without_shuffling_ids(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    fact = warehouse.fact(FHVHV)
    fact.replace(clean(rides.filter(FIRST_DELIVERY_FILTER), FHVHV))
    silver.replace(clean(rides.filter("driver_pay > 0"), FHVHV))
    assert (
        measure_shuffle_bytes(spark, lambda: update_fact(silver, fact)) < 5 * NUM_TRIPS
    )
    assert_same_rows(fact.read(), silver.read())


def test_backfill_of_large_month_rewrites_only_its_partition(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    silver.replace(clean(rides.filter("driver_pay > 0"), FHVHV))
    files_before = data_files(silver.path)
    assert (
        measure_shuffle_bytes(
            spark, lambda: backfill(warehouse, FHVHV, rides, date(2025, 1, 1))
        )
        < 20 * NUM_TRIPS
    )
    assert {path.parts[-3] for path in files_before ^ data_files(silver.path)} == {
        "year_month=202501"
    }
    assert silver.read().count() == 2 * NUM_TRIPS - 5


def test_incremental_refresh_shuffles_only_redeliveries_and_duplicates(
    spark, warehouse, rides
):
    silver = warehouse.silver(FHVHV)
    silver.replace(clean(rides.filter(FIRST_DELIVERY_FILTER), FHVHV))
    assert (
        measure_shuffle_bytes(spark, lambda: update_silver(rides, FHVHV, silver))
        < 20 * NUM_TRIPS
    )
    count_exprs = (
        "count(*)",
        f"count(DISTINCT {FHVHV.id_column})",
        "count_if(tips = 9)",
        "count_if(tips = 0.5)",
    )
    assert values(silver.read(), *count_exprs) == [
        (2 * NUM_TRIPS, 2 * NUM_TRIPS, 35, 15)
    ]


def test_upsert_scans_rows_for_new_weeks_once(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    fact = warehouse.fact(FHVHV)
    silver.replace(clean(rides, FHVHV))
    fact.replace(silver.read_months([202501]))
    assert (
        count_input_rows(
            spark, lambda: fact.upsert(silver.read_months([202502]), is_scan=True)
        )
        == NUM_TRIPS
    )
    assert_same_rows(fact.read_complete(), silver.read())


def test_upsert_scans_ids_of_existing_week_once(spark, warehouse, rides):
    silver = warehouse.silver(FHVHV)
    fact = warehouse.fact(FHVHV)
    fact.replace(
        clean(rides.filter(f"{FIRST_DELIVERY_FILTER} AND trip_miles > 1"), FHVHV)
    )
    silver.replace(
        clean(rides.filter(f"{FIRST_DELIVERY_FILTER} AND trip_miles = 1"), FHVHV)
    )
    assert (
        count_input_rows(spark, lambda: fact.upsert(silver.read(), is_scan=True))
        < 1.1 * NUM_TRIPS
    )
    assert_same_rows(
        fact.read_complete(), clean(rides.filter(FIRST_DELIVERY_FILTER), FHVHV)
    )
