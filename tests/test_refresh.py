"""Test incremental refreshes of silver and gold: data scanned, partitions rewritten and failure recovery."""

from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.failures import crashing_mid_swap
from tests.rows import FIRST, SECOND, THIRD, bronze, data_files, make_trip, utc, values
from tripflow.feeds import FHV, YELLOW
from tripflow.plans.corrections import Delivery, backfill, rebuild_feed, retract
from tripflow.plans.gold import LateTripPolicy, update_fact, update_summary
from tripflow.plans.quality import check_report, check_silver
from tripflow.plans.refresh import describe_tables, refresh, refresh_feed, refresh_gold
from tripflow.plans.silver import update_silver
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.tables import IncompleteTableError

JANUARY = "2025-01-15"
FEBRUARY = "2025-02-15"
MARCH = "2025-03-15"


def yellow_tables(warehouse):
    return warehouse.silver(YELLOW), warehouse.fact(YELLOW), warehouse.daily_summary()


def test_refresh_rewrites_only_changed_months_and_is_idempotent(spark, warehouse):
    initial_trips = [
        make_trip(YELLOW, JANUARY),
        make_trip(YELLOW, FEBRUARY),
        make_trip(YELLOW, None),
    ]
    late_trips = [
        make_trip(YELLOW, FEBRUARY, tip_amount=5.0, ingestion_at=SECOND),
        make_trip(YELLOW, FEBRUARY, fare_amount=11.0, ingestion_at=SECOND),
        make_trip(YELLOW, None, tip_amount=7.0, ingestion_at=SECOND),
        make_trip(YELLOW, JANUARY, mta_tax=-1.0, ingestion_at=THIRD),
    ]
    refresh_feed(warehouse, YELLOW, bronze(spark, YELLOW, *initial_trips))
    first_files = data_files(warehouse.root)
    refresh_feed(warehouse, YELLOW, bronze(spark, YELLOW, *initial_trips, *late_trips))
    second_files = data_files(warehouse.root)
    refresh_feed(warehouse, YELLOW, bronze(spark, YELLOW, *initial_trips, *late_trips))

    assert data_files(warehouse.root) == second_files
    assert [path.parts[-3] for path in first_files & second_files] == [
        "year_month=202501"
    ] * 3
    assert_same_rows(warehouse.fact(YELLOW).read(), warehouse.silver(YELLOW).read())
    assert values(
        warehouse.daily_summary().read(),
        "month(pickup_date)",
        "total_trips",
        "total_tip_amount",
    ) == [
        (1, 1, 2.0),
        (2, 2, 7.0),
        (None, 1, 7.0),
    ]


def test_replace_policy_drops_earlier_trips_from_group_totals(spark, warehouse):
    silver = warehouse.silver(YELLOW)
    summary = warehouse.daily_summary()
    for ingestion_at, fares in ((FIRST, (1.0, 2.0)), (SECOND, (3.0,))):
        new_trips = [
            make_trip(YELLOW, fare_amount=fare, ingestion_at=ingestion_at)
            for fare in fares
        ]
        update_silver(bronze(spark, YELLOW, *new_trips), YELLOW, silver)
        update_summary(silver, summary, LateTripPolicy.REPLACE)
    assert values(summary.read(), "total_trips", "total_fare_amount") == [(1, 3.0)]


@pytest.mark.parametrize(("feed", "loaded"), [(YELLOW, 2), (FHV, 1)], ids=str)
def test_empty_table_loads_all_rows_above_initial_watermark(
    spark, warehouse, feed, loaded
):
    silver = warehouse.silver(feed)
    update_silver(bronze(spark, feed, make_trip(feed, seconds=0)), feed, silver)
    assert silver.is_built() and silver.read().isEmpty()
    update_silver(
        bronze(
            spark,
            feed,
            make_trip(feed),
            make_trip(feed, MARCH, ingestion_at=utc("1900-01-01")),
        ),
        feed,
        silver,
    )
    assert silver.read().count() == loaded


def test_mid_swap_crash_recovery_preserves_trips_with_invalid_updates(
    spark, warehouse, tmp_path
):
    initial_trips = [
        make_trip(YELLOW, JANUARY),
        make_trip(YELLOW, JANUARY, vendorid=2),
        make_trip(YELLOW, FEBRUARY),
    ]
    late_trips = [
        make_trip(YELLOW, JANUARY, mta_tax=-1.0, ingestion_at=SECOND),
        make_trip(YELLOW, JANUARY, vendorid=2, tip_amount=5.0, ingestion_at=SECOND),
        make_trip(YELLOW, FEBRUARY, tip_amount=7.0, ingestion_at=SECOND),
        make_trip(YELLOW, MARCH, ingestion_at=SECOND),
    ]
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    bronze_df = bronze(spark, YELLOW, *initial_trips, *late_trips)
    for target in (warehouse, baseline):
        refresh_feed(target, YELLOW, bronze(spark, YELLOW, *initial_trips))
    refresh_feed(baseline, YELLOW, bronze_df)

    with crashing_mid_swap():
        refresh_feed(warehouse, YELLOW, bronze_df)
    assert values(
        warehouse.silver(YELLOW).read(), f"month({YELLOW.pickup})", "ingestion_at"
    ) == [(2, SECOND)]
    with pytest.raises(IncompleteTableError):
        update_fact(warehouse.silver(YELLOW), warehouse.fact(YELLOW))
    update_silver(bronze_df, YELLOW, warehouse.silver(YELLOW))
    with crashing_mid_swap():
        refresh_feed(warehouse, YELLOW, bronze_df)

    refresh_feed(warehouse, YELLOW, bronze_df)
    assert warehouse.fact(YELLOW).read().count() == 4
    for recovered, expected in zip(yellow_tables(warehouse), yellow_tables(baseline)):
        assert_same_rows(recovered.read_complete(), expected.read())


def test_truncated_marker_file_triggers_full_load_without_data_loss(spark, warehouse):
    silver = warehouse.silver(FHV)
    update_silver(
        bronze(spark, FHV, make_trip(FHV, JANUARY, ingestion_at=THIRD)), FHV, silver
    )
    Path(silver.path, "_note").write_text("")
    update_silver(bronze(spark, FHV, make_trip(FHV, FEBRUARY)), FHV, silver)
    assert values(silver.read(), "month(pickup_datetime)") == [1, 2]
    assert silver.is_built()


def test_gold_catches_up_when_silver_is_already_current(spark, warehouse):
    bronze_df = bronze(
        spark,
        YELLOW,
        make_trip(YELLOW),
        make_trip(YELLOW, fare_amount=11.0, ingestion_at=SECOND),
    )
    refresh_feed(warehouse, YELLOW, bronze_df.filter("fare_amount = 10"))
    update_silver(bronze_df, YELLOW, warehouse.silver(YELLOW))
    refresh_feed(warehouse, YELLOW, bronze_df)
    assert warehouse.fact(YELLOW).read().count() == 2
    assert values(warehouse.daily_summary().read(), "total_trips") == [2]


def test_backfill_rewrites_one_month_and_rebuild_rewrites_all_months_in_every_layer(
    spark, warehouse
):
    valid_trips = [
        make_trip(YELLOW, day)
        for day in ("2024-12-31 23:59:59.999999", "2025-01-01", MARCH)
    ]
    invalid_updates = [
        row | {"mta_tax": -1.0, "ingestion_at": SECOND} for row in valid_trips[:2]
    ]
    bronze_df = bronze(spark, YELLOW, *valid_trips, *invalid_updates)
    tables = yellow_tables(warehouse)
    refresh_feed(warehouse, YELLOW, bronze(spark, YELLOW, *valid_trips))
    old_files = data_files(warehouse.root)

    backfill(warehouse, YELLOW, bronze_df, date(2024, 12, 1))
    assert [values(table.read(), f"month({table.event_time})") for table in tables] == [
        [1, 3]
    ] * 3
    assert {path.parts[-3] for path in old_files - data_files(warehouse.root)} == {
        "year_month=202412"
    }

    rebuild_feed(warehouse, YELLOW, bronze_df)
    assert [values(table.read(), f"month({table.event_time})") for table in tables] == [
        [3]
    ] * 3


def corrupt_data_pages(path: Path) -> None:
    """Overwrite a Parquet file's data pages with invalid bytes, leaving only the footer readable."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
    )
    path.with_name(f".{path.name}.crc").unlink()


def test_incremental_quality_checks_match_full_report(spark, warehouse):
    initial_trips = [
        make_trip(YELLOW, day, vendorid=9, payment_type=0, pulocationid=0)
        for day in (JANUARY, FEBRUARY, MARCH, None)
    ]
    initial_trips += [make_trip(YELLOW, MARCH, ratecodeid=7)]
    late_trips = [
        make_trip(YELLOW, FEBRUARY, vendorid=8, ingestion_at=SECOND),
        make_trip(YELLOW, MARCH, ingestion_at=SECOND),
    ]
    for rows, vendor_failures, rate_code_failures in (
        (initial_trips, 1, 1),
        (initial_trips + late_trips, 2, 0),
    ):
        report_df = refresh(
            warehouse, {YELLOW: bronze(spark, YELLOW, *rows)}, {}
        ).report
        assert_same_rows(
            report_df, check_report({YELLOW: warehouse.silver(YELLOW).read()})
        )
        failures = dict(
            values(
                report_df.filter("check_type = 'accepted_values'"),
                "column_name",
                "failures",
            )
        )
        assert (failures["vendorid"], failures["ratecodeid"]) == (
            vendor_failures,
            rate_code_failures,
        )


def test_refresh_without_new_rows_reads_no_trip_data(spark, warehouse):
    bronze_by_feed = {
        YELLOW: bronze(
            spark, YELLOW, make_trip(YELLOW, vendorid=9), make_trip(YELLOW, MARCH)
        )
    }
    report = refresh(warehouse, bronze_by_feed, {}).report.toArrow()
    for path in {
        path for table in yellow_tables(warehouse) for path in data_files(table.path)
    }:
        corrupt_data_pages(path)
    assert_same_rows(refresh(warehouse, bronze_by_feed, {}).report, report)


def test_describe_tables_reads_no_trip_data(spark, warehouse):
    trips = [
        make_trip(YELLOW),
        make_trip(YELLOW),
        make_trip(YELLOW, vendorid=None),
        make_trip(YELLOW, None, ingestion_at=SECOND),
    ]
    refresh_feed(
        warehouse,
        YELLOW,
        bronze(spark, YELLOW, *trips, make_trip(YELLOW, fare_amount=None)),
    )
    tables = dict(zip(("silver", "fact", "summary"), yellow_tables(warehouse)))
    for path in data_files(warehouse.root):
        corrupt_data_pages(path)
    stats_df = describe_tables(tables)
    assert stats_df.sparkSession is spark
    assert values(stats_df, "table_name", "row_count", "latest_change") == [
        ("fact", 4, SECOND),
        ("silver", 4, SECOND),
        ("summary", 3, SECOND),
    ]


def test_describe_tables_rejects_missing_tables_and_counts_empty_tables(
    spark, warehouse
):
    tables = {"empty": warehouse.silver(YELLOW), "emptied": warehouse.silver(FHV)}
    with pytest.raises(IncompleteTableError):
        describe_tables(tables)
    update_silver(bronze(spark, YELLOW), YELLOW, tables["empty"])
    update_silver(bronze(spark, FHV, make_trip(FHV)), FHV, tables["emptied"])
    backfill(warehouse, FHV, bronze(spark, FHV), date(2025, 1, 1))
    assert (
        values(describe_tables(tables), "row_count", "latest_change") == [(0, None)] * 2
    )


def test_describe_tables_reuses_precomputed_stats_with_latest_checks(spark, warehouse):
    update_silver(bronze(spark, FHV, make_trip(FHV, None)), FHV, warehouse.silver(FHV))
    precomputed_df = describe_tables({"silver_fhv": warehouse.silver(FHV)})
    stats_df = describe_tables({}, check_silver(warehouse, [FHV]), precomputed_df)
    assert values(stats_df, *stats_df.columns) == [("silver_fhv", 1, FIRST, 2, 0)]


def test_quality_checks_reject_missing_table_and_pass_on_empty_table(spark, warehouse):
    with pytest.raises(IncompleteTableError, match="silver_fhv is missing"):
        check_silver(warehouse, [FHV])
    update_silver(bronze(spark, FHV), FHV, warehouse.silver(FHV))
    assert set(values(check_silver(warehouse, [FHV]).report, "status")) == {"pass"}


def test_backfill_requires_loaded_table(spark, warehouse):
    with pytest.raises(IncompleteTableError):
        backfill(warehouse, FHV, bronze(spark, FHV, make_trip(FHV)), date(2025, 1, 1))


def test_refresh_after_backfill_does_not_skip_pending_rows(spark, warehouse):
    pending_trips = [
        make_trip(FHV, day, sr_flag=1, ingestion_at=SECOND)
        for day in (JANUARY, FEBRUARY)
    ]
    bronze_df = bronze(spark, FHV, make_trip(FHV, JANUARY), *pending_trips)
    update_silver(
        bronze(spark, FHV, make_trip(FHV, JANUARY)), FHV, warehouse.silver(FHV)
    )
    backfill(warehouse, FHV, bronze_df, date(2025, 1, 1))
    refresh_gold(warehouse, FHV)
    assert values(warehouse.fact(FHV).read_complete(), "month(pickup_datetime)") == [
        1,
        1,
    ]
    refresh_feed(warehouse, FHV, bronze_df)
    assert values(warehouse.fact(FHV).read_complete(), "month(pickup_datetime)") == [
        1,
        1,
        2,
    ]
    assert warehouse.fact(FHV).held_mark() is None


def test_retracted_delivery_is_removed_and_never_reloaded(spark, warehouse, tmp_path):
    bad_delivery = {"source_file": "yellow_bad.parquet", "ingestion_at": THIRD}
    valid_trips = [
        make_trip(YELLOW, JANUARY),
        make_trip(YELLOW, MARCH, **bad_delivery | {"ingestion_at": SECOND}),
    ]
    bronze_df = bronze(
        spark,
        YELLOW,
        *valid_trips,
        make_trip(YELLOW, JANUARY, tip_amount=99.0, **bad_delivery),
        make_trip(YELLOW, None, **bad_delivery),
    )
    baseline = Warehouse(spark, str(tmp_path / "expected"))
    rebuild_feed(baseline, YELLOW, bronze(spark, YELLOW, *valid_trips))
    refresh_feed(warehouse, YELLOW, bronze_df)

    def retract_delivery(*args):
        retract(*args, Delivery(*bad_delivery.values()))

    for job in (retract_delivery, retract_delivery, refresh_feed, rebuild_feed):
        job(warehouse, YELLOW, bronze_df)
        for actual, expected in zip(yellow_tables(warehouse), yellow_tables(baseline)):
            assert_same_rows(actual.read_complete(), expected.read())
