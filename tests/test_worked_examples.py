"""Tests for reports and audits on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from tests.rows import FIRST, SECOND, THIRD, make_trip, utc, values, write_file
from tripflow.audits import queries as audits
from tripflow.feeds import FEEDS, FHV, FHVHV, GREEN, YELLOW
from tripflow.feeds.lookups import LOOKUPS, PAYMENT_TYPES, VENDORS, ZONES
from tripflow.plans.catalog import BronzeExport
from tripflow.reports import queries as reports

# Zone 10 is renamed in the second snapshot and deleted in the third. Zone 11 and vendor 1 never change.
SNAPSHOTS = (FIRST, SECOND, THIRD)
LOOKUP_ROWS = {
    ZONES: [
        (10, "North", "Old Market", "Core", FIRST),
        (10, "North", "New Market", "Core", SECOND),
        *((11, "South", "Docks", "Outer", snapshot_at) for snapshot_at in SNAPSHOTS),
    ],
    VENDORS: [
        (1, "Meterco", "Meterco Ltd", "Yes", snapshot_at) for snapshot_at in SNAPSHOTS
    ],
    PAYMENT_TYPES: [(1, "Card", None)],
}


@pytest.fixture
def export(tmp_path):
    """Return a factory that writes a bronze export from the given trips per feed and returns its directory."""

    def write_export(**trips_by_feed: list[dict]) -> str:
        for feed in FEEDS:
            write_file(
                tmp_path / f"{feed.name}_trips.parquet",
                feed.bronze_schema,
                *trips_by_feed.get(feed.name, []),
            )
        for lookup in LOOKUPS:
            schema = lookup.schema | (
                {"snapshot_at": "timestamp"} if lookup.versioned else {}
            )
            write_file(
                tmp_path / f"{lookup.name}.parquet",
                schema,
                *LOOKUP_ROWS.get(lookup, []),
            )
        return str(tmp_path)

    return write_export


def yellow_ids_by_fare(spark, data_dir: str) -> dict[float, str]:
    return dict(
        values(
            BronzeExport(spark, data_dir).trips(YELLOW), "fare_amount", YELLOW.id_column
        )
    )


def test_refund_matching_pairs_reversals_and_charges_in_ingestion_order(spark, export):
    records = [
        (10, 13.5, SECOND),
        (11, 13.5, THIRD),
        (-10, -13.5, FIRST),
        (-11, -13.5, SECOND),
        (-12, -13.5, THIRD),
    ]
    records += [(-13, -13.51, FIRST)]
    columns = ("fare_amount", "total_amount", "ingestion_at")
    rows = [
        make_trip(YELLOW, vendorid=None, **dict(zip(columns, record)))
        for record in records
    ]
    data_dir = export(yellow=[*rows, make_trip(YELLOW, fare_amount=14.0)])
    ids = yellow_ids_by_fare(spark, data_dir)
    assert set(
        values(
            audits.refund_matching(spark, data_dir),
            "reversal_id",
            "charge_id",
            "charge_ingestion_at",
        )
    ) == {
        (ids[-10], ids[10], SECOND),
        (ids[-11], ids[11], THIRD),
        (ids[-12], None, None),
        (ids[-13], None, None),
    }


def test_corrected_fares_reference_latest_version_and_exclude_reversals(spark, export):
    fares = {10.0: FIRST, 11.0: SECOND, 12.0: SECOND, -10.0: THIRD}
    rows = [
        make_trip(YELLOW, fare_amount=fare, total_amount=fare, ingestion_at=ts)
        for fare, ts in fares.items()
    ]
    data_dir = export(
        yellow=[*rows, make_trip(YELLOW, fare_amount=13.0, passenger_count=2)]
    )
    ids = yellow_ids_by_fare(spark, data_dir)
    current_fare, tied_fare = sorted((11.0, 12.0), key=ids.get)
    result = audits.corrected_fare_resends(spark, data_dir)
    assert values(
        result, "superseded_total", "superseded_at", "current_total", "current_id"
    ) == [
        (10.0, FIRST, current_fare, ids[current_fare]),
        (tied_fare, SECOND, current_fare, ids[current_fare]),
    ]


def test_rebuild_differences_reports_added_changed_and_removed_trips(spark, export):
    old = [make_trip(FHVHV, pulocationid=zone) for zone in (1, 2, 3)]
    updates = [{}, {"tips": 2.0}, {"driver_pay": -1.0}, {"base_passenger_fare": 30.0}]
    new = [
        make_trip(FHVHV, pulocationid=zone, ingestion_at=THIRD, **changes)
        for zone, changes in enumerate(updates, 1)
    ]
    result = audits.rebuild_differences(spark, export(fhvhv=old + new))
    assert values(result, *result.columns[1:]) == [
        ("added", None, None, 30.0, None, 1.0),
        ("changed", "platform_fee,tips", 20.0, 20.0, 1.0, 2.0),
        ("removed", None, 20.0, None, 1.0, None),
    ]


def test_version_history_skips_unchanged_amounts_and_tracks_reverted_values(
    spark, export
):
    last_ingestion_at = utc("2025-05-01")
    tips = [
        (None, FIRST),
        (None, SECOND),
        (0.0, THIRD),
        (5.0, THIRD),
        (None, last_ingestion_at),
    ]
    invalid_trip = make_trip(FHVHV, trip_miles=0.0)
    data_dir = export(
        fhvhv=[
            invalid_trip,
            *(make_trip(FHVHV, tips=tip, ingestion_at=ts) for tip, ts in tips),
        ]
    )
    assert values(
        audits.trip_version_history(spark, data_dir),
        "version_number",
        "tips",
        "valid_from",
        "valid_to",
    ) == [
        (1, None, FIRST, THIRD),
        (2, 0.0, THIRD, last_ingestion_at),
        (3, None, last_ingestion_at, None),
    ]


def test_previous_market_share_is_null_after_gap_month(spark, export):
    yellow = [
        make_trip(YELLOW, day, pulocationid=11)
        for day in ("2024-12-31 23:59", "2025-01-01", "2025-03-01")
    ]
    green = [make_trip(GREEN, f"2024-12-0{day}", pulocationid=11) for day in (1, 2, 3)]
    deleted_zone_trips = [make_trip(FHV, "2025-01-01"), make_trip(FHV, None)]
    result = reports.market_share(
        spark, export(yellow=yellow, green=green, fhv=deleted_zone_trips)
    )
    assert values(result, *result.columns) == [
        (date(2024, 12, 1), "South", "green", 3, 0.75, None),
        (date(2024, 12, 1), "South", "yellow", 1, 0.25, None),
        (date(2025, 1, 1), "South", "yellow", 1, 1.0, 0.25),
        (date(2025, 1, 1), None, "fhv", 1, 1.0, None),
        (date(2025, 3, 1), "South", "yellow", 1, 1.0, None),
    ]


def test_tips_are_bucketed_by_exact_percentage(spark, export):
    tips = [3.0, 2.99, 0.004, 0.005, 25.0, -1.0, None]
    rows = [
        make_trip(YELLOW, seconds=60 + index, fare_amount=20.0, tip_amount=tip)
        for index, tip in enumerate(tips)
    ]
    result = reports.tipping_profile(spark, export(yellow=rows))
    assert values(result, *result.columns[2:]) == [
        (0, "Card", 2, 1, 0.01, 0.4),
        (10, "Card", 1, 0, 2.99, 0.2),
        (15, "Card", 1, 0, 3.0, 0.2),
        (50, "Card", 1, 0, 25.0, 0.2),
    ]


def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark, export):
    expected = {
        "2025-01-31 23:59:59.999999": (None, None, None),
        "2025-02-01": ("Old Market", FIRST, "Meterco"),
        "2025-03-14 23:59:59.999999": ("Old Market", FIRST, "Meterco"),
        "2025-03-15": ("New Market", SECOND, "Meterco"),
        "2025-04-15": (None, None, "Meterco"),
        None: (None, None, None),
    }
    result = reports.star_as_of_pickup(
        spark, export(yellow=[make_trip(YELLOW, pickup_at) for pickup_at in expected])
    )
    rows = values(
        result, YELLOW.pickup, "pickup_zone", "zone_valid_from", "vendor_name"
    )
    assert [row[1:] for row in rows] == list(expected.values())


def test_rolling_window_spans_calendar_days_not_rows(spark, export):
    totals = [
        ("2025-01-25", 1, 1.0),
        ("2025-01-26", 1, 2.0),
        ("2025-01-26", 2, 4.0),
        ("2025-02-01", 1, 8.0),
    ]
    totals += [("2025-02-09", 1, None)]
    data_dir = export(
        yellow=[
            make_trip(YELLOW, day, vendorid=vendor, total_amount=total)
            for day, vendor, total in totals
        ]
    )
    result = reports.zone_rolling_trend(spark, data_dir)
    assert values(result, *result.columns[1:]) == [
        (date(2025, 1, 25), 1, 1, 0, 1.0, 1.0, 1.0),
        (date(2025, 1, 26), 2, 3, 0, 6.0, 7.0, 7.0),
        (date(2025, 2, 1), 1, 3, 1, 8.0, 14.0, 8.0),
        (date(2025, 2, 9), 1, 1, 0, 0.0, 0.0, 8.0),
    ]


def test_trip_is_withdrawn_only_if_missing_from_all_current_files(spark, export):
    zones_by_delivery = {
        ("a", FIRST): (1, 2, 3, -4),
        ("a", SECOND): (1,),
        ("b", FIRST): (3,),
    }
    rows = [
        make_trip(FHV, pulocationid=zone, source_file=file_name, ingestion_at=ts)
        for (file_name, ts), zones in zones_by_delivery.items()
        for zone in zones
    ]
    data_dir = export(fhv=rows)
    ids = dict(
        values(BronzeExport(spark, data_dir).trips(FHV), "pulocationid", FHV.id_column)
    )
    result = values(
        audits.withdrawn_trips(spark, data_dir),
        "trip_id",
        "source_file",
        "ingestion_at",
        "replaced_at",
    )
    assert result == [(ids[2], "a", FIRST, SECOND)]


def test_label_counts_exclude_duplicates(spark, export):
    rows = [
        *(make_trip(GREEN, passenger_count=count) for count in (1, 1, 0, 7)),
        make_trip(GREEN, seconds=0),
    ]
    result = audits.label_counts(spark, export(green=rows))
    assert values(result, *result.columns[1:]) == [
        ("data_completeness_flag", "Complete", 3, 1, 0.75),
        ("data_completeness_flag", "Not_recorded", 1, 1, 0.25),
        ("row_quality_flag", "invalid_passenger_count", 1, 0, 0.25),
        ("row_quality_flag", "invalid_pickup_and_drop_time", 1, 0, 0.25),
        ("row_quality_flag", "valid", 2, 2, 0.5),
    ]
