"""Synthetic and deliberately malformed rows covering edge cases missing from the sample data."""

from __future__ import annotations

from math import inf, nan

from tests.rows import FIRST, SECOND, THIRD, make_trip, utc
from tripflow.feeds import FHV, FHVHV, GREEN, YELLOW, Feed


def _common_edge_case_rows(feed: Feed) -> list[dict]:
    null_row = make_trip(feed) | dict.fromkeys(feed.raw_schema)
    return [
        null_row,
        null_row | {"ingestion_at": THIRD},
        *[make_trip(feed, "2025-01-02 03:04:05")] * 500,
        # A trip duplicated across two files with the same ingestion time, and a trip ingested exactly at a cutoff.
        make_trip(feed, "2025-01-03", source_file=f"{feed.name}_é.parquet"),
        make_trip(feed, "2025-01-03", source_file=f"{feed.name}_z.parquet"),
        make_trip(feed, "2025-01-04", ingestion_at=utc("2025-03-01")),
        # New York DST transitions, a month boundary, fractional seconds and pre-epoch timestamps.
        make_trip(feed, "2025-03-09 02:30:00", seconds=2400),
        make_trip(feed, "2025-03-09 06:50:00", seconds=1200),
        make_trip(feed, "2024-11-03 05:50:00", seconds=1200),
        make_trip(feed, "2025-01-31 23:59:59.999999", seconds=1),
        make_trip(feed, "2025-02-01 00:00:00.120000", seconds=0.999999),
        make_trip(feed, "1969-12-31 23:59:30.500000", seconds=45),
        make_trip(feed, "2025-01-05", seconds=123 * 3600),
    ]


def _metered_edge_case_rows(feed: Feed) -> list[dict]:
    reversal = {"fare_amount": -10.0, "total_amount": -13.5, "payment_type": 4}
    return [
        *_common_edge_case_rows(feed),
        *(
            make_trip(feed, "2025-01-06", total_amount=total)
            for total in (1e7, 123456789.5, 2.5e-4, 0.001, 0.0)
        ),
        make_trip(feed, "2025-01-06", total_amount=-0.0, ingestion_at=SECOND),
        make_trip(feed, "2025-01-07", fare_amount=nan),
        make_trip(feed, "2025-01-07", trip_distance=nan),
        make_trip(feed, "2025-01-07", pulocationid=901, tip_amount=nan),
        make_trip(feed, "2025-01-07", pulocationid=902, total_amount=inf),
        make_trip(feed, "2025-01-07", pulocationid=903, fare_amount=-inf),
        # Averages and sums that fall on a half-cent rounding boundary.
        *(
            make_trip(feed, "2025-01-08", pulocationid=904, fare_amount=fare)
            for fare in (10.01, 10.02)
        ),
        *(
            make_trip(feed, "2025-01-08", pulocationid=905, fare_amount=fare)
            for fare in (-10.01, -10.02)
        ),
        make_trip(
            feed,
            "2025-01-08",
            pulocationid=906,
            fare_amount=1.005,
            tip_amount=0.004,
            total_amount=2.505,
        ),
        make_trip(
            feed,
            "2025-01-08",
            pulocationid=907,
            fare_amount=None,
            tip_amount=None,
            total_amount=None,
        ),
        # Three reversals for two charges.
        *(
            make_trip(feed, "2025-01-09", vendorid=None, passenger_count=count)
            for count in (1, 2)
        ),
        *(
            make_trip(
                feed, "2025-01-09", vendorid=None, passenger_count=count, **reversal
            )
            for count in (1, 2, 3)
        ),
        # A valid trip redelivered with invalid values, and duplicates that tie on ingestion time.
        make_trip(feed, "2025-01-10"),
        make_trip(feed, "2025-01-10", mta_tax=-0.5, ingestion_at=THIRD),
        *(
            make_trip(feed, "2025-01-11", tip_amount=tip)
            for tip in (None, 3.0, nan, 1.0)
        ),
    ]


def _fhv_edge_case_rows() -> list[dict]:
    chain = [f"B7{i:03}" for i in range(12)]
    return [
        *_common_edge_case_rows(FHV),
        *(
            make_trip(FHV, dispatching_base_num=src, affiliated_base_number=dst)
            for src, dst in zip(chain, chain[1:])
        ),
        *(
            make_trip(FHV, affiliated_base_number=base)
            for base in (" b7000 ", "B7001\n", "\tB7002", "B", "B٣", "", None)
        ),
        *(
            make_trip(FHV, f"2025-01-31 {time}", dispatching_base_num="B8")
            for time in ("22:45", "23:15:00.000001", "23:45")
        ),
        make_trip(FHV, "2025-02-01 00:15", dispatching_base_num="B8"),
    ]


def _fhvhv_edge_case_rows() -> list[dict]:
    timings = [
        ("23:59:30", 600),
        ("23:59:30", 660),
        ("23:59:30", 660.000001),
        ("23:58:30", 700),
        ("23:58:29.999", 660),
    ]
    return [
        *_common_edge_case_rows(FHVHV),
        *(
            make_trip(FHVHV, "2025-01-06", **{column: nan})
            for column in ("trip_miles", "base_passenger_fare", "driver_pay")
        ),
        make_trip(
            FHVHV, "2025-01-07", hvfhs_license_num="", dispatching_base_num="", tips=nan
        ),
        make_trip(
            FHVHV,
            "2025-03-07",
            hvfhs_license_num="HV9999",
            pulocationid=908,
            airport_fee=nan,
            tips=inf,
        ),
        *(make_trip(FHVHV, f"2025-01-08 {time}", seconds) for time, seconds in timings),
        *(
            make_trip(FHVHV, "2025-01-09 00:00:30", 570, trip_time=trip_time)
            for trip_time in (570, 571, 572)
        ),
        # A tip that is updated and then reverted, and duplicates that differ only in omitted fields.
        *(
            make_trip(FHVHV, "2025-01-10", tips=None, ingestion_at=ingestion_at)
            for ingestion_at in (FIRST, THIRD)
        ),
        make_trip(FHVHV, "2025-01-10", tips=0.0, ingestion_at=SECOND),
        make_trip(FHVHV, "2025-01-11", tolls=None, tips=1.0),
        make_trip(FHVHV, "2025-01-11", tolls=0.0, tips=2.0),
        make_trip(FHVHV, "2025-01-12"),
        make_trip(FHVHV, "2025-01-12", driver_pay=99.0, ingestion_at=THIRD),
    ]


_INBOX_NAMES = (
    ".parquet",
    "_yellow.parquet",
    "FHVHV.parquet ",
    "fhv/.parquet",
    "Green.parquet.parquet",
    "",
)

EDGE_CASE_ROWS = {
    "yellow_trips": _metered_edge_case_rows(YELLOW),
    "green_trips": _metered_edge_case_rows(GREEN),
    "fhv_trips": _fhv_edge_case_rows(),
    "fhvhv_trips": _fhvhv_edge_case_rows(),
    "yellow_drifted": [],
    "inbox_files": [
        {"file_name": name, "delivered_at": FIRST} for name in _INBOX_NAMES
    ],
    "zone_lookups": [{"locationid": 10, "snapshot_at": utc("2025-01-04")}],
    "vendor_lookups": [
        {"vendorid": 1, "vendor_name": "", "snapshot_at": utc("2025-01-04")}
    ],
    "rate_codes": [{"ratecodeid": 0}],
    "payment_types": [
        {
            "payment_type_id": 77,
            "payment_type_name": ' "two"\r\nlines, \\',
            "description": "",
        }
    ],
    "trip_types": [],
}
