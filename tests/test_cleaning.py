"""Tests for the business rules used in cleaning: boundary values, rule precedence and null handling."""

from datetime import timedelta
from math import nan

import pytest

from tests.rows import FIRST, SECOND, bronze, make_trip, values
from tripflow.feeds import FEEDS, FHV, FHVHV, GREEN, YELLOW
from tripflow.operators.labels import label
from tripflow.plans.silver import clean

NEGATIVE_FARE = {"fare_amount": -5.0}
MISSING_VENDOR_FIELDS = {
    "passenger_count": None,
    "ratecodeid": None,
    "store_and_fwd_flag": None,
}

METERED_QUALITY_CASES = [
    ({"seconds": 0.999}, "invalid_pickup_and_drop_time"),
    ({"seconds": -60, "trip_distance": 101.0}, "invalid_pickup_and_drop_time"),
    ({"seconds": 1}, "valid"),
    ({"at": None}, "valid"),
    ({"trip_distance": -0.01}, "invalid_distance"),
    ({"trip_distance": 0.0}, "valid"),
    ({"trip_distance": 100.0}, "valid"),
    ({"trip_distance": 100.01}, "invalid_distance"),
    ({"trip_distance": nan}, "invalid_distance"),
    ({"passenger_count": 0}, "valid"),
    ({"passenger_count": 6}, "valid"),
    ({"improvement_surcharge": -1.0}, "invalid_surcharge"),
    ({**NEGATIVE_FARE, "payment_type": 1}, "suspicious_negative_fare"),
    ({**NEGATIVE_FARE, "payment_type": 4}, "valid_refund"),
    ({**NEGATIVE_FARE, "payment_type": None}, "valid"),
    ({**NEGATIVE_FARE, "payment_type": 4, "mta_tax": -0.5}, "invalid_tax"),
    ({"total_amount": -5.0}, "suspicious_negative_total"),
]
METERED_COMPLETENESS_CASES = [
    ({}, "Complete"),
    ({**MISSING_VENDOR_FIELDS, "passenger_count": 0}, "Not_recorded"),
    ({**MISSING_VENDOR_FIELDS, "passenger_count": 2}, "Complete"),
    ({**MISSING_VENDOR_FIELDS, "store_and_fwd_flag": ""}, "Partial_null"),
    ({**MISSING_VENDOR_FIELDS, "ratecodeid": 1}, "Partial_null"),
]
CASES = {
    (YELLOW, "row_quality_flag"): [
        *METERED_QUALITY_CASES,
        ({"passenger_count": 7}, "invalid_passenger"),
        ({"fare_amount": 500.0}, "valid"),
        ({"fare_amount": 500.01}, "invalid_fare_amount"),
        ({"total_amount": -5.0, "payment_type": 6}, "valid"),
    ],
    (GREEN, "row_quality_flag"): [
        *METERED_QUALITY_CASES,
        ({"passenger_count": -1}, "invalid_passenger_count"),
        ({"fare_amount": 400.0}, "valid"),
        ({"fare_amount": 400.01}, "invalid_fare_amount"),
        (
            {"total_amount": -5.0, "fare_amount": None, "payment_type": 6},
            "valid_refund",
        ),
    ],
    (YELLOW, "data_completeness_flag"): [
        *METERED_COMPLETENESS_CASES,
        (MISSING_VENDOR_FIELDS, "Incomplete_vendor_feed"),
    ],
    (GREEN, "data_completeness_flag"): [
        *METERED_COMPLETENESS_CASES,
        (MISSING_VENDOR_FIELDS, "Vendor_feed_incomplete"),
    ],
    (FHV, "row_quality"): [
        ({"seconds": 0.2, "pulocationid": -1}, "invalid_pu_do_time"),
        ({"pulocationid": -1, "dolocationid": -1}, "invalid_pu_location"),
        ({"pulocationid": None, "dolocationid": -1}, "invalid_do_location"),
        ({"at": None, "pulocationid": 0}, "valid_row"),
    ],
    (FHV, "location_flag"): [
        ({}, "Complete_pu_do_zone"),
        ({"pulocationid": None}, "unknown_pickup_zone"),
        ({"dolocationid": None}, "unknown_dropoff_zone"),
        ({"pulocationid": None, "dolocationid": None}, "unknown_pickup_dropoff_zone"),
    ],
    (FHV, "dispatch_type_flag"): [
        ({}, "self_dispatched"),
        ({"affiliated_base_number": "b01000"}, "cross_base_dispatch"),
        (
            {"dispatching_base_num": "", "affiliated_base_number": None},
            "non_affiliated_or_independent",
        ),
        (
            {"dispatching_base_num": None, "affiliated_base_number": None},
            "invalid_no_dispatcher",
        ),
    ],
    (FHVHV, "dispatch_routing_flag"): [
        ({}, "direct_dispatch"),
        ({"originating_base_num": "B01000"}, "same_base_dispatch"),
        ({"originating_base_num": "B01000 "}, "cross_base_dispatch"),
        ({"dispatching_base_num": None}, "unknown"),
    ],
    (FHVHV, "row_quality_flag"): [
        (
            {"hvfhs_license_num": None, "dispatching_base_num": None},
            "invalid_no_platform",
        ),
        ({"dispatching_base_num": None, "at": None}, "invalid_no_dispatcher"),
        ({"at": None}, "invalid_no_pickup_time"),
        ({"dropoff_datetime": None, "pulocationid": None}, "invalid_no_dropoff_time"),
        ({"pulocationid": None, "dolocationid": None}, "invalid_no_pickup_location"),
        ({"dolocationid": None, "trip_miles": None}, "invalid_no_dropoff_location"),
        *(
            ({"trip_miles": miles}, "invalid_trip_miles")
            for miles in (None, 0.0, 150.01, nan)
        ),
        *(
            ({"trip_time": seconds}, "invalid_trip_time")
            for seconds in (None, 0, 21601)
        ),
        *(
            ({"base_passenger_fare": fare}, "invalid_fare")
            for fare in (None, -0.01, 500.01)
        ),
        *(
            ({"driver_pay": pay, "seconds": 0}, "invalid_driver_pay")
            for pay in (None, -0.01, 20.01)
        ),
        ({"seconds": 0.5}, "invalid_duration"),
        (
            {
                "trip_miles": 150.0,
                "trip_time": 21600,
                "base_passenger_fare": 500.0,
                "driver_pay": 500.0,
            },
            "valid",
        ),
        (
            {
                "pulocationid": -1,
                "trip_time": 1,
                "base_passenger_fare": 0.0,
                "driver_pay": 0.0,
            },
            "valid",
        ),
    ],
}


@pytest.mark.parametrize(("feed", "column"), CASES, ids=str)
def test_assigns_expected_labels(spark, feed, column):
    cases = CASES[feed, column]
    rows = [
        make_trip(feed, **overrides, ingestion_at=FIRST + timedelta(index))
        for index, (overrides, _) in enumerate(cases)
    ]
    labelled_rows = values(
        label(bronze(spark, feed, *rows), feed.labellings), "ingestion_at", column
    )
    assert [
        (overrides, actual) for (overrides, _), (_, actual) in zip(cases, labelled_rows)
    ] == cases


@pytest.mark.parametrize("feed", FEEDS, ids=str)
def test_cleaned_rows_match_silver_schema(spark, feed):
    assert clean(bronze(spark, feed, make_trip(feed)), feed).dtypes == list(
        feed.silver_schema.items()
    )


def test_feeds_define_expected_check_and_warning_counts():
    assert [len(feed.checks) for feed in FEEDS] == [19, 19, 7, 12]
    assert sum(check.severity == "warn" for feed in FEEDS for check in feed.checks) == 5


def test_deduplication_keeps_latest_record_and_breaks_ties_by_smallest_value(spark):
    tips = [(0.5, FIRST), (None, SECOND), (4.0, SECOND), (3.0, SECOND)]
    duplicates = [
        make_trip(YELLOW, vendorid=None, tip_amount=tip, ingestion_at=ingestion_at)
        for tip, ingestion_at in tips
    ]
    assert values(
        clean(bronze(spark, YELLOW, *duplicates), YELLOW), "tip_amount", "ingestion_at"
    ) == [(3.0, SECOND)]


def test_newer_invalid_duplicate_supersedes_valid_record(spark):
    duplicates_df = bronze(
        spark,
        YELLOW,
        make_trip(YELLOW),
        make_trip(YELLOW, mta_tax=-0.5, ingestion_at=SECOND),
    )
    assert clean(duplicates_df, YELLOW).isEmpty()


def test_fhvhv_fills_defaults_and_computes_platform_fee(spark):
    trips = [
        make_trip(FHVHV, f"2025-01-0{day}", driver_pay=20.0, tips=tip)
        for day, tip in ((1, 3.0), (2, None))
    ]
    actual = values(
        clean(bronze(spark, FHVHV, *trips), FHVHV),
        "platform_fee",
        "tips",
        "tolls",
        "bcf",
        "wav_match_flag",
    )
    assert actual == [(-3.0, 3.0, 0.0, None, "N"), (0.0, 0.0, 0.0, None, "N")]
