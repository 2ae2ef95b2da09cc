"""Metered taxi feeds: yellow (city centre) and green (outer boroughs)."""

from __future__ import annotations

from collections.abc import Mapping

from tripflow.feeds.feed import ARRIVAL, DerivedColumn, Feed
from tripflow.feeds.lookups import (
    PAYMENT_TYPES,
    RATE_CODES,
    TRIP_TYPES,
    VENDORS,
    ZONE_KEYS,
)
from tripflow.functions.expressions import is_in
from tripflow.functions.times import elapsed_seconds, format_duration
from tripflow.operators.checks import WARN, accepted_values, expression, not_null
from tripflow.operators.labels import LabelColumn, LabelRule, reject

# Validation thresholds and expected meter codes.
MAX_MILES = 100
MAX_PASSENGERS = 6
KNOWN_VENDORS = (1, 2, 6, 7)
KNOWN_RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
KNOWN_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)
# Payment types for which a refund is valid: disputes and voided trips.
REFUND_PAYMENT_TYPES = (4, 6)

# Raw file schemas.
YELLOW_SCHEMA = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp",
    "tpep_dropoff_datetime": "timestamp",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
}
GREEN_SCHEMA = {
    "vendorid": "int",
    "lpep_pickup_datetime": "timestamp",
    "lpep_dropoff_datetime": "timestamp",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "int",
    "dolocationid": "int",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
}

# Silver columns between the event times and the ingestion time. Each feed uses the subset its files provide.
_SILVER_DETAIL_COLUMNS = (
    "trip_duration",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type_id",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# The amounts that should add up to a trip's total. Green trips have no airport fee.
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

_FOREIGN_KEYS = {
    **ZONE_KEYS,
    "vendorid": VENDORS,
    "ratecodeid": RATE_CODES,
    "payment_type_id": PAYMENT_TYPES,
    "trip_type": TRIP_TYPES,
}


def _build_completeness_rules(vendor_gap_label: str) -> LabelColumn:
    """Build rules that label missing-value patterns. Nothing is imputed, as nulls are vendor-specific, not random."""
    return LabelColumn(
        "data_completeness_flag",
        (
            LabelRule("Not_recorded", "passenger_count = 0"),
            LabelRule(
                vendor_gap_label,
                "coalesce(passenger_count, ratecodeid) IS NULL AND store_and_fwd_flag IS NULL",
            ),
            LabelRule("Partial_null", "passenger_count IS NULL"),
        ),
        otherwise="Complete",
    )


def _build_quality_rules(
    duration_seconds: str, max_fare: int, passenger_label: str, refunded_amount: str
) -> LabelColumn:
    """Build rules that reject invalid trips and distinguish refunds from unexplained negative amounts."""
    is_refund = is_in("payment_type", REFUND_PAYMENT_TYPES)
    return LabelColumn(
        "row_quality_flag",
        (
            reject("invalid_pickup_and_drop_time", f"{duration_seconds} < 1"),
            reject("invalid_distance", f"trip_distance NOT BETWEEN 0 AND {MAX_MILES}"),
            reject(
                passenger_label, f"passenger_count NOT BETWEEN 0 AND {MAX_PASSENGERS}"
            ),
            reject("invalid_tax", "mta_tax < 0"),
            reject("invalid_surcharge", "improvement_surcharge < 0"),
            reject("invalid_fare_amount", f"fare_amount > {max_fare}"),
            LabelRule(
                "suspicious_negative_fare", f"fare_amount < 0 AND NOT {is_refund}"
            ),
            LabelRule(
                "suspicious_negative_total", f"total_amount < 0 AND NOT {is_refund}"
            ),
            LabelRule("valid_refund", f"{refunded_amount} < 0 AND {is_refund}"),
        ),
        otherwise="valid",
    )


def _build_metered_feed(
    name: str,
    raw_schema: Mapping[str, str],
    *,
    max_fare: int,
    refunded_amount: str,
    passenger_label: str,
    vendor_gap_label: str,
) -> Feed:
    pickup, dropoff = (
        column for column, dtype in raw_schema.items() if dtype == "timestamp"
    )
    duration_seconds = elapsed_seconds(pickup, dropoff)
    label_columns = (
        _build_completeness_rules(vendor_gap_label),
        _build_quality_rules(
            duration_seconds, max_fare, passenger_label, refunded_amount
        ),
    )
    flag_names = [label_column.column for label_column in label_columns]
    derived = {
        "trip_duration": DerivedColumn("string", format_duration(duration_seconds)),
        "payment_type_id": DerivedColumn("bigint", "payment_type"),
    }
    details = [
        column
        for column in _SILVER_DETAIL_COLUMNS
        if column in raw_schema or column in derived
    ]
    key_prefix = ("vendorid", pickup, dropoff, *ZONE_KEYS)
    return Feed(
        name=name,
        raw_schema=raw_schema,
        pickup=pickup,
        dropoff=dropoff,
        key=(
            *key_prefix,
            "passenger_count",
            "trip_distance",
            "fare_amount",
            "total_amount",
        ),
        id_column=f"{name}_taxi_trip_id",
        labellings=label_columns,
        silver_columns=("vendorid", pickup, dropoff, *details, ARRIVAL, *flag_names),
        derived=derived,
        column_checks=(
            *map(not_null, (*key_prefix, "trip_distance", "fare_amount", *flag_names)),
            accepted_values("vendorid", KNOWN_VENDORS),
            accepted_values("ratecodeid", KNOWN_RATE_CODES, WARN),
            accepted_values("payment_type_id", KNOWN_PAYMENT_TYPES, WARN),
            *(
                accepted_values(label_column.column, label_column.kept_labels)
                for label_column in label_columns
            ),
            expression("trip_distance", "trip_distance >= 0"),
            *(expression(zone, f"{zone} > 0") for zone in ZONE_KEYS),
        ),
        foreign_keys={
            column: lookup
            for column, lookup in _FOREIGN_KEYS.items()
            if column in (*key_prefix, *details)
        },
        common_columns={
            "operator": "vendorid",
            "miles": "trip_distance",
            "fare": "fare_amount",
            "tip": "tip_amount",
        },
    )


YELLOW = _build_metered_feed(
    "yellow",
    YELLOW_SCHEMA,
    max_fare=500,
    refunded_amount="fare_amount",
    passenger_label="invalid_passenger",
    vendor_gap_label="Incomplete_vendor_feed",
)
GREEN = _build_metered_feed(
    "green",
    GREEN_SCHEMA,
    max_fare=400,
    refunded_amount="least(fare_amount, total_amount)",
    passenger_label="invalid_passenger_count",
    vendor_gap_label="Vendor_feed_incomplete",
)
