"""High-volume app platform (FHVHV) feed. Its key excludes amounts, so a restated fare updates the existing trip."""

from __future__ import annotations

from datetime import datetime, timezone

from tripflow.feeds.feed import ARRIVAL, DerivedColumn, Feed
from tripflow.feeds.lookups import ZONE_KEYS
from tripflow.functions.money import round_money
from tripflow.functions.times import elapsed_seconds, format_duration
from tripflow.operators.checks import WARN, accepted_values, expression, not_null
from tripflow.operators.labels import LabelColumn, LabelRule, reject

# Validation thresholds and known platform licence numbers.
MAX_MILES = 150
MAX_SECONDS = 21600
MAX_FARE = 500
KNOWN_LICENCES = ("HV0002", "HV0003", "HV0004", "HV0005")

# Raw file schema.
FHVHV_SCHEMA = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp",
    "on_scene_datetime": "timestamp",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "pulocationid": "int",
    "dolocationid": "int",
    "trip_miles": "double",
    "trip_time": "bigint",
    "base_passenger_fare": "double",
    "tolls": "double",
    "bcf": "double",
    "sales_tax": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "tips": "double",
    "driver_pay": "double",
    "shared_request_flag": "string",
    "shared_match_flag": "string",
    "access_a_ride_flag": "string",
    "wav_request_flag": "string",
    "wav_match_flag": "string",
    "cbd_congestion_fee": "double",
}

_OPERATOR_COLUMNS = (
    "hvfhs_license_num",
    "dispatching_base_num",
    "originating_base_num",
)
_TIMESTAMP_COLUMNS = (
    "request_datetime",
    "on_scene_datetime",
    "pickup_datetime",
    "dropoff_datetime",
)
_FLAG_COLUMNS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
)
# Amounts that platforms leave null when nothing was charged.
_OPTIONAL_AMOUNTS = (
    "tolls",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "cbd_congestion_fee",
)


def _require(label: str, condition: str) -> LabelRule:
    """Build a rule that rejects a trip when ``condition`` is false or null."""
    return reject(label, f"({condition}) IS NOT TRUE")


ROUTING = LabelColumn(
    "dispatch_routing_flag",
    (
        LabelRule("unknown", "dispatching_base_num IS NULL"),
        LabelRule("direct_dispatch", "originating_base_num IS NULL"),
        LabelRule("same_base_dispatch", "originating_base_num = dispatching_base_num"),
    ),
    otherwise="cross_base_dispatch",
)
QUALITY = LabelColumn(
    "row_quality_flag",
    (
        reject("invalid_no_platform", "hvfhs_license_num IS NULL"),
        reject("invalid_no_dispatcher", "dispatching_base_num IS NULL"),
        reject("invalid_no_pickup_time", "pickup_datetime IS NULL"),
        reject("invalid_no_dropoff_time", "dropoff_datetime IS NULL"),
        reject("invalid_no_pickup_location", "pulocationid IS NULL"),
        reject("invalid_no_dropoff_location", "dolocationid IS NULL"),
        _require("invalid_trip_miles", f"trip_miles > 0 AND trip_miles <= {MAX_MILES}"),
        _require("invalid_trip_time", f"trip_time BETWEEN 1 AND {MAX_SECONDS}"),
        _require("invalid_fare", f"base_passenger_fare BETWEEN 0 AND {MAX_FARE}"),
        _require("invalid_driver_pay", "driver_pay BETWEEN 0 AND base_passenger_fare"),
        reject(
            "invalid_duration",
            f"{elapsed_seconds('pickup_datetime', 'dropoff_datetime')} < 1",
        ),
    ),
    otherwise="valid",
)

FHVHV = Feed(
    name="fhvhv",
    raw_schema=FHVHV_SCHEMA,
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    key=(
        *_OPERATOR_COLUMNS,
        *_TIMESTAMP_COLUMNS,
        *ZONE_KEYS,
        "trip_miles",
        "trip_time",
    ),
    id_column="fhvhv_trip_id",
    hashed_as={"trip_time": "trip_duration"},
    labellings=(ROUTING, QUALITY),
    silver_columns=(
        *_OPERATOR_COLUMNS,
        *_TIMESTAMP_COLUMNS,
        "trip_duration",
        *ZONE_KEYS,
        "trip_miles",
        "base_passenger_fare",
        "tolls",
        "bcf",
        "sales_tax",
        "congestion_surcharge",
        "airport_fee",
        "cbd_congestion_fee",
        "tips",
        "driver_pay",
        "platform_fee",
        *_FLAG_COLUMNS,
        ROUTING.column,
        QUALITY.column,
        ARRIVAL,
    ),
    derived={
        "trip_duration": DerivedColumn("string", format_duration("trip_time")),
        "platform_fee": DerivedColumn(
            "double",
            round_money("base_passenger_fare - driver_pay - coalesce(tips, 0D)"),
        ),
    },
    defaults=dict.fromkeys(_OPTIONAL_AMOUNTS, "0D")
    | dict.fromkeys(_FLAG_COLUMNS, "'N'"),
    column_checks=(
        *map(
            not_null,
            (
                "hvfhs_license_num",
                "trip_miles",
                "base_passenger_fare",
                "driver_pay",
                ROUTING.column,
            ),
        ),
        accepted_values("hvfhs_license_num", KNOWN_LICENCES, WARN),
        accepted_values(ROUTING.column, ROUTING.kept_labels),
        expression("trip_miles", "trip_miles > 0"),
        expression("base_passenger_fare", "base_passenger_fare >= 0"),
        expression("driver_pay", "driver_pay >= 0"),
    ),
    foreign_keys=ZONE_KEYS,
    common_columns={
        "operator": "hvfhs_license_num",
        "miles": "trip_miles",
        "fare": "base_passenger_fare",
        "tip": "tips",
    },
    earliest_arrival=datetime(1900, 1, 1, tzinfo=timezone.utc),
)
