"""Base-dispatched for-hire vehicle (FHV) feed. It has no monetary columns, and zones are often null."""

from __future__ import annotations

from datetime import datetime, timezone

from tripflow.feeds.feed import ARRIVAL, DerivedColumn, Feed
from tripflow.feeds.lookups import ZONE_KEYS
from tripflow.functions.times import elapsed_seconds, format_duration
from tripflow.operators.checks import accepted_values, not_null
from tripflow.operators.labels import LabelColumn, LabelRule, reject

# Raw file schema.
FHV_SCHEMA = {
    "dispatching_base_num": "string",
    "pickup_datetime": "timestamp",
    "dropoff_datetime": "timestamp",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "sr_flag": "bigint",
    "affiliated_base_number": "string",
}

_TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
_DURATION_SECONDS = elapsed_seconds(*_TIMESTAMP_COLUMNS)

QUALITY = LabelColumn(
    "row_quality",
    (
        reject("invalid_pu_do_time", f"{_DURATION_SECONDS} < 1"),
        reject("invalid_pu_location", "pulocationid < 0"),
        reject("invalid_do_location", "dolocationid < 0"),
    ),
    otherwise="valid_row",
)
LOCATION = LabelColumn(
    "location_flag",
    (
        LabelRule(
            "unknown_pickup_dropoff_zone",
            "coalesce(pulocationid, dolocationid) IS NULL",
        ),
        LabelRule("unknown_pickup_zone", "pulocationid IS NULL"),
        LabelRule("unknown_dropoff_zone", "dolocationid IS NULL"),
    ),
    otherwise="Complete_pu_do_zone",
)
DISPATCH = LabelColumn(
    "dispatch_type_flag",
    (
        reject("invalid_no_dispatcher", "dispatching_base_num IS NULL"),
        LabelRule("non_affiliated_or_independent", "affiliated_base_number IS NULL"),
        LabelRule("self_dispatched", "affiliated_base_number = dispatching_base_num"),
    ),
    otherwise="cross_base_dispatch",
)

FHV = Feed(
    name="fhv",
    raw_schema=FHV_SCHEMA,
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    key=(
        "dispatching_base_num",
        *_TIMESTAMP_COLUMNS,
        *ZONE_KEYS,
        "affiliated_base_number",
        "sr_flag",
    ),
    id_column="fhv_trip_id",
    labellings=(QUALITY, LOCATION, DISPATCH),
    silver_columns=(
        "dispatching_base_num",
        *_TIMESTAMP_COLUMNS,
        "trip_duration",
        *ZONE_KEYS,
        "sr_flag",
        "affiliated_base_number",
        ARRIVAL,
        LOCATION.column,
        DISPATCH.column,
    ),
    derived={
        "trip_duration": DerivedColumn("string", format_duration(_DURATION_SECONDS))
    },
    column_checks=(
        *map(not_null, ("dispatching_base_num", *_TIMESTAMP_COLUMNS, DISPATCH.column)),
        accepted_values(DISPATCH.column, DISPATCH.kept_labels),
    ),
    foreign_keys=ZONE_KEYS,
    common_columns={"operator": "dispatching_base_num"},
    earliest_arrival=datetime(1900, 1, 1, tzinfo=timezone.utc),
)
