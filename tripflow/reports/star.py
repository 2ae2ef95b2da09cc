"""Star schema reports that enrich fact tables with dimension attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripflow.feeds import GREEN, YELLOW, Feed
from tripflow.feeds.lookups import (
    PAYMENT_TYPES,
    RATE_CODES,
    TRIP_TYPES,
    VENDORS,
    ZONES,
    Lookup,
)
from tripflow.functions.expressions import named_columns
from tripflow.functions.money import from_cents, sum_cents
from tripflow.functions.times import month_of, from_utc_ntz
from tripflow.operators.lookups import join_dimension, join_dimension_as_of

Lookups = Mapping[Lookup, DataFrame]

# Maps each fact table foreign key to (lookup, {output column: lookup column}).
_NAME_LOOKUPS = {
    "vendorid": (VENDORS, {"vendor_name": "vendor_name"}),
    "ratecodeid": (RATE_CODES, {"rate_code_name": "rate_code_name"}),
    "payment_type_id": (PAYMENT_TYPES, {"payment_type_name": "payment_type_name"}),
    "trip_type": (TRIP_TYPES, {"trip_type_name": "trip_type_name"}),
    "pulocationid": (ZONES, {f"pickup_{column}": column for column in ZONES.texts}),
    "dolocationid": (ZONES, {f"dropoff_{column}": column for column in ZONES.texts}),
}


def join_lookup_names(facts: DataFrame, lookups: Lookups) -> DataFrame:
    """Add name columns for each foreign key in ``facts`` whose current lookup table is provided.

    Rows with a null, unknown or retired key are kept, with null names.
    """
    for foreign_key, (lookup, column_mapping) in _NAME_LOOKUPS.items():
        if lookup in lookups and foreign_key in facts.columns:
            facts = join_dimension(
                facts, foreign_key, lookups[lookup], lookup.code, column_mapping
            )
    return facts


def enrich_yellow_trips(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich yellow trips with the current vendor, rate code, payment type, and pickup and dropoff zone names."""
    trip_columns = (YELLOW.id_column, YELLOW.pickup, "trip_distance", "total_amount")
    return join_lookup_names(
        trips.selectExpr(*trip_columns, *YELLOW.foreign_keys), lookups
    ).drop(*YELLOW.foreign_keys)


def enrich_for_hire_trips(trips: DataFrame, feed: Feed, zones: DataFrame) -> DataFrame:
    """Enrich for-hire or app-platform trips with the current borough and zone name for pickup and dropoff."""
    projected_df = trips.selectExpr(
        f"{feed.id_column} AS trip_id",
        "dispatching_base_num",
        feed.pickup,
        "bigint(pulocationid) AS pulocationid",
        "bigint(dolocationid) AS dolocationid",
    )
    return join_lookup_names(projected_df, {ZONES: zones}).drop(
        "pickup_service_zone", "dropoff_service_zone"
    )


def enrich_as_of_pickup(
    trips: DataFrame, zone_versions: DataFrame, vendor_versions: DataFrame
) -> DataFrame:
    """Join each yellow trip to the pickup zone and vendor versions that were valid at pickup time."""
    trip_columns = (YELLOW.id_column, YELLOW.pickup)
    zone_columns = {
        "pickup_borough": "borough",
        "pickup_zone": "zone",
        "zone_valid_from": "valid_from",
    }
    vendor_columns = {
        "vendor_name": "vendor_name",
        "vendor_full_name": "vendor_full_name",
        "vendor_valid_from": "valid_from",
    }
    df = trips.selectExpr(
        *trip_columns,
        "pulocationid",
        "vendorid",
        f"{from_utc_ntz(YELLOW.pickup)} AS began",
    )
    df = join_dimension_as_of(
        df, "pulocationid", "began", zone_versions, ZONES.code, zone_columns
    )
    df = join_dimension_as_of(
        df, "vendorid", "began", vendor_versions, VENDORS.code, vendor_columns
    )
    return df.selectExpr(*trip_columns, *zone_columns, *vendor_columns)


def green_cube(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate green trips, miles and revenue over a cube of borough, trip type, rate code and payment type.

    ``grouping_level`` is a bitmask of the rolled-up dimensions, from 8 for borough to 1 for payment type.
    """
    dimensions = (
        "pickup_borough",
        "trip_type_name",
        "rate_code_name",
        "payment_type_name",
    )
    group_keys = [
        key for key in GREEN.foreign_keys if key not in ("vendorid", "dolocationid")
    ]
    aggregated_df = trips.groupBy(*group_keys).agg(
        *named_columns(
            trips="count(*)",
            miles=sum_cents("trip_distance"),
            revenue=sum_cents("total_amount"),
        )
    )
    measures = {
        "trips": "sum(trips)",
        "miles": from_cents("sum(miles)"),
        "revenue": from_cents("sum(revenue)"),
    }
    cube_df = (
        join_lookup_names(aggregated_df, lookups)
        .cube(*dimensions)
        .agg(*named_columns(grouping_level="int(grouping_id())", **measures))
    )
    return cube_df.selectExpr("grouping_level", *dimensions, *measures)


def revenue_rollup(daily_summary: DataFrame, lookups: Lookups) -> DataFrame:
    """Roll up the daily summary by month, borough and vendor, with subtotals.

    ``grouping_level`` is the number of rolled-up dimensions.
    """
    aggregated_df = daily_summary.groupBy(
        *named_columns(
            pickup_month=month_of("pickup_date"),
            pulocationid="pickup_location_id",
            vendorid="vendor_id",
        )
    ).agg(
        *named_columns(
            trips="sum(total_trips)",
            passengers="sum(total_passengers)",
            tips=sum_cents("total_tip_amount"),
            revenue=sum_cents("total_revenue"),
        )
    )
    measures = {
        "trips": "sum(trips)",
        "passengers": "sum(passengers)",
        "tips": from_cents("sum(tips)"),
        "revenue": from_cents("sum(revenue)"),
    }
    return (
        join_lookup_names(aggregated_df, lookups)
        .rollup("pickup_month", "pickup_borough", "vendor_name")
        .agg(*named_columns(grouping_level="bit_count(grouping_id())", **measures))
        .selectExpr(
            "grouping_level",
            "pickup_month",
            "pickup_borough AS borough",
            "vendor_name",
            *measures,
            "revenue / trips AS revenue_per_trip",
        )
    )
