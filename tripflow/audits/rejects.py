"""Audits of trips rejected during cleaning. Every distinct trip is either rejected or in silver, never both."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, DELIVERY_COLUMNS, FHV, FHVHV, Feed
from tripflow.functions.expressions import named_columns, share_of_group_total
from tripflow.plans.silver import deduplicate_and_label

_VALIDATED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "mta_tax",
    "improvement_surcharge",
    "total_amount",
)


def get_rejected_trips(bronze: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Return each trip's latest record if it is invalid, with its labels and original values."""
    return deduplicate_and_label(bronze, feed, *extra_columns).filter(feed.is_rejected)


def count_labels(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the trip count, share of all trips and number of trips kept in silver for each label in use."""
    label_columns = [labelling.column for labelling in feed.labellings]
    return (
        deduplicate_and_label(bronze, feed)
        .groupBy(*label_columns)
        .agg(
            *named_columns(
                trips="count(*)", kept_trips=f"count_if(NOT {feed.is_rejected})"
            )
        )
        .unpivot(["trips", "kept_trips"], label_columns, "label_column", "label")
        .groupBy("label_column", "label")
        .agg(*named_columns(trips="sum(trips)", kept_trips="sum(kept_trips)"))
        .selectExpr("*", f"{share_of_group_total('trips', 'label_column')} AS share")
    )


def rejected_metered_trips(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return a metered feed's rejected trips with their first failed rule, in a schema common to both metered feeds."""
    return get_rejected_trips(bronze, feed, "source_file").selectExpr(
        f"{feed.trip_id} AS trip_id",
        "row_quality_flag",
        "vendorid",
        f"{feed.pickup} AS pickup_datetime",
        f"{feed.dropoff} AS dropoff_datetime",
        *_VALIDATED_COLUMNS,
        *DELIVERY_COLUMNS,
    )


def get_rejected_fhv_trips(bronze: DataFrame) -> DataFrame:
    """Return rejected FHV trips with their id and their quality, zone and dispatch labels."""
    label_columns = [labelling.column for labelling in FHV.labellings]
    return get_rejected_trips(bronze, FHV).selectExpr(
        f"{FHV.trip_id} AS {FHV.id_column}", *FHV.raw_schema, ARRIVAL, *label_columns
    )


def get_rejected_fhvhv_trips(bronze: DataFrame) -> DataFrame:
    """Return rejected FHVHV trips with their raw values, routing label and first failed rule."""
    return get_rejected_trips(bronze, FHVHV, "source_file")
