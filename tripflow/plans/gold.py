"""Silver-to-gold transformations: the trip fact tables and the daily summary of yellow trips."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import ARRIVAL, YELLOW
from tripflow.functions.expressions import named_columns
from tripflow.functions.keys import surrogate_key
from tripflow.functions.money import money_mean, money_sum
from tripflow.functions.times import day_of
from tripflow.operators.groups import join_by_group
from tripflow.plans.silver import get_pending_rows
from tripflow.session import cached
from tripflow.sources.monthly import MonthlyTable, get_distinct_weeks
from tripflow.sources.tables import with_week

DAILY_KEY = "daily_zone_vendor_key"
DAILY_WATERMARK_COLUMN = "max_ingestion_at"
DAILY_GROUP = {
    "pickup_date": day_of(YELLOW.pickup),
    "pickup_location_id": "pulocationid",
    "vendor_id": "vendorid",
}
DAILY_SCHEMA = {
    DAILY_KEY: "string",
    "pickup_date": "date",
    "pickup_location_id": "int",
    "vendor_id": "int",
    "total_trips": "bigint",
    "total_passengers": "bigint",
    "total_trip_distance": "double",
    "total_fare_amount": "double",
    "total_tip_amount": "double",
    "total_revenue": "double",
    "avg_fare_per_trip": "double",
    "avg_trip_distance": "double",
    DAILY_WATERMARK_COLUMN: "timestamp",
}


class LateTripPolicy(Enum):
    """How a refresh updates a summary group that receives new trips."""

    RECOMPUTE = "recompute"
    """Re-aggregate all of the group's trips, existing and new."""

    REPLACE = "replace"
    """Aggregate only the new trips. This loses earlier totals; use it to reproduce tables maintained that way."""


def summary_table(spark: SparkSession, path: str) -> MonthlyTable:
    return MonthlyTable(spark, path, DAILY_SCHEMA, (DAILY_KEY,), "pickup_date")


def update_fact(silver: MonthlyTable, fact: MonthlyTable) -> None:
    """Upsert pending silver rows into a trip fact table."""
    fact.upsert(
        get_pending_rows(silver.read_complete(), fact),
        is_scan=True,
        held_mark=silver.held_mark(),
    )


def build_daily_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, distance and revenue by pickup date, zone and vendor. Refunds count as negative amounts."""
    return (
        trips.groupBy(*named_columns(**DAILY_GROUP))
        .agg(
            *named_columns(
                total_trips="count(*)",
                total_passengers="sum(passenger_count)",
                total_trip_distance=money_sum("trip_distance"),
                total_fare_amount=money_sum("fare_amount"),
                total_tip_amount=money_sum("tip_amount"),
                total_revenue=money_sum("total_amount"),
                avg_fare_per_trip=money_mean("fare_amount"),
                avg_trip_distance=money_mean("trip_distance"),
                max_ingestion_at=f"max({ARRIVAL})",
            )
        )
        .selectExpr(f"{surrogate_key(*DAILY_GROUP)} AS {DAILY_KEY}", "*")
    )


def recompute_groups(
    changed_trips: DataFrame, silver: MonthlyTable, summary: MonthlyTable
) -> None:
    """Re-aggregate the groups affected by ``changed_trips``, reading only their week partitions of silver.

    Groups with no remaining trips are deleted. Adding the changes to the stored totals would double-count resent trips.
    """
    if not summary.is_built():
        summary.replace(
            build_daily_summary(silver.read_complete()), held_mark=silver.held_mark()
        )
        return
    with cached(
        changed_trips.select(*named_columns(**DAILY_GROUP)).distinct()
    ) as affected_groups:
        trips = silver.read_weeks(
            get_distinct_weeks(with_week(affected_groups, summary.event_time))
        )
        keyed_groups = affected_groups.selectExpr(
            f"{surrogate_key(*DAILY_GROUP)} AS {DAILY_KEY}", "*"
        )
        summary.upsert(
            summarise_groups(trips, affected_groups),
            held_mark=silver.held_mark(),
            withdrawn=keyed_groups,
        )


def summarise_groups(trips: DataFrame, groups: DataFrame) -> DataFrame:
    """Run ``build_daily_summary`` for the given groups, filtering out other trips before aggregating."""
    keyed_trips = trips.select("*", *named_columns(**DAILY_GROUP))
    return build_daily_summary(
        join_by_group(keyed_trips, groups, list(DAILY_GROUP), "left_semi").drop(
            *DAILY_GROUP
        )
    )


def update_summary(
    silver: MonthlyTable,
    summary: MonthlyTable,
    late_trips: LateTripPolicy = LateTripPolicy.RECOMPUTE,
) -> None:
    """Refresh the daily summary groups affected by newly ingested yellow trips."""
    new_trips = get_pending_rows(
        silver.read_complete(), summary, DAILY_WATERMARK_COLUMN
    )
    if late_trips is LateTripPolicy.RECOMPUTE:
        recompute_groups(new_trips, silver, summary)
    else:
        summary.upsert(build_daily_summary(new_trips), held_mark=silver.held_mark())
