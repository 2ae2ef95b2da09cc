"""Citywide reports across all four fleets. Each report takes the output of ``union_fleets``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, FEEDS, Feed
from tripflow.feeds.lookups import ZONES
from tripflow.functions.expressions import named_columns, share_of_group_total
from tripflow.functions.times import day_of, month_of, elapsed_seconds_ntz
from tripflow.operators.graphs import page_rank
from tripflow.operators.lookups import join_dimension
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.reports.star import join_lookup_names
from tripflow.session import materialise


def union_fleets(trips_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the trips of all feeds into a common schema. Columns that a feed doesn't provide are null."""

    def to_common_schema(df: DataFrame, feed: Feed) -> DataFrame:
        return df.selectExpr(
            f"{feed.id_column} AS trip_id",
            f"string({feed.common_columns['operator']}) AS operator_id",
            f"{feed.pickup} AS pickup_datetime",
            f"{feed.dropoff} AS dropoff_datetime",
            f"{elapsed_seconds_ntz(feed.pickup, feed.dropoff)} AS duration_seconds",
            "bigint(pulocationid) AS pulocationid",
            "bigint(dolocationid) AS dolocationid",
            *(
                f"double({feed.common_columns.get(name, 'NULL')}) AS {name}"
                for name in ("miles", "fare", "tip")
            ),
            ARRIVAL,
        )

    return union_across_feeds(trips_by_feed, to_common_schema)


def fleet_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each fleet's share of pickups per borough and month, with its share in the previous calendar month."""
    zone_counts = (
        trips.groupBy(
            *named_columns(pickup_month=month_of("pickup_datetime")),
            "pulocationid",
            "feed",
        )
        .count()
        .filter("pickup_month IS NOT NULL")
    )
    month_index = "year(pickup_month) * 12 + month(pickup_month)"
    prev_month_window = f"PARTITION BY borough, feed ORDER BY {month_index} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return (
        join_lookup_names(zone_counts, {ZONES: zones})
        .groupBy("pickup_month", *named_columns(borough="pickup_borough"), "feed")
        .agg(*named_columns(trips="sum(count)"))
        .selectExpr(
            "*", f"{share_of_group_total('trips', 'pickup_month', 'borough')} AS share"
        )
        .selectExpr("*", f"max(share) OVER ({prev_month_window}) AS previous_share")
    )


def rank_destinations(trips: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` destinations per fleet and pickup zone. Ties go to the smaller zone ID."""
    rank_expr = "row_number() OVER (PARTITION BY feed, pulocationid ORDER BY trips DESC, dolocationid)"
    ranked = (
        trips.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
        .groupBy("feed", "pulocationid", "dolocationid")
        .agg(*named_columns(trips="count(*)"))
        .selectExpr(
            "*",
            f"{rank_expr} AS destination_rank",
            f"{share_of_group_total('trips', 'feed', 'pulocationid')} AS share",
        )
        .filter(f"destination_rank <= {top_n}")
    )
    return join_dimension(
        ranked, "dolocationid", zones, ZONES.code, {"dropoff_zone": "zone"}
    ).selectExpr(
        "feed",
        "pulocationid",
        "destination_rank",
        "dolocationid",
        "dropoff_zone",
        "trips",
        "share",
    )


def weekly_demand(trips: DataFrame) -> DataFrame:
    """Count pickups per zone, weekday (1 is Monday) and hour, with one column per fleet."""
    time_keys = named_columns(
        pickup_weekday=f"weekday({day_of('pickup_datetime')}) + 1",
        pickup_hour="hour(pickup_datetime)",
    )
    fleet_counts = {
        f"{feed.name}_pickups": f"count_if(feed = '{feed.name}')" for feed in FEEDS
    }
    return (
        trips.filter("pickup_datetime IS NOT NULL")
        .groupBy("pulocationid", *time_keys)
        .agg(*named_columns(**fleet_counts, pickups="count(*)"))
        .selectExpr(
            "*", f"{share_of_group_total('pickups', 'pulocationid')} AS share_of_zone"
        )
    )


def zone_centrality(trips: DataFrame) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank in the graph of trips between different zones."""
    edges = materialise(
        trips.filter("pulocationid != dolocationid")
        .groupBy(*named_columns(source="pulocationid", target="dolocationid"))
        .agg(*named_columns(weight="count(*)"))
    )
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(*named_columns(trips_out="sum(leaving)", trips_in="sum(arriving)"))
    )
    return weighted_degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "locationid"
    )
