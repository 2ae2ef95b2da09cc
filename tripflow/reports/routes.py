"""Reports on app-platform routes. A route is an ordered pair of pickup and drop-off zones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.functions.times import parse_duration
from tripflow.operators.graphs import shortest_paths
from tripflow.operators.ranking import MEDIAN, P90, exact_quantiles
from tripflow.session import materialise

_ROUTE_KEYS = ("pulocationid", "dolocationid")


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, exact median and p90 reported duration, and mean distance, fare and speed."""
    seconds_expr = parse_duration("trip_duration")
    quantiles = {"median_seconds": MEDIAN, "p90_seconds": P90}
    trip_metrics = trips.selectExpr(
        *_ROUTE_KEYS, f"{seconds_expr} AS seconds", "trip_miles", "base_passenger_fare"
    )
    aggregates = {
        "miles": "sum(trip_miles)",
        "fares": "sum(base_passenger_fare)",
        "time": "sum(seconds)",
    }
    return exact_quantiles(
        trip_metrics, _ROUTE_KEYS, "seconds", quantiles, **aggregates
    ).selectExpr(
        *_ROUTE_KEYS,
        "group_size AS trips",
        *quantiles,
        "miles / group_size AS avg_miles",
        "fares / group_size AS avg_fare",
        "miles / (time / 3600) AS miles_per_hour",
    )


def fastest_from_busiest_zone(route_matrix: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time from the zone with the most pickups to every reachable zone.

    ``route_matrix`` is the output of ``travel_times``. Routes with at least ``min_trips`` trips form the
    graph's edges, weighted by median travel time.
    """
    routes = materialise(
        route_matrix.selectExpr(
            "pulocationid AS source",
            "dolocationid AS target",
            "median_seconds AS cost",
            "trips",
        )
    )
    edges = routes.filter(f"source != target AND trips >= {min_trips}")
    pickups = routes.groupBy(*named_columns(node="source")).agg(
        *named_columns(trips="sum(trips)")
    )
    origin = materialise(
        pickups.orderBy(["trips", "node"], ascending=[False, True])
        .limit(1)
        .select("node")
    )
    direct_routes = edges.join(origin.toDF("source"), "source").selectExpr(
        "target AS node", "cost AS direct_seconds"
    )
    return (
        shortest_paths(edges, origin)
        .join(direct_routes, "node", "left")
        .withColumn("origin_id", origin.scalar())
        .selectExpr(
            "origin_id",
            "node AS locationid",
            "cost AS travel_seconds",
            "legs",
            "direct_seconds",
        )
    )


def find_frequent_routes(
    records: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return the routes that account for at least ``1 / support_denominator`` of the records with both zones.

    Counts are exact: map-side partial aggregation before the shuffle makes this as cheap as an approximate sketch.
    """
    route_counts = (
        records.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
        .groupBy(*_ROUTE_KEYS)
        .agg(*named_columns(estimated_trips="count(*)"))
    )
    total = route_counts.selectExpr("sum(estimated_trips)").scalar()
    return route_counts.withColumn("total_rows", total).filter(
        f"estimated_trips * {support_denominator} >= total_rows"
    )
