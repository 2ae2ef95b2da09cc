"""Built-in report queries over the warehouse or bronze export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import (
    FHV,
    FHVHV,
    GREEN,
    LEAN_FEEDS,
    LEAN_FHVHV,
    LEAN_YELLOW,
    METERED_FEEDS,
)
from tripflow.feeds.lookups import PAYMENT_TYPES, RATE_CODES, TRIP_TYPES, VENDORS, ZONES
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.plans.catalog import open_catalog
from tripflow.reports import bases, citywide, platforms, routes, star, taxis


def star_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yellow trips with current vendor, rate code, payment type and zone names."""
    catalog = open_catalog(spark, data_dir)
    lookups = catalog.lookups(ZONES, VENDORS, RATE_CODES, PAYMENT_TYPES)
    return star.enrich_yellow_trips(catalog.trips(LEAN_YELLOW), lookups)


def star_green_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of green trips and revenue by borough, trip type, rate code and payment type."""
    catalog = open_catalog(spark, data_dir)
    return star.green_cube(
        catalog.trips(GREEN),
        catalog.lookups(ZONES, TRIP_TYPES, RATE_CODES, PAYMENT_TYPES),
    )


def star_for_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich for-hire and app-platform trips with current zone names."""
    catalog = open_catalog(spark, data_dir)
    zones = catalog.current(ZONES)
    trips_by_feed = catalog.trips_by_feed([FHV, LEAN_FHVHV])
    return union_across_feeds(
        trips_by_feed, lambda df, feed: star.enrich_for_hire_trips(df, feed, zones)
    )


def star_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich yellow trips with the zone and vendor versions valid as of pickup time."""
    catalog = open_catalog(spark, data_dir)
    return star.enrich_as_of_pickup(
        catalog.trips(LEAN_YELLOW), catalog.versions(ZONES), catalog.versions(VENDORS)
    )


def revenue_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yellow revenue by month, borough and vendor, with subtotals."""
    catalog = open_catalog(spark, data_dir)
    return star.revenue_rollup(catalog.daily_summary(), catalog.lookups(ZONES, VENDORS))


def all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips of all four fleets into a common schema."""
    return citywide.union_fleets(
        open_catalog(spark, data_dir).trips_by_feed(LEAN_FEEDS)
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fleet's monthly share of pickups in each borough."""
    return citywide.fleet_shares(
        all_trips(spark, data_dir), open_catalog(spark, data_dir).current(ZONES)
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations per fleet and pickup zone."""
    return citywide.rank_destinations(
        all_trips(spark, data_dir), open_catalog(spark, data_dir).current(ZONES)
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone, weekday and hour, with one column per fleet."""
    return citywide.weekly_demand(all_trips(spark, data_dir))


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the citywide trip graph."""
    return citywide.zone_centrality(all_trips(spark, data_dir))


def platform_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares, driver pay, platform fees and shared-ride counts per app platform and day."""
    return platforms.daily_earnings(open_catalog(spark, data_dir).trips(FHVHV))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per app platform and day, a proxy for required fleet size."""
    return platforms.peak_concurrent_rides(
        open_catalog(spark, data_dir).trips(LEAN_FHVHV)
    )


def wait_time_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise wait times by platform, borough and whether a wheelchair-accessible vehicle was requested."""
    catalog = open_catalog(spark, data_dir)
    return platforms.waiting_times(catalog.trips(FHVHV), catalog.current(ZONES))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly net flow of app-platform vehicles into each zone."""
    return platforms.hourly_net_flow(open_catalog(spark, data_dir).trips(LEAN_FHVHV))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of app-platform trips, with median and p90 travel times."""
    return routes.travel_times(open_catalog(spark, data_dir).trips(LEAN_FHVHV))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest zone to every zone reachable over observed routes."""
    return routes.fastest_from_busiest_zone(route_matrix(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of raw app-platform records with both zones."""
    return routes.find_frequent_routes(open_catalog(spark, data_dir).bronze(FHVHV))


def zone_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yellow trips and revenue per zone, with rolling seven-day, week-ago and month-to-date metrics."""
    return taxis.rolling_trend(open_catalog(spark, data_dir).daily_summary())


def tipping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of tip-to-fare ratios by fleet and payment type."""
    catalog = open_catalog(spark, data_dir)
    payment_types = catalog.current(PAYMENT_TYPES)
    return union_across_feeds(
        catalog.trips_by_feed(METERED_FEEDS),
        lambda df, _: taxis.tip_bands(df, payment_types),
    )


def base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each for-hire base's monthly trips, dispatch types and zone completeness."""
    return bases.monthly_activity(open_catalog(spark, data_dir).trips(FHV))


def base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks of for-hire bases connected by cross-base dispatches."""
    return bases.find_base_networks(open_catalog(spark, data_dir).trips(FHV))
