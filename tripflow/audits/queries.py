"""Predefined audit queries for the warehouse or bronze export in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.audits import books, codes, deliveries, profiles, rejects, restatements
from tripflow.feeds import (
    FEEDS,
    FHV,
    FHVHV,
    LEAN_FEEDS,
    LEAN_FHVHV,
    LEAN_YELLOW,
    METERED_FEEDS,
    YELLOW,
)
from tripflow.feeds.lookups import LOOKUPS
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.plans.catalog import BronzeExport, open_catalog
from tripflow.plans.gold import LateTripPolicy
from tripflow.plans.replay import APRIL_2025, MARCH_2025, replay_summary
from tripflow.plans.warehouse import Warehouse
from tripflow.sources.tables import overwrite_table


def _store_audit_table(df: DataFrame, table_name: str) -> DataFrame:
    return overwrite_table(
        df, Warehouse.scratch(df.sparkSession).audit_path(table_name)
    )


def metered_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of rejected yellow and green trips, each with its first failed rule."""
    bronze = open_catalog(spark, data_dir).bronze_by_feed(METERED_FEEDS)
    return _store_audit_table(
        union_across_feeds(bronze, rejects.rejected_metered_trips), "metered_rejects"
    )


def fhv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of rejected FHV trips with their labels."""
    return _store_audit_table(
        rejects.get_rejected_fhv_trips(open_catalog(spark, data_dir).bronze(FHV)),
        "fhv_rejects",
    )


def fhvhv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of rejected FHVHV trips, each with its first failed rule."""
    return _store_audit_table(
        rejects.get_rejected_fhvhv_trips(open_catalog(spark, data_dir).bronze(FHVHV)),
        "fhvhv_rejects",
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips each cleaning rule labels and rejects, to assess the impact of changing a rule."""
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(), rejects.count_labels
    )


def withdrawn_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that remain in silver after their source file was redelivered without them."""
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(), deliveries.withdrawn_but_kept
    )


def check_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw FHVHV delivery for duplicate keys, nulls, unknown licences and out-of-range values."""
    return deliveries.validate_fhvhv_deliveries(
        open_catalog(spark, data_dir).bronze(FHVHV)
    )


def pending_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Return each feed's high-water mark and backlog in a bronze export, as if silver was last built at ``cutoff``."""
    export = BronzeExport(spark, data_dir)
    silver = export.before(cutoff).trips_by_feed(LEAN_FEEDS)
    return deliveries.measure_backlogs(export.bronze_by_feed(LEAN_FEEDS), silver)


def trip_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, row count and delivery lineage of every yellow trip in bronze."""
    return deliveries.build_trip_lineage(
        open_catalog(spark, data_dir).bronze(YELLOW), YELLOW
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each delivery's bronze row count into duplicate, rejected and silver rows."""
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(), deliveries.reconcile_layers
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative trip arrivals per feed and pickup month, to determine when a month's metrics are final."""
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(), deliveries.arrival_curves
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric bronze column per delivery to detect schema and data drift."""
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(), profiles.profile_numeric_columns
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per delivery and per feed, to measure duplication without deduplicating."""
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(), profiles.estimate_distinct_trips
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate raw fare quantiles per feed and pickup zone, for comparison with the outlier thresholds."""
    feeds_with_fares = [feed for feed in FEEDS if "fare" in feed.common_columns]
    return union_across_feeds(
        open_catalog(spark, data_dir).bronze_by_feed(feeds_with_fares),
        profiles.estimate_fare_quantiles,
    )


def completeness_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing passenger counts and rate codes by vendor and month."""
    return union_across_feeds(
        open_catalog(spark, data_dir).trips_by_feed(METERED_FEEDS),
        profiles.completeness_per_vendor,
    )


def rebuild_differences(
    spark: SparkSession, data_dir: str, built_at: datetime = APRIL_2025
) -> DataFrame:
    """Return FHVHV trips added, changed or removed since a silver build at ``built_at``."""
    return restatements.changes_since_rebuild(
        open_catalog(spark, data_dir).bronze(FHVHV), built_at
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each FHVHV trip's fare, driver pay and tips."""
    return restatements.build_amount_history(
        open_catalog(spark, data_dir).bronze(FHVHV)
    )


def corrected_fare_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow trips that are double-counted because a resend with a corrected fare got a new id."""
    return restatements.find_superseded_fares(
        open_catalog(spark, data_dir).trips(LEAN_YELLOW), YELLOW
    )


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate FHVHV trips whose pickup and dropoff times each differ by at most a minute."""
    return restatements.find_near_duplicate_trips(
        open_catalog(spark, data_dir).trips(LEAN_FHVHV)
    )


def daily_reconciliation(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Replay a bronze export with ``LateTripPolicy.REPLACE`` and return the daily summary's mismatches with silver."""
    warehouse = replay_summary(
        BronzeExport(spark, data_dir), LateTripPolicy.REPLACE, cutoff
    )
    return books.reconcile_summary(
        warehouse.daily_summary().read(), warehouse.silver(YELLOW).read()
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each yellow record with a negative total to the charge it reverses, if any."""
    return books.match_refunds(open_catalog(spark, data_dir).trips(LEAN_YELLOW), YELLOW)


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metered trips whose total differs from the sum of their fare, taxes, tip and fees."""
    return union_across_feeds(
        open_catalog(spark, data_dir).trips_by_feed(METERED_FEEDS),
        books.mismatched_totals,
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of yellow trips, stratified by vendor and quality label."""
    return books.stratified_sample(
        open_catalog(spark, data_dir).trips(LEAN_YELLOW), YELLOW
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in the trip facts that have no current dimension row."""
    catalog = open_catalog(spark, data_dir)
    dimensions = {
        lookup: (catalog.versions if lookup.versioned else catalog.current)(lookup)
        for lookup in LOOKUPS
    }
    return codes.find_orphan_codes(catalog.trips_by_feed(LEAN_FEEDS), dimensions)
