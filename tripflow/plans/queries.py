"""Predefined queries that build the warehouse's tables from the bronze export in ``data_dir``.

Each runs the same code as a production refresh, on a scratch warehouse, and returns the stored result.
Queries with a ``cutoff`` refresh twice: first with the rows ingested before it, then with all rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import (
    ARRIVAL,
    DELIVERY_COLUMNS,
    FEEDS,
    FHV,
    FHVHV,
    GREEN,
    YELLOW,
    Feed,
)
from tripflow.feeds.lookups import LOOKUPS, VENDORS, ZONES, Lookup
from tripflow.functions.expressions import is_in, literal, named_columns
from tripflow.functions.times import from_micros
from tripflow.plans import quality
from tripflow.plans.catalog import BronzeExport, open_catalog
from tripflow.plans.corrections import Delivery, backfill, rebuild_feed, retract
from tripflow.plans.dimensions import load_lookup, publish_dimension
from tripflow.plans.gold import DAILY_KEY, LateTripPolicy, build_daily_summary
from tripflow.plans.refresh import Stage, describe_tables, refresh, run_stage
from tripflow.plans.replay import (
    APRIL_2025,
    MARCH_2025,
    latest_snapshots,
    replay_dimension,
    replay_fact,
    replay_silver,
    replay_summary,
    runs,
)
from tripflow.plans.silver import clean
from tripflow.plans.warehouse import Layer, Warehouse
from tripflow.session import materialise, map_concurrently

JANUARY_2025 = date(2025, 1, 1)

_RIDE_REVENUE_COLUMNS = (
    "hvfhs_license_num",
    "pickup_datetime",
    "pulocationid",
    "base_passenger_fare",
    "driver_pay",
    "tips",
)

# Stage order for a refresh that publishes the yellow tables first.
_YELLOW_FIRST_STAGES = (
    (Stage.SILVER, [YELLOW]),
    (Stage.GOLD, FEEDS),
    *((stage, FEEDS) for stage in Stage),
)


def _build_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    silver = Warehouse.scratch(spark).silver(feed)
    silver.replace(clean(open_catalog(spark, data_dir).bronze(feed), feed))
    return silver.read()


def silver_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yellow taxi silver table from all bronze rows."""
    return _build_silver(spark, data_dir, YELLOW)


def silver_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the green taxi silver table from all bronze rows."""
    return _build_silver(spark, data_dir, GREEN)


def silver_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the for-hire vehicle (FHV) silver table from all bronze rows."""
    return _build_silver(spark, data_dir, FHV)


def silver_fhvhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the high-volume FHV silver table from all bronze rows."""
    return _build_silver(spark, data_dir, FHVHV)


def silver_yellow_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Build the yellow taxi silver table incrementally by upserting newly ingested rows."""
    return (
        replay_silver(BronzeExport(spark, data_dir), YELLOW, cutoff)
        .silver(YELLOW)
        .read()
    )


def silver_green_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Build the green taxi silver table incrementally by upserting newly ingested rows."""
    return (
        replay_silver(BronzeExport(spark, data_dir), GREEN, cutoff).silver(GREEN).read()
    )


def silver_fhv_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Build the FHV silver table incrementally by upserting newly ingested rows."""
    return replay_silver(BronzeExport(spark, data_dir), FHV, cutoff).silver(FHV).read()


def silver_fhvhv_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Build the high-volume FHV silver table incrementally by upserting newly ingested rows."""
    return (
        replay_silver(BronzeExport(spark, data_dir), FHVHV, cutoff).silver(FHVHV).read()
    )


def fact_yellow(
    spark: SparkSession, data_dir: str, cutoff: datetime = APRIL_2025
) -> DataFrame:
    """Build the yellow taxi fact table incrementally from its silver table."""
    return (
        replay_fact(BronzeExport(spark, data_dir), YELLOW, cutoff).fact(YELLOW).read()
    )


def fact_green(
    spark: SparkSession, data_dir: str, cutoff: datetime = APRIL_2025
) -> DataFrame:
    """Build the green taxi fact table incrementally from its silver table."""
    return replay_fact(BronzeExport(spark, data_dir), GREEN, cutoff).fact(GREEN).read()


def fact_fhv(
    spark: SparkSession, data_dir: str, cutoff: datetime = APRIL_2025
) -> DataFrame:
    """Build the FHV fact table incrementally from its silver table."""
    return replay_fact(BronzeExport(spark, data_dir), FHV, cutoff).fact(FHV).read()


def fact_fhvhv(
    spark: SparkSession, data_dir: str, cutoff: datetime = APRIL_2025
) -> DataFrame:
    """Build the high-volume FHV fact table incrementally from its silver table."""
    return replay_fact(BronzeExport(spark, data_dir), FHVHV, cutoff).fact(FHVHV).read()


def yellow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full summary of yellow trips, passengers, distance and revenue by day, pickup zone and vendor."""
    summary = Warehouse.scratch(spark).daily_summary()
    summary.replace(open_catalog(spark, data_dir).daily_summary())
    return summary.read()


def yellow_daily_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Build the daily summary incrementally, recomputing groups affected by late-arriving and resent trips."""
    return (
        replay_summary(BronzeExport(spark, data_dir), LateTripPolicy.RECOMPUTE, cutoff)
        .daily_summary()
        .read()
    )


def yellow_daily_replace(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Build the daily summary incrementally, overwriting affected groups with aggregates of only the new trips."""
    return (
        replay_summary(BronzeExport(spark, data_dir), LateTripPolicy.REPLACE, cutoff)
        .daily_summary()
        .read()
    )


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension with its full version history."""
    return (
        replay_dimension(BronzeExport(spark, data_dir), ZONES).dimension(ZONES).read()
    )


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the meter vendor dimension with its full version history."""
    return (
        replay_dimension(BronzeExport(spark, data_dir), VENDORS)
        .dimension(VENDORS)
        .read()
    )


def dim_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three unversioned dimensions and return their union."""
    catalog = open_catalog(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def build_dimension(lookup: Lookup) -> DataFrame:
        load_lookup(warehouse, lookup, catalog.current(lookup))
        publish_dimension(warehouse, lookup)
        text_columns = (*lookup.texts, "CAST(NULL AS STRING)")[:3]
        df = (
            warehouse.dimension(lookup)
            .read()
            .selectExpr(f"'{lookup.dimension}'", lookup.code, *text_columns)
        )
        return df.toDF("dimension", "code", "code_name", "description", "remark")

    static_lookups = [lookup for lookup in LOOKUPS if not lookup.versioned]
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, build_dimension, static_lookups)
    )


def refresh_all(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Refresh the whole warehouse and return the row count, latest change and check failures of all fourteen tables."""
    warehouse = Warehouse.scratch(spark)
    for run_export in runs(BronzeExport(spark, data_dir), cutoff):
        checks = refresh(
            warehouse, run_export.bronze_by_feed(), latest_snapshots(run_export)
        )
    return describe_tables(warehouse.tables(Layer.SILVER, Layer.GOLD), checks)


def refresh_by_stage(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Run a staged refresh, yellow tables first, and return statistics for all tables after each stage."""
    initial_export, export = runs(BronzeExport(spark, data_dir), cutoff)
    warehouse = Warehouse.scratch(spark)
    refresh(
        warehouse, initial_export.bronze_by_feed(), latest_snapshots(initial_export)
    )
    tables = warehouse.tables(Layer.SEEDS, Layer.SNAPSHOTS, Layer.SILVER, Layer.GOLD)
    stage_stats, previous_files = [], {}
    for call_number, (stage, feeds) in enumerate(_YELLOW_FIRST_STAGES, start=1):
        lookups = latest_snapshots(export) if stage is Stage.LOOKUPS else None
        checks = run_stage(warehouse, stage, feeds, source=export, lookups=lookups)
        # Files are immutable, so a table's statistics can be reused if its set of files is unchanged.
        current_files = {
            name: set(table.read_complete().inputFiles())
            for name, table in tables.items()
        }
        changed_tables = {
            name: table
            for name, table in tables.items()
            if current_files[name] != previous_files.get(name)
        }
        unchanged_stats = (
            stage_stats[-1].filter(f"NOT {is_in('table_name', changed_tables)}")
            if stage_stats
            else None
        )
        stats = describe_tables(changed_tables, checks, unchanged_stats)
        stage_stats.append(
            materialise(
                stats.selectExpr(
                    f"{call_number} AS call_number", f"'{stage}' AS stage", "*"
                )
            )
        )
        previous_files = current_files
    return reduce(DataFrame.unionByName, stage_stats)


def backfill_month(
    spark: SparkSession,
    data_dir: str,
    month: date = JANUARY_2025,
    cutoff: datetime = MARCH_2025,
) -> DataFrame:
    """Backfill one month of the incrementally built high-volume FHV silver table and return its revenue columns."""
    export = BronzeExport(spark, data_dir)
    warehouse = replay_silver(export, FHVHV, cutoff)
    backfill(warehouse, FHVHV, export.bronze(FHVHV), month)
    return (
        warehouse.silver(FHVHV)
        .read()
        .selectExpr(FHVHV.id_column, *_RIDE_REVENUE_COLUMNS, ARRIVAL)
    )


def backfill_with_backlog(
    spark: SparkSession,
    data_dir: str,
    month: date = JANUARY_2025,
    cutoff: datetime = MARCH_2025,
) -> DataFrame:
    """Backfill high-volume FHV silver, run the pending refresh, and return trips with their ingestion time after each step."""
    export = BronzeExport(spark, data_dir)
    warehouse = replay_silver(export.before(cutoff), FHVHV)
    silver = warehouse.silver(FHVHV)
    backfill(warehouse, FHVHV, export.bronze(FHVHV), month)
    after_backfill = materialise(
        silver.read().selectExpr(
            FHVHV.id_column, f"{ARRIVAL} AS {ARRIVAL}_after_backfill"
        )
    )
    run_stage(warehouse, Stage.SILVER, [FHVHV], source=export)
    return (
        silver.read()
        .selectExpr(FHVHV.id_column, *_RIDE_REVENUE_COLUMNS, ARRIVAL)
        .join(after_backfill, FHVHV.id_column, "left")
    )


def retract_delivery(
    spark: SparkSession, data_dir: str, since: datetime = MARCH_2025
) -> DataFrame:
    """Retract the first yellow delivery at or after ``since`` and return the daily summary joined to silver and fact totals."""
    bronze = BronzeExport(spark, data_dir).bronze(YELLOW)
    warehouse = Warehouse.scratch(spark)
    rebuild_feed(warehouse, YELLOW, bronze)
    deliveries = (
        bronze.filter(f"{ARRIVAL} >= {literal(since)}")
        .select(*DELIVERY_COLUMNS)
        .distinct()
    )
    if (
        first_delivery := deliveries.orderBy(ARRIVAL, "source_file")
        .selectExpr("source_file", f"unix_micros({ARRIVAL})")
        .first()
    ):
        retract(
            warehouse,
            YELLOW,
            bronze,
            Delivery(first_delivery[0], from_micros(first_delivery[1])),
        )

    silver_totals = build_daily_summary(warehouse.silver(YELLOW).read()).select(
        DAILY_KEY, *named_columns(silver_rows="total_trips")
    )
    fact_metrics = named_columns(fact_rows="total_trips", fact_tips="total_tip_amount")
    fact_totals = build_daily_summary(warehouse.fact(YELLOW).read()).select(
        DAILY_KEY, *fact_metrics
    )
    return (
        warehouse.daily_summary()
        .read()
        .join(silver_totals, DAILY_KEY, "left")
        .join(fact_totals, DAILY_KEY, "left")
    )


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 57 checks on the cleaned trips and return their failure counts. Error-level failures are also logged."""
    check_results = quality.check_report(open_catalog(spark, data_dir).trips_by_feed())
    return quality.publish_report(
        check_results, Warehouse.scratch(spark).audit_path("check_report")
    ).report


def check_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that fail each check."""
    return quality.find_failing_trips(open_catalog(spark, data_dir).trips_by_feed())
