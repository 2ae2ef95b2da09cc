"""Entry points that run the streaming jobs on the files in ``data_dir``.

Each job processes the available data into tables and returns their contents. If ``folder`` is given, the tables
and checkpoint are stored there, and the next call processes only newly arrived files.
Otherwise the job starts with a new checkpoint in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.audits.deliveries import summarize_rescued_columns
from tripflow.feeds import ARRIVAL, FHV, FHVHV, GREEN, YELLOW, Feed
from tripflow.feeds.lookups import ZONES
from tripflow.operators.lookups import join_dimension
from tripflow.plans.catalog import BronzeExport, open_catalog
from tripflow.session import new_scratch_path
from tripflow.sources import files
from tripflow.sources.bronze import BronzeTable
from tripflow.streaming.base_sessions import track_base_sessions
from tripflow.streaming.demand import track_zone_demand
from tripflow.streaming.ingest import ingest
from tripflow.streaming.monitor import monitor_quality
from tripflow.streaming.runner import BronzeFiles
from tripflow.streaming.sightings import append_new_trip_keys
from tripflow.streaming.trips import maintain_daily_summary, maintain_trips


def _ingest(
    spark: SparkSession, pattern: str, feed: Feed, folder: str | None
) -> DataFrame:
    bronze = BronzeTable.of_feed(
        spark, folder or new_scratch_path(spark, "bronze"), feed
    )
    ingest(pattern, bronze)
    return bronze.read()


def _ingest_export(
    spark: SparkSession, data_dir: str, feed: Feed, folder: str | None
) -> DataFrame:
    pattern = files.to_stream_glob(BronzeExport(spark, data_dir).bronze_path(feed))
    return _ingest(spark, pattern, feed, folder).selectExpr(*feed.raw_schema, ARRIVAL)


def _get_bronze_files(spark: SparkSession, data_dir: str, feed: Feed) -> BronzeFiles:
    return BronzeFiles(spark, open_catalog(spark, data_dir).bronze_path(feed), feed)


def ingest_yellow(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest yellow taxi files into a bronze table, adding an arrival timestamp."""
    return _ingest_export(spark, data_dir, YELLOW, folder)


def ingest_green(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest green taxi files into a bronze table, adding an arrival timestamp."""
    return _ingest_export(spark, data_dir, GREEN, folder)


def ingest_fhv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest for-hire vehicle (FHV) files into a bronze table, adding an arrival timestamp."""
    return _ingest_export(spark, data_dir, FHV, folder)


def ingest_fhvhv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest high-volume for-hire (FHVHV) files into a bronze table, adding an arrival timestamp."""
    return _ingest_export(spark, data_dir, FHVHV, folder)


def ingest_rescue_drift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest regular and schema-drifted yellow taxi files as one stream, with the declared schema and rescue columns."""
    pattern = f"{files.escape_glob(data_dir)}/yellow_{{trips,drifted}}.parquet"
    return _ingest(spark, pattern, YELLOW, folder).drop(ARRIVAL)


def schema_drift_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report the columns in each yellow taxi file that don't match the schema, with affected row counts."""
    return summarize_rescued_columns(ingest_rescue_drift(spark, data_dir, folder))


def stream_silver_fhvhv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the silver FHVHV table from a stream, keeping the latest valid record for each trip."""
    return maintain_trips(
        _get_bronze_files(spark, data_dir, FHVHV),
        folder or new_scratch_path(spark, "live-trips"),
    )


def stream_yellow_daily(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the daily yellow taxi summary from a stream with late, duplicate and corrected trips."""
    return maintain_daily_summary(
        _get_bronze_files(spark, data_dir, YELLOW),
        folder or new_scratch_path(spark, "live-summary"),
    )


def stream_dedup_fhv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the FHV stream, returning each trip key once."""
    return append_new_trip_keys(
        _get_bronze_files(spark, data_dir, FHV),
        folder or new_scratch_path(spark, "sightings"),
    )


def stream_zone_demand(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate FHVHV pickups per zone in one-hour windows sliding every 30 minutes, with current zone names."""
    demand_df = track_zone_demand(
        _get_bronze_files(spark, data_dir, FHVHV),
        folder or new_scratch_path(spark, "zone-demand"),
    )
    zones_df = open_catalog(spark, data_dir).current(ZONES)
    enriched_df = join_dimension(
        demand_df,
        "pulocationid",
        zones_df,
        ZONES.code,
        {"borough": "borough", "zone": "zone"},
    )
    return enriched_df.selectExpr(
        "* EXCEPT (pickups, total_fare)", "pickups", "total_fare"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine invalid green taxi records and return quality label counts per delivery."""
    source = _get_bronze_files(spark, data_dir, GREEN)
    return monitor_quality(
        source, folder or new_scratch_path(spark, "quality-monitor")
    ).label_counts


def stream_base_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each FHV base's dispatches using a 30-minute inactivity gap."""
    return track_base_sessions(
        _get_bronze_files(spark, data_dir, FHV),
        folder or new_scratch_path(spark, "base-sessions"),
    )
