"""Entry points that run the models on the warehouse or bronze export in ``data_dir``.

Predictive models train on trips before a cutoff and return predictions alongside the actuals from the cutoff onwards.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FHVHV, LEAN_FHVHV, METERED_FEEDS
from tripflow.models import anomalies, demand, rides, tariffs
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.plans.catalog import open_catalog
from tripflow.plans.replay import MARCH_2025


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flag drop, price per mile and price per minute that each vendor's meters apply."""
    return union_across_feeds(
        open_catalog(spark, data_dir).trips_by_feed(METERED_FEEDS), tariffs.fit_tariffs
    )


def trip_time_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Return predicted and actual durations of app-platform rides."""
    return rides.predict_durations(
        open_catalog(spark, data_dir).trips(LEAN_FHVHV), cutoff
    )


def tip_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Return the predicted tip probability and actual outcome of app-platform rides."""
    return rides.predict_tips(open_catalog(spark, data_dir).trips(FHVHV), cutoff)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by the hourly profile of their app-platform pickups."""
    return demand.cluster_zones(open_catalog(spark, data_dir).trips(LEAN_FHVHV))


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = MARCH_2025
) -> DataFrame:
    """Return four weeks of forecast and actual daily app-platform pickups for each zone."""
    return demand.forecast_pickups(
        open_catalog(spark, data_dir).trips(LEAN_FHVHV), cutoff.date()
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each metered trip is for its route, hour and tariff, to support fraud investigation."""
    return anomalies.score_trips(
        open_catalog(spark, data_dir).trips_by_feed(METERED_FEEDS)
    )
