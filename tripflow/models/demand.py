"""Zone clustering and demand forecasting for app-platform pickups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tripflow.functions.expressions import literal, named_columns
from tripflow.functions.times import day_of
from tripflow.session import materialise

_HOURS = range(24)
_CLUSTERING_ATTEMPTS = 20
# Shrinkage prior: a zone's weekly seasonality gets half weight when this many pickups are expected on a weekday.
_PRIOR_PICKUPS = 200
# A day's weight decays to about 1/2 after two weeks and 1/8 after eight weeks, but never reaches zero.
_RECENCY_WEIGHT = "pow(1 - offset / 56D, -3)"
# Each forecast day adds this fraction of the previous day's growth, so the trend levels off.
_DAMPING = 0.9
# The trend is shrunk by half when the dates it is fitted on have this standard deviation, in days.
_PRIOR_TREND_DAYS = 14


def cluster_zones(
    rides: DataFrame, max_clusters: int = 4, min_trips: int = 24
) -> DataFrame:
    """Group zones into ``max_clusters`` clusters using k-means on their 24 hourly shares of pickups.

    There are fewer clusters only if there are fewer distinct profiles. Clusters are numbered in order
    of their smallest zone ID.
    """
    hourly_counts = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    profiles = materialise(
        rides.selectExpr("pulocationid", "hour(pickup_datetime) AS hour")
        .groupBy("pulocationid")
        .agg(*named_columns(trips="count(*)", hourly=f"array({hourly_counts})"))
        .filter(f"trips >= {min_trips}")
        .selectExpr(
            "pulocationid",
            "trips",
            "int(array_position(hourly, array_max(hourly))) - 1 AS peak_hour",
            "transform(hourly, pickups -> pickups / trips) AS profile",
        )
        .sortWithinPartitions("pulocationid")
    )
    output_cols = ("pulocationid", "trips", "peak_hour")
    n_clusters = min(max_clusters, profiles.select("profile").distinct().count())
    if n_clusters < 2:
        return profiles.selectExpr(
            *output_cols, "0 AS cluster_id", "0D AS centre_distance"
        )

    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_without_empty_clusters(features_df, n_clusters)
    assignments = model.transform(features_df)
    min_zone_ids = assignments.groupBy("prediction").min("pulocationid").collect()
    cluster_order = ", ".join(
        str(cluster) for cluster, _ in sorted(min_zone_ids, key=lambda row: row[1])
    )
    centroids = ", ".join(
        f"array({', '.join(f'{share}D' for share in centroid)})"
        for centroid in model.clusterCenters()
    )
    squared_diffs = f"zip_with(profile, array({centroids})[prediction], (own, centre) -> pow(own - centre, 2))"
    return assignments.selectExpr(
        *output_cols,
        f"int(array_position(array({cluster_order}), prediction)) - 1 AS cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )


def _fit_without_empty_clusters(features_df: DataFrame, n_clusters: int) -> KMeansModel:
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=1000, tol=1e-9
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model
    raise RuntimeError(
        f"Found no split into {n_clusters} non-empty clusters in {_CLUSTERING_ATTEMPTS} attempts."
    )


def forecast_pickups(rides: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return forecast and actual daily pickups for ``days`` days from ``start``, for each zone with earlier pickups.

    The forecast uses all pickups before ``start``, weighted by recency, and no later data. It is the product of the
    citywide median for the weekday (robust to holidays and storms), the citywide damped trend and the zone's share
    of demand. That share follows the zone's own weekly seasonality, with more shrinkage for low-volume zones.
    Days are weighted by pickup count, so a few misdated trips aren't mistaken for low-demand days.
    """
    first_day = literal(start)
    last_day = literal(start + timedelta(days - 1))
    daily_counts = materialise(
        rides.groupBy(
            "pulocationid", *named_columns(day=day_of("pickup_datetime"))
        ).agg(*named_columns(trips="count(*)"))
    )
    history = (
        daily_counts.filter(f"day < {first_day}")
        .selectExpr(
            "*", "weekday(day) AS weekday", f"datediff(day, {first_day}) AS offset"
        )
        .selectExpr("*", f"trips * {_RECENCY_WEIGHT} AS weight")
    )

    def weighted_mean(expr: str) -> str:
        return f"(sum(weight * {expr}) / sum(weight))"

    city_daily = history.groupBy("weekday", "offset").agg(
        *named_columns(trips="sum(trips)", weight="sum(weight)")
    )
    reaches_median = "2 * sum(weight) OVER (PARTITION BY weekday ORDER BY trips) >= sum(weight) OVER (PARTITION BY weekday)"
    weekday_stats = (
        city_daily.selectExpr("*", f"{reaches_median} AS past_half")
        .groupBy("weekday")
        .agg(
            *named_columns(
                typical="min(trips) FILTER (WHERE past_half)",
                weekday_weight="sum(weight)",
            )
        )
    )
    covariance = f"{weighted_mean('offset * trips / typical')} - {weighted_mean('offset')} * {weighted_mean('trips / typical')}"
    variance = f"{weighted_mean('offset * offset')} - pow({weighted_mean('offset')}, 2)"
    slope = f"({covariance}) / ({variance} + {_PRIOR_TREND_DAYS**2})"
    city_trend = city_daily.join(weekday_stats, "weekday").selectExpr(
        f"struct(sum(weight) AS weight, {weighted_mean('offset')} AS middle, {slope} AS growth)"
    )
    weekday_weights = ", ".join(
        f"sum(IF(weekday = {day}, weight, 0))" for day in range(7)
    )
    zone_stats = history.groupBy("pulocationid").agg(
        *named_columns(zone_weight="sum(weight)", pattern=f"array({weekday_weights})")
    )

    zone_share = "zone_weight / city.weight"
    seasonal_factor = f"(pattern[weekday] + {_PRIOR_PICKUPS}) / ({zone_share} * weekday_weight + {_PRIOR_PICKUPS})"
    damped_days = (
        f"(1 - pow({_DAMPING}D, datediff(day, {first_day}))) / (1 - {_DAMPING}D)"
    )
    trend_factor = f"greatest(1 + city.growth * ({damped_days} - city.middle), 0D)"
    return (
        zone_stats.selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS day")
        .select(
            "*",
            *named_columns(weekday="weekday(day)"),
            city_trend.scalar().alias("city"),
        )
        .join(weekday_stats, "weekday", "left")
        .join(daily_counts, ["pulocationid", "day"], "left")
        .selectExpr(
            "pulocationid",
            "day AS forecast_date",
            "coalesce(trips, 0) AS actual_trips",
            f"coalesce(typical * {trend_factor} * {zone_share} * {seasonal_factor}, 0D) AS forecast_trips",
        )
    )
