"""Estimate the tariff that each vendor's meters apply."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.feeds import Feed
from tripflow.functions.expressions import named_columns
from tripflow.functions.times import elapsed_seconds_ntz

STANDARD_RATE = 1
MAX_MILES = 50
MAX_MINUTES = 180
MIN_TRIPS = 30
# Miles and minutes are treated as collinear when the fraction of unexplained variance is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, feed: Feed) -> DataFrame:
    """Fit ``fare = flag_drop + per_mile * miles + per_minute * minutes`` for each vendor by least squares.

    Uses only valid, in-range trips at the standard rate. The fit is solved in closed form from means and covariances,
    which need a single aggregation. It is null when miles or minutes are constant, or the two are collinear.
    """
    eligible_trips = (
        trips.filter(f"ratecodeid = {STANDARD_RATE} AND row_quality_flag = 'valid'")
        .selectExpr(
            "vendorid",
            "fare_amount AS fare",
            "trip_distance AS miles",
            f"{elapsed_seconds_ntz(feed.pickup, feed.dropoff)} / 60 AS minutes",
        )
        .filter(
            f"fare > 0 AND miles > 0 AND miles < {MAX_MILES} AND minutes < {MAX_MINUTES}"
        )
    )
    moments = eligible_trips.groupBy("vendorid").agg(
        *named_columns(
            trips="count(*)",
            varied="min(miles) < max(miles) AND min(minutes) < max(minutes)",
            **{f"mean_{name}": f"avg({name})" for name in ("fare", "miles", "minutes")},
            **{
                f"var_{name}": f"var_pop({name})"
                for name in ("fare", "miles", "minutes")
            },
            miles_minutes="covar_pop(miles, minutes)",
            fare_miles="covar_pop(fare, miles)",
            fare_minutes="covar_pop(fare, minutes)",
        )
    )
    determinant = "var_miles * var_minutes - miles_minutes * miles_minutes"
    has_unique_solution = f"varied AND {determinant} > {_COLLINEARITY_TOLERANCE}D * var_miles * var_minutes"
    return (
        moments.filter(f"trips >= {MIN_TRIPS}")
        .selectExpr(
            "*",
            f"CASE WHEN {has_unique_solution} THEN {determinant} END AS determinant",
        )
        .selectExpr(
            "*",
            "(fare_miles * var_minutes - fare_minutes * miles_minutes) / determinant AS per_mile",
            "(fare_minutes * var_miles - fare_miles * miles_minutes) / determinant AS per_minute",
        )
        .selectExpr(
            "vendorid",
            "trips",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS flag_drop",
            "per_mile",
            "per_minute",
            "sqrt(abs(var_fare - per_mile * fare_miles - per_minute * fare_minutes)) AS rmse",
        )
    )
