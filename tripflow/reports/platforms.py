"""Reports on app-platform revenue, driver pay and service levels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.feeds.lookups import ZONES
from tripflow.functions.expressions import named_columns
from tripflow.functions.money import money_sum, sum_cents
from tripflow.functions.times import day_of, parse_duration, elapsed_seconds_ntz
from tripflow.operators.intervals import daily_peak_concurrency
from tripflow.operators.lookups import join_dimension
from tripflow.operators.ranking import MEDIAN, P90, exact_quantiles

_LICENCE_COLUMN = "hvfhs_license_num"


def daily_earnings(trips: DataFrame) -> DataFrame:
    """Aggregate fares, driver pay, platform fees and shared-ride counts per platform and day."""
    return trips.groupBy(
        _LICENCE_COLUMN, *named_columns(pickup_date=day_of("pickup_datetime"))
    ).agg(
        *named_columns(
            trips="count(*)",
            total_fare=money_sum("base_passenger_fare"),
            total_driver_pay=money_sum("driver_pay"),
            total_tips=money_sum("tips"),
            total_platform_fee=money_sum("platform_fee"),
            pay_per_hour=f"{sum_cents('driver_pay')} / 100 / (sum({parse_duration('trip_duration')}) / 3600)",
            shared_requests="count_if(shared_request_flag = 'Y')",
            shared_matches="count_if(shared_request_flag = 'Y' AND shared_match_flag = 'Y')",
        )
    )


def peak_concurrent_rides(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per platform and day, including trips that started on earlier days."""
    return daily_peak_concurrency(
        trips, [_LICENCE_COLUMN], "pickup_datetime", "dropoff_datetime"
    ).selectExpr(
        _LICENCE_COLUMN,
        "day AS pickup_date",
        "starts AS pickups",
        "peak AS peak_trips",
        "peak_at",
    )


def waiting_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarise request-to-pickup wait times by platform, borough and wheelchair-accessible vehicle request."""
    waits = trips.filter("request_datetime <= pickup_datetime").selectExpr(
        _LICENCE_COLUMN,
        "pulocationid",
        "wav_request_flag = 'Y' AS wav_requested",
        "wav_match_flag = 'Y' AS wav_matched",
        f"{elapsed_seconds_ntz('request_datetime', 'pickup_datetime')} AS wait",
    )
    group_keys = (_LICENCE_COLUMN, "borough", "wav_requested")
    quantiles = {"median_wait_seconds": MEDIAN, "p90_wait_seconds": P90}
    waits_with_borough = join_dimension(
        waits, "pulocationid", zones, ZONES.code, {"borough": "borough"}
    )
    return exact_quantiles(
        waits_with_borough,
        group_keys,
        "wait",
        quantiles,
        waited="sum(double(wait))",
        matched="count_if(wav_matched)",
    ).selectExpr(
        *group_keys,
        "group_size AS trips",
        *quantiles,
        "waited / group_size AS mean_wait_seconds",
        "matched / group_size AS wav_match_share",
    )


def hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total within each day."""
    unpivot_expr = "stack(2, pulocationid, pickup_datetime, false, dolocationid, dropoff_datetime, true)"
    return (
        trips.selectExpr(f"{unpivot_expr} AS (locationid, moment, arrives)")
        .groupBy(
            "locationid", *named_columns(day=day_of("moment"), hour="hour(moment)")
        )
        .agg(
            *named_columns(
                departures="count_if(NOT arrives)", arrivals="count_if(arrives)"
            )
        )
        .selectExpr(
            "locationid",
            "CAST(day AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour AS hour_start",
            "departures",
            "arrivals",
            "arrivals - departures AS net_flow",
            "sum(arrivals - departures) OVER (PARTITION BY locationid, day ORDER BY hour) AS net_flow_today",
        )
    )
