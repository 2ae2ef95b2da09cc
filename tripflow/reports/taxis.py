"""Trend and tipping reports for metered taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.feeds.lookups import PAYMENT_TYPES
from tripflow.functions.expressions import (
    is_finite,
    named_columns,
    share_of_group_total,
)
from tripflow.functions.money import from_cents, money_sum, sum_cents, to_whole_cents
from tripflow.functions.times import month_of
from tripflow.reports.star import join_lookup_names

_BAND_PERCENT = 5
_TOP_BAND_PERCENT = 50


def rolling_trend(daily_summary: DataFrame) -> DataFrame:
    """Compute daily trips and revenue per zone, with rolling 7-day, week-ago and month-to-date metrics.

    Windows are measured in calendar days rather than rows.
    """
    zone_window = "PARTITION BY pickup_location_id ORDER BY unix_date(pickup_date)"
    rolling_7d_window = f"OVER ({zone_window} RANGE 6 PRECEDING)"
    week_ago_window = f"OVER ({zone_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    mtd_window = f"OVER (PARTITION BY pickup_location_id, {month_of('pickup_date')} ORDER BY pickup_date)"
    return (
        daily_summary.filter("pickup_date IS NOT NULL")
        .groupBy("pickup_location_id", "pickup_date")
        .agg(
            *named_columns(
                trips="sum(total_trips)",
                cents=f"coalesce({sum_cents('total_revenue')}, 0D)",
            )
        )
        .selectExpr(
            "*",
            f"sum(trips) {rolling_7d_window} AS trips_7d",
            f"coalesce(sum(trips) {week_ago_window}, 0) AS trips_week_ago",
            f"sum(cents) {rolling_7d_window} AS week_cents",
            f"sum(cents) {mtd_window} AS month_cents",
        )
        .selectExpr(
            "* EXCEPT (cents, week_cents, month_cents)",
            f"{from_cents('cents')} AS revenue",
            f"{from_cents('week_cents')} AS revenue_7d",
            f"{from_cents('month_cents')} AS revenue_month_to_date",
        )
    )


def tip_bands(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Aggregate a metered feed's valid trips by payment type and tip-to-fare ratio, in 5% bands capped at 50%."""
    band_expr = f"least(tip_cents * {100 // _BAND_PERCENT} / fare_cents, {_TOP_BAND_PERCENT // _BAND_PERCENT})"
    bands_df = (
        trips.filter("row_quality_flag = 'valid' AND fare_amount >= 0.01D")
        .filter(f"tip_amount >= 0 AND {is_finite('tip_amount')}")
        .selectExpr(
            "*",
            f"{to_whole_cents('tip_amount')} AS tip_cents",
            f"{to_whole_cents('fare_amount')} AS fare_cents",
        )
        .groupBy(
            "payment_type_id",
            *named_columns(tip_band=f"int(floor({band_expr})) * {_BAND_PERCENT}"),
        )
        .agg(
            *named_columns(
                trips="count(*)",
                untipped_trips="count_if(tip_cents = 0)",
                total_tips=money_sum("tip_amount"),
            )
        )
    )
    return join_lookup_names(bands_df, {PAYMENT_TYPES: payment_types}).selectExpr(
        "payment_type_id",
        "tip_band",
        "payment_type_name",
        "trips",
        "untipped_trips",
        "total_tips",
        f"{share_of_group_total('trips', 'payment_type_id')} AS share",
    )
