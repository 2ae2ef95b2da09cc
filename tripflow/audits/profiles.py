"""Data profiling for the trip feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.feeds import DELIVERY_COLUMNS, Feed
from tripflow.functions.expressions import (
    is_finite,
    named_columns,
    share_of_group_total,
)
from tripflow.functions.times import month_of

# 2^17 HyperLogLog registers give a standard error of 0.3% and use at most 128 kB per delivery.
_SKETCH_BITS = 17
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000


def profile_numeric_columns(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Profile numeric columns per delivery: null count, plus negative count, distinct count and range of finite values."""
    numeric_columns = [
        column
        for column, dtype in feed.raw_schema.items()
        if dtype in ("int", "bigint", "double")
    ]
    values = ", ".join(f"double({column})" for column in numeric_columns)
    column_names = ", ".join(f"'{column}'" for column in numeric_columns)
    return (
        bronze.selectExpr(
            *DELIVERY_COLUMNS, f"posexplode(array({values})) AS (number, value)"
        )
        .groupBy(*DELIVERY_COLUMNS, "number", "value")
        .count()
        .selectExpr("*", f"CASE WHEN {is_finite('value')} THEN value END AS finite")
        .groupBy(
            *DELIVERY_COLUMNS,
            *named_columns(column_name=f"array({column_names})[number]"),
        )
        .agg(
            *named_columns(
                row_count="sum(count)",
                null_count="sum(IF(value IS NULL, count, 0))",
                negative_count="sum(IF(finite < 0, count, 0))",
                distinct_count="count(finite)",
                min_value="min(finite)",
                max_value="max(finite)",
            )
        )
    )


def estimate_distinct_trips(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count rows and estimate distinct trips per delivery and in total (null delivery). Only sketches are shuffled."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    key_hash = (
        "xxhash64("
        + ", ".join(f"{column}, {column} IS NULL" for column in feed.key)
        + ")"
    )
    delivery_columns = list(DELIVERY_COLUMNS)
    return (
        bronze.groupBy(*delivery_columns)
        .agg(
            *named_columns(
                bronze_rows="count(*)",
                sketch=f"hll_sketch_agg({key_hash}, {_SKETCH_BITS})",
            )
        )
        .groupingSets([delivery_columns, []], *delivery_columns)
        .agg(
            *named_columns(
                bronze_rows="sum(bronze_rows)",
                estimate="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .selectExpr(
            *delivery_columns,
            "bronze_rows",
            "least(estimate, bronze_rows) AS distinct_trips",
        )
    )


def estimate_fare_quantiles(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the exact maximum of finite raw fares per pickup zone."""
    fare_column = feed.common_columns["fare"]
    quantiles = f"approx_percentile({fare_column}, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY})"
    return (
        bronze.filter(is_finite(fare_column))
        .groupBy("pulocationid")
        .agg(
            *named_columns(
                fares="count(*)",
                p50_fare=f"{quantiles}[0]",
                p90_fare=f"{quantiles}[1]",
                p99_fare=f"{quantiles}[2]",
                max_fare=f"max({fare_column})",
            )
        )
    )


def completeness_per_vendor(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return the distribution of completeness flags per vendor and pickup month for a metered feed."""
    return (
        trips.groupBy(
            "vendorid",
            *named_columns(pickup_month=month_of(feed.pickup)),
            "data_completeness_flag",
        )
        .agg(
            *named_columns(
                trips="count(*)", null_rate_codes="count_if(ratecodeid IS NULL)"
            )
        )
        .selectExpr(
            "*", f"{share_of_group_total('trips', 'vendorid', 'pickup_month')} AS share"
        )
    )
