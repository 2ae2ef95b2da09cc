"""Financial reconciliation audits for metered trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, YELLOW, Feed
from tripflow.feeds.metered import FARE_COMPONENTS
from tripflow.functions.expressions import named_columns
from tripflow.functions.money import money_sum, to_whole_cents
from tripflow.functions.times import month_of
from tripflow.operators.groups import join_by_group
from tripflow.operators.ranking import hash_prefix, number_rows
from tripflow.plans.gold import DAILY_GROUP, build_daily_summary
from tripflow.session import materialise


def reconcile_summary(summary: DataFrame, trips: DataFrame) -> DataFrame:
    """Return daily summary groups whose stored trip count or revenue differs from that recomputed from ``trips``."""

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        group_key = f"struct({', '.join(DAILY_GROUP)}) AS group"
        return df.selectExpr(
            group_key,
            f"total_trips AS {prefix}_trips",
            f"total_revenue AS {prefix}_revenue",
        )

    return (
        select_metrics(summary, "stored")
        .join(select_metrics(build_daily_summary(trips), "true"), "group", "full")
        .filter(
            "stored_trips IS DISTINCT FROM true_trips OR stored_revenue IS DISTINCT FROM true_revenue"
        )
        .selectExpr(
            "group.*",
            "stored_trips",
            "true_trips",
            "coalesce(true_trips, 0) - coalesce(stored_trips, 0) AS missing_trips",
            "stored_revenue",
            "true_revenue",
        )
    )


def compare_layer_counts(
    silver: DataFrame, fact: DataFrame, summary: DataFrame
) -> DataFrame:
    """Compare yellow trip counts per pickup month across silver, the fact table and the daily summary."""
    month_expr = f"{month_of(YELLOW.pickup)} AS pickup_month"
    layers = [
        silver.selectExpr(month_expr, "1 AS in_silver"),
        fact.selectExpr(month_expr, "1 AS in_fact", "tip_amount", ARRIVAL),
        summary.selectExpr(f"{month_of('pickup_date')} AS pickup_month", "total_trips"),
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layers)
        .groupBy("pickup_month")
        .agg(
            *named_columns(
                silver_rows="count(in_silver)",
                fact_rows="count(in_fact)",
                daily_trips="coalesce(sum(total_trips), 0)",
                fact_tips=money_sum("tip_amount"),
                latest_ingestion_at=f"max({ARRIVAL})",
            )
        )
    )


def match_refunds(trips: DataFrame, feed: Feed) -> DataFrame:
    """Match each reversal to a charge, if any, with the same vendor, timestamps and zones and the opposite total.

    When there are several candidates, the k-th reversal matches the k-th charge in ingestion order.
    Joining on that row number uses each charge at most once and avoids a many-to-many join.
    """
    join_keys = (
        feed.pickup,
        feed.dropoff,
        "vendorid",
        "pulocationid",
        "dolocationid",
        "magnitude",
    )
    output_columns = ("total_amount", "payment_type_id", "row_quality_flag")
    records = trips.selectExpr("*", "abs(total_amount) AS magnitude").selectExpr(
        *join_keys, f"{feed.id_column} AS id", *output_columns, ARRIVAL
    )
    reversals = materialise(records.filter("total_amount < 0"))
    reversal_keys = reversals.selectExpr(*join_keys).distinct()
    charges = materialise(
        join_by_group(
            records.filter("total_amount > 0"), reversal_keys, join_keys, "left_semi"
        )
    )

    def rank_by_ingestion(df: DataFrame) -> DataFrame:
        return number_rows(
            df,
            join_keys,
            order=[ARRIVAL, "id"],
            piece=[ARRIVAL, hash_prefix("id", df.count())],
        )

    ranked_charges = rank_by_ingestion(charges).selectExpr(
        *join_keys, "position", "id AS charge_id", f"{ARRIVAL} AS charge_ingestion_at"
    )
    return join_by_group(
        rank_by_ingestion(reversals), ranked_charges, [*join_keys, "position"], "left"
    ).selectExpr(
        "id AS reversal_id",
        *output_columns,
        f"{ARRIVAL} AS reversal_ingestion_at",
        "charge_id",
        "charge_ingestion_at",
    )


def mismatched_totals(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return trips whose total differs from the sum of its components in whole cents. Null components count as 0."""
    components = [column for column in FARE_COMPONENTS if column in feed.silver_columns]
    sum_expr = " + ".join(
        f"coalesce({to_whole_cents(component)}, 0D)" for component in components
    )
    return (
        trips.selectExpr("*", f"{sum_expr} AS part_cents")
        .selectExpr(
            "*", f"{to_whole_cents('total_amount')} - part_cents AS excess_cents"
        )
        .filter("abs(excess_cents) NOT IN (0, double('Infinity'), double('NaN'))")
        .selectExpr(
            f"{feed.id_column} AS trip_id",
            "vendorid",
            "row_quality_flag",
            "total_amount",
            "part_cents / 100 AS component_sum",
            "excess_cents / 100 AS difference",
        )
    )


def stratified_sample(trips: DataFrame, feed: Feed, one_in_n: int = 100) -> DataFrame:
    """Sample ``1 / one_in_n`` of the trips per vendor and quality label, rounded up, with sampling weights.

    Selects the smallest ids in each stratum. Ids are hashes, so the sample is unbiased and deterministic.
    """
    stratum_columns = ("vendorid", "row_quality_flag")
    sample_size = f"((group_size + {one_in_n - 1}) DIV {one_in_n})"
    population = materialise(
        trips.selectExpr(feed.id_column, *stratum_columns, feed.pickup, "total_amount")
    )
    bucket_expr = hash_prefix(feed.id_column, population.count())
    sample = number_rows(
        population,
        stratum_columns,
        order=[feed.id_column],
        piece=[bucket_expr],
        limit=sample_size,
    )
    return sample.selectExpr(
        "* EXCEPT (position, group_size)",
        "group_size AS stratum_trips",
        f"group_size / {sample_size} AS weight",
    )
