"""Trace deliveries across layers. A delivery is the set of bronze rows sharing a source file and ingestion time."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, DELIVERY_COLUMNS, FHVHV, Feed
from tripflow.functions.expressions import literal, named_columns
from tripflow.functions.times import month_of, utc_day, year_month
from tripflow.operators.groups import join_by_group
from tripflow.operators.incremental import high_water_mark, is_after_watermark
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.plans.silver import deduplicate_and_label, filter_valid
from tripflow.session import materialise, map_concurrently


def validate_fhvhv_deliveries(bronze: DataFrame) -> DataFrame:
    """Return a pass, warn or fail status per raw FHVHV delivery, using the silver checks that apply to raw columns."""

    def build_violation_predicate(check_type: str) -> str:
        checks = [
            check
            for check in FHVHV.column_checks
            if check.kind == check_type and check.column in FHVHV.raw_schema
        ]
        return " OR ".join(check.broken_by for check in checks)

    count_exprs = {
        "row_count": "count(*)",
        "null_rows": f"count_if({build_violation_predicate('not_null')})",
        "out_of_range_rows": f"count_if({build_violation_predicate('expression')})",
    }
    sum_exprs = {name: f"sum({name})" for name in count_exprs}
    is_unknown = build_violation_predicate("accepted_values")
    has_failures = "greatest(repeated_keys, null_rows, out_of_range_rows) > 0"
    return (
        bronze.groupBy(*FHVHV.sort_key, *DELIVERY_COLUMNS)
        .agg(*named_columns(**count_exprs))
        .groupBy(*DELIVERY_COLUMNS, "hvfhs_license_num")
        .agg(*named_columns(repeated_keys="count_if(row_count > 1)", **sum_exprs))
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            *named_columns(
                repeated_keys="sum(repeated_keys)",
                unknown_licences=f"count_if({is_unknown})",
                **sum_exprs,
            )
        )
        .selectExpr(
            *DELIVERY_COLUMNS,
            "row_count",
            "repeated_keys",
            "null_rows",
            "unknown_licences",
            "out_of_range_rows",
            f"CASE WHEN {has_failures} THEN 'fail' WHEN unknown_licences > 0 THEN 'warn' ELSE 'pass' END AS status",
        )
    )


def measure_backlogs(
    bronze: Mapping[Feed, DataFrame], silver: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return each feed's silver high-water mark and its counts of pending rows, deliveries and pickup months."""
    spark = next(iter(silver.values())).sparkSession
    watermarks = dict(
        zip(
            silver,
            map_concurrently(
                spark, lambda trips: high_water_mark(trips, ARRIVAL), silver.values()
            ),
        )
    )
    return union_across_feeds(
        bronze, lambda df, feed: _backlog_since(df, feed, watermarks[feed])
    )


def _backlog_since(
    bronze: DataFrame, feed: Feed, watermark: datetime | None
) -> DataFrame:
    return (
        bronze.filter(is_after_watermark(ARRIVAL, watermark))
        .groupBy(
            *DELIVERY_COLUMNS, *named_columns(month=year_month(utc_day(feed.pickup)))
        )
        .count()
        .selectExpr(
            f"CAST({'NULL' if watermark is None else literal(watermark)} AS TIMESTAMP) AS high_water_mark",
            "coalesce(sum(count), 0) AS pending_rows",
            f"count(DISTINCT {', '.join(DELIVERY_COLUMNS)}) AS pending_deliveries",
            "count(DISTINCT month) AS touched_months",
        )
    )


def build_trip_lineage(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per trip, valid or not, with its id, row and delivery counts, and first and last ingestion."""
    return (
        bronze.groupBy(*feed.sort_key, *DELIVERY_COLUMNS)
        .count()
        .groupBy(*named_columns(**{feed.id_column: feed.trip_id}))
        .agg(
            *named_columns(
                copies="sum(count)",
                deliveries="count(*)",
                first_seen=f"min({ARRIVAL})",
                last_seen=f"max({ARRIVAL})",
                last_file=f"min(struct(-unix_micros({ARRIVAL}), source_file)).source_file",
            )
        )
    )


def reconcile_layers(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Break down each delivery's bronze row count into duplicate, rejected and silver rows."""
    deduplicated = deduplicate_and_label(bronze, feed, "source_file").selectExpr(
        *DELIVERY_COLUMNS, f"{feed.is_rejected} AS rejected"
    )
    raw_rows = bronze.selectExpr(*DELIVERY_COLUMNS, "CAST(NULL AS BOOLEAN) AS rejected")
    return (
        raw_rows.unionByName(deduplicated)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(
            *named_columns(
                bronze_rows="count_if(rejected IS NULL)",
                duplicate_rows="count_if(rejected IS NULL) - count(rejected)",
                rejected_rows="count_if(rejected)",
                silver_rows="count_if(NOT rejected)",
            )
        )
    )


def withdrawn_but_kept(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return silver trips that are missing from the latest delivery of every source file that contained them.

    Bronze and silver never delete rows, so source deletions are not propagated. ``source_file`` and the
    ingestion time come from the trip's latest record; ``replaced_at`` is that file's latest ingestion time.
    """
    latest_deliveries = materialise(
        bronze.groupBy("source_file").agg(*named_columns(replaced_at=f"max({ARRIVAL})"))
    )
    joined = bronze.join(latest_deliveries, "source_file")
    superseded = filter_valid(
        deduplicate_and_label(
            joined.filter(f"{ARRIVAL} < replaced_at"),
            feed,
            "source_file",
            "replaced_at",
        ),
        feed,
    )
    current_keys = (
        joined.filter(f"{ARRIVAL} = replaced_at").selectExpr(*feed.key).distinct()
    )
    return join_by_group(superseded, current_keys, feed.key, "left_anti").selectExpr(
        f"{feed.trip_id} AS trip_id",
        f"{feed.pickup} AS pickup_datetime",
        *DELIVERY_COLUMNS,
        "replaced_at",
    )


def summarize_rescued_columns(bronze: DataFrame) -> DataFrame:
    """Count rows with rescued values per file and column, along with their share of the file's rows."""
    return (
        bronze.groupBy("source_file", "rescued_fields")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY source_file) AS file_rows")
        .selectExpr("*", "explode(split(rescued_fields, ',')) AS column_name")
        .groupBy("source_file", "column_name")
        .agg(
            *named_columns(
                rescued_rows="sum(count)", share="sum(count) / max(file_rows)"
            )
        )
    )


def arrival_curves(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return cumulative trip counts per pickup month by first ingestion time, including invalid trips."""
    running_total = (
        "sum(new_trips) OVER (PARTITION BY pickup_month ORDER BY arrived_at)"
    )
    return (
        bronze.groupBy(*feed.sort_key)
        .agg(*named_columns(arrived_at=f"min({ARRIVAL})"))
        .groupBy(
            *named_columns(pickup_month=month_of(utc_day(feed.pickup))), "arrived_at"
        )
        .agg(*named_columns(new_trips="count(*)"))
        .selectExpr(
            "*",
            f"{running_total} AS trips_so_far",
            f"{running_total} / sum(new_trips) OVER (PARTITION BY pickup_month) AS share_so_far",
        )
    )
