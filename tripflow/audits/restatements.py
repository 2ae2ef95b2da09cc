"""Audits of trips reported more than once with different values."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, FHVHV, Feed
from tripflow.functions.expressions import literal
from tripflow.operators.dedup import keep_latest
from tripflow.operators.groups import with_group_aggregates
from tripflow.operators.history import drop_consecutive_duplicates
from tripflow.operators.labels import label
from tripflow.operators.near_copies import find_earlier_near_duplicates
from tripflow.plans.silver import clean, conform, deduplicate_and_label
from tripflow.session import materialise

_TRIP_ID_COLUMN = FHVHV.id_column
_AMOUNT_COLUMNS = ("base_passenger_fare", "driver_pay", "tips")


def changes_since_rebuild(bronze: DataFrame, built_at: datetime) -> DataFrame:
    """Return FHVHV trips that a silver rebuild would add, change or remove relative to a build at ``built_at``.

    A trip can only differ if it has a record ingested since then, in which case the latest one takes
    precedence. Each bronze row is therefore cleaned once, on one side of the join. Columns derived
    from the key cannot differ for the same id, so they are pruned before the join.
    """
    compared_columns = sorted([*FHVHV.details, "platform_fee"])
    values_struct = f"struct({', '.join(compared_columns)})"
    old = clean(bronze.filter(f"{ARRIVAL} < {literal(built_at)}"), FHVHV).selectExpr(
        _TRIP_ID_COLUMN, f"{values_struct} AS old"
    )
    updates = deduplicate_and_label(
        bronze.filter(f"{ARRIVAL} >= {literal(built_at)}"), FHVHV
    )
    new = conform(updates, FHVHV).selectExpr(
        _TRIP_ID_COLUMN,
        f"CASE WHEN NOT {FHVHV.is_rejected} THEN {values_struct} END AS new",
    )
    diff_exprs = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in compared_columns
    )
    return (
        new.join(old, _TRIP_ID_COLUMN, "left")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            _TRIP_ID_COLUMN,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"CASE WHEN old IS NOT NULL AND new IS NOT NULL THEN concat_ws(',', {diff_exprs}) END AS changed_columns",
            "old.base_passenger_fare AS old_fare",
            "new.base_passenger_fare AS new_fare",
            "old.tips AS old_tips",
            "new.tips AS new_tips",
        )
    )


def build_amount_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of raw fare, driver pay and tips for FHVHV trips whose latest record is valid.

    Records are first deduplicated by trip and ingestion time, which bounds the number of rows sorted per trip.
    """
    deduplicated = keep_latest(
        bronze.selectExpr(*FHVHV.raw_schema, ARRIVAL),
        [*FHVHV.sort_key, ARRIVAL],
        ARRIVAL,
    )
    records = label(deduplicated, FHVHV.labellings).selectExpr(
        f"{FHVHV.trip_id} AS {_TRIP_ID_COLUMN}",
        *_AMOUNT_COLUMNS,
        ARRIVAL,
        f"{FHVHV.is_rejected} AS rejected",
    )
    window_spec = f"PARTITION BY {_TRIP_ID_COLUMN} ORDER BY {ARRIVAL}"
    is_latest_rejected = f"last(rejected) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    valid_trip_records = records.selectExpr(
        "*", f"{is_latest_rejected} AS dropped"
    ).filter("NOT dropped")
    return drop_consecutive_duplicates(
        valid_trip_records, [_TRIP_ID_COLUMN], ARRIVAL, _AMOUNT_COLUMNS
    ).selectExpr(
        _TRIP_ID_COLUMN,
        f"row_number() OVER ({window_spec}) AS version_number",
        *_AMOUNT_COLUMNS,
        f"{ARRIVAL} AS valid_from",
        f"lead({ARRIVAL}) OVER ({window_spec}) AS valid_to",
    )


def find_superseded_fares(trips: DataFrame, feed: Feed) -> DataFrame:
    """Return superseded metered trips that remain in silver, each paired with its current version.

    The fare is part of a metered trip's key, so a resend with a corrected fare gets a new id.
    Reversals are excluded because they are not corrections.
    """
    match_keys = [
        column
        for column in feed.sort_key
        if column not in ("fare_amount", "total_amount")
    ]
    is_charge = f"{feed.pickup} IS NOT NULL AND {feed.dropoff} IS NOT NULL AND total_amount >= 0"
    charges = trips.filter(is_charge).selectExpr(
        *match_keys, f"{feed.id_column} AS id", "total_amount", ARRIVAL
    )
    resent_charges = materialise(
        with_group_aggregates(
            charges, match_keys, having="versions > 1", versions="count(*)"
        )
    )
    latest_expr = (
        f"min(struct(-unix_micros({ARRIVAL}) AS age, id, total_amount, {ARRIVAL}))"
    )
    return (
        with_group_aggregates(resent_charges, match_keys, latest=latest_expr)
        .filter("id != latest.id")
        .selectExpr(
            "id AS superseded_id",
            "latest.id AS current_id",
            "total_amount AS superseded_total",
            "latest.total_amount AS current_total",
            f"{ARRIVAL} AS superseded_at",
            f"latest.{ARRIVAL} AS current_at",
        )
    )


def find_near_duplicate_trips(
    trips: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Return FHVHV trips that match an earlier trip on base, route and distance, with timestamps within tolerance."""
    match_keys = (
        "hvfhs_license_num",
        "dispatching_base_num",
        "pulocationid",
        "dolocationid",
        "trip_miles",
    )
    return find_earlier_near_duplicates(
        trips,
        match_keys,
        FHVHV.pickup,
        FHVHV.dropoff,
        _TRIP_ID_COLUMN,
        tolerance_seconds,
    ).selectExpr(
        f"id AS {_TRIP_ID_COLUMN}",
        "start AS pickup_datetime",
        "first_id AS original_id",
        "first_start AS original_pickup_datetime",
        "earlier_copies",
    )
