"""Slowly changing dimension (SCD) Type 2 history, stored as a change log.

The log has one record per key and time at which the key was inserted, updated or deleted. Each holds the key,
the tracked columns, ``changed_at`` and ``deleted``. The log is append-only, so a failed write cannot
lose history. Validity intervals are derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tripflow.functions.expressions import is_in, literal
from tripflow.functions.keys import surrogate_key
from tripflow.functions.times import to_utc_ntz
from tripflow.operators.dedup import keep_first

CHANGE_LOG_COLUMNS = {"changed_at": "timestamp", "deleted": "boolean"}
VERSION_COLUMNS = {
    "scd_id": "string",
    "updated_at": "timestamp",
    "valid_from": "timestamp",
    "valid_to": "timestamp",
}


def diff_snapshot(
    log_df: DataFrame,
    snapshot_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Return the change records that sync ``log_df`` with ``snapshot_df``, a full snapshot taken at ``as_of``.

    Values are compared with exact, null-safe equality. Reapplying a snapshot, or applying one that is
    older than the log's latest change, produces no records.
    """
    state_expr = f"struct({', '.join(tracked_cols)})"
    latest_df = keep_first(log_df, [key], ["changed_at DESC"]).selectExpr(
        key,
        f"CASE WHEN NOT deleted THEN {state_expr} END AS known",
        "changed_at AS known_since",
    )
    later_change_count = (
        log_df.filter(f"changed_at > {literal(as_of)}").selectExpr("count(*)").scalar()
    )
    return (
        latest_df.join(
            snapshot_df.selectExpr(key, f"{state_expr} AS found"), key, "full"
        )
        .filter(
            f"known IS DISTINCT FROM found AND known_since IS DISTINCT FROM {literal(as_of)}"
        )
        .filter(later_change_count == lit(0))
        .selectExpr(
            key,
            "found.*",
            f"{literal(as_of)} AS changed_at",
            "found IS NULL AS deleted",
        )
    )


def build_change_log(
    snapshots_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
    snapshot_times: Sequence[datetime],
) -> DataFrame:
    """Build the full change log in one pass; ``snapshot_times`` are the ``time_col`` values in ascending order.

    Each row also emits a tombstone for its key at the next snapshot, which is discarded if the key is still present.
    """
    times_array = (
        f"CAST(array({', '.join(map(literal, snapshot_times))}) AS ARRAY<TIMESTAMP>)"
    )
    next_time = (
        f"get({times_array}, CAST(array_position({times_array}, {time_col}) AS INT))"
    )
    candidates_df = snapshots_df.filter(is_in(time_col, snapshot_times)).selectExpr(
        key,
        f"stack(2, {time_col}, struct({', '.join(tracked_cols)}), {next_time}, NULL) AS (changed_at, found)",
    )
    states_df = (
        candidates_df.filter("changed_at IS NOT NULL")
        .groupBy(key, "changed_at")
        .agg(F.max("found").alias("found"))
    )
    return drop_consecutive_duplicates(
        states_df, [key], "changed_at", ["found"]
    ).selectExpr(key, "found.*", "changed_at", "found IS NULL AS deleted")


def drop_consecutive_duplicates(
    df: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first row and any row that differs from the previous one. Expects one row per key and time."""
    current = f"struct({', '.join(tracked_cols)})"
    previous = (
        f"lag({current}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {time_col})"
    )
    return (
        df.selectExpr("*", f"{current} <=> {previous} AS _repeat")
        .filter("NOT _repeat")
        .drop("_repeat")
    )


def versions(log_df: DataFrame, key: str, tracked_cols: Sequence[str]) -> DataFrame:
    """Return one row per version, valid over ``[valid_from, valid_to)``. A null ``valid_to`` marks the current version."""
    return (
        log_df.selectExpr(
            "*",
            f"lead(changed_at) OVER (PARTITION BY {key} ORDER BY changed_at) AS valid_to",
        )
        .filter("NOT deleted")
        .selectExpr(
            key,
            *tracked_cols,
            f"{surrogate_key(key, to_utc_ntz('changed_at'))} AS scd_id",
            "changed_at AS updated_at",
            "changed_at AS valid_from",
            "valid_to",
        )
    )
