"""Sessionize the dispatch activity of each for-hire base."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.times import utc_day, year_month
from tripflow.operators.sessions import merge_sessions
from tripflow.sources.monthly import MonthlyTable
from tripflow.sources.tables import BatchTable, get_distinct_months
from tripflow.streaming.runner import BronzeFiles, process_available_batches

_BASE_COLUMN = "dispatching_base_num"
_COUNT_COLUMNS = ("records", "records_without_zone")
_SESSION_DAY_EXPR = utc_day("first_pickup")
SESSION_SCHEMA = {
    _BASE_COLUMN: "string",
    "first_pickup": "timestamp",
    "last_pickup": "timestamp",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}


def track_base_sessions(
    source: BronzeFiles, folder: str, gap_seconds: int = 1800
) -> DataFrame:
    """Maintain sessions per base. A gap of more than ``gap_seconds`` between pickups starts a new session.

    A late record may extend a session or merge two, so no session is ever final. Each batch is aggregated
    into partial sessions, which are stored once and used to recompute the sessions of the affected months.
    Stored sessions are split at month boundaries and merged across months on read.
    """
    partial_sessions = BatchTable(
        source.spark, f"{folder}/batch_spells", SESSION_SCHEMA, _SESSION_DAY_EXPR
    )
    sessions = MonthlyTable(
        source.spark,
        f"{folder}/sessions",
        SESSION_SCHEMA,
        (_BASE_COLUMN, "first_pickup"),
        _SESSION_DAY_EXPR,
    )

    def sessionize(df: DataFrame, *keys: str) -> DataFrame:
        return merge_sessions(
            df, keys, "first_pickup", "last_pickup", _COUNT_COLUMNS, gap_seconds
        )

    def sessionize_by_month(df: DataFrame) -> DataFrame:
        return sessionize(
            df.selectExpr("*", f"{year_month(_SESSION_DAY_EXPR)} AS month"),
            _BASE_COLUMN,
            "month",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions.write_batch(sessionize_by_month(batch_df), batch_id)
        if sessions.is_built():
            months = get_distinct_months(batch_df, _SESSION_DAY_EXPR)
            sessions.replace_months(
                sessionize_by_month(partial_sessions.read(months)), months
            )
        else:
            sessions.replace(sessionize_by_month(partial_sessions.read()))

    pickups_df = (
        source.stream()
        .filter(f"{_BASE_COLUMN} IS NOT NULL AND pickup_datetime IS NOT NULL")
        .selectExpr(
            _BASE_COLUMN,
            "pickup_datetime",
            "pickup_datetime",
            "1L",
            "bigint(pulocationid IS NULL)",
        )
        .toDF(*SESSION_SCHEMA)
    )
    process_available_batches(pickups_df, f"{folder}/checkpoint", process_batch)
    return sessionize(sessions.read(), _BASE_COLUMN)
