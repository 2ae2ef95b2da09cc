"""Deduplicate rows by key. Null keys are treated as equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, sorted by the SQL expressions in ``order_by``.

    Spark applies the one-row limit within each input partition before the shuffle, so a key with
    billions of duplicates shuffles one row per partition. List the highest-cardinality key first:
    sorting compares the first column far more cheaply than the others.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def latest_first_order(timestamp_col: str, tie_breakers: Sequence[str]) -> list[str]:
    """Return sort expressions: ``timestamp_col`` descending, then the tie breakers ascending with nulls last."""
    return [
        f"{timestamp_col} DESC",
        *(f"{column} ASC NULLS LAST" for column in tie_breakers),
    ]


def keep_latest(df: DataFrame, keys: Sequence[str], timestamp_col: str) -> DataFrame:
    """Return the latest row for each key by ``timestamp_col``.

    All other columns break ties, in column order, so the result is deterministic regardless of row order.
    """
    tie_breakers = [
        column for column in df.columns if column not in (*keys, timestamp_col)
    ]
    if tie_breakers:
        return keep_first(df, keys, latest_first_order(timestamp_col, tie_breakers))
    return (
        df.groupBy(*keys)
        .agg(*named_columns(**{timestamp_col: f"max({timestamp_col})"}))
        .selectExpr(*df.columns)
    )
