"""Sessionisation: grouping events into sessions by a maximum inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns


def merge_sessions(
    sessions_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    count_cols: Sequence[str],
    gap_seconds: int,
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap_seconds`` apart, summing their ``count_cols``.

    A session runs from the timestamp ``start_col`` to ``end_col``; a single event is also a session. The
    output can be merged again with more sessions, in any order, with the same result.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated before
    the shuffle. However many events a key has, its window processes at most one row per bucket.
    """
    gap_us = gap_seconds * 1_000_000
    aggs = named_columns(
        **{start_col: f"min({start_col})", end_col: f"max({end_col})"},
        **{c: f"sum({c})" for c in count_cols},
    )
    time_bucket = f"unix_micros({start_col}) - pmod(unix_micros({start_col}), {gap_us})"
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}"
    max_prior_end = f"max(unix_micros({end_col})) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        sessions_df.groupBy(*keys, *named_columns(_slot=time_bucket))
        .agg(*aggs)
        .selectExpr(
            "*", f"unix_micros({start_col}) - {max_prior_end} > {gap_us} AS _opens"
        )
        .selectExpr(
            "*",
            f"count_if(_opens) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _session",
        )
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )
