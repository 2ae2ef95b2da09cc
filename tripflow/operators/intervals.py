"""Concurrency metrics for overlapping time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.functions.times import day_of


def daily_peak_concurrency(
    intervals_df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the number of ``starts`` and the ``peak`` concurrency at any start, per group and ``day``.

    ``start_col`` and ``end_col`` hold wall-clock times; the start is inclusive and the end is exclusive.
    ``peak_at`` is the earliest start at which the peak is reached. Days with no starts are omitted.

    This is a sweep line with a two-level running sum of starts minus ends: each hour is summed independently
    from zero, then offset by the cumulative total of the preceding hours.
    """
    keys_sql = ", ".join(group_cols)
    events_df = (
        intervals_df.selectExpr(
            *group_cols, f"stack(2, {start_col}, 1, {end_col}, -1) AS (moment, change)"
        )
        .groupBy(*group_cols, "moment")
        .agg(*named_columns(starts="count_if(change > 0)", change="sum(change)"))
        .selectExpr("*", f"{day_of('moment')} AS day", "hour(moment) AS hour")
    )
    running_sum = f"sum(change) OVER (PARTITION BY day, hour, {keys_sql} ORDER BY moment ROWS UNBOUNDED PRECEDING)"
    hourly_df = (
        events_df.selectExpr("*", f"{running_sum} AS rise")
        .groupBy("day", "hour", *group_cols)
        .agg(
            *named_columns(
                starts="sum(starts)",
                change="sum(change)",
                best="min(struct(-rise AS depth, moment)) FILTER (WHERE starts > 0)",
            )
        )
    )
    hour_offset = f"sum(change) OVER (PARTITION BY {keys_sql} ORDER BY day, hour ROWS UNBOUNDED PRECEDING) - change"
    return (
        hourly_df.selectExpr("*", f"{hour_offset} AS opening")
        .filter("starts > 0")
        .groupBy(*group_cols, "day")
        .agg(
            *named_columns(
                starts="sum(starts)",
                best="min(struct(best.depth - opening AS depth, best.moment))",
            )
        )
        .selectExpr(
            *group_cols,
            "day",
            "starts",
            "-best.depth AS peak",
            "best.moment AS peak_at",
        )
    )
