"""Watermark helpers for incremental loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tripflow.functions.expressions import literal
from tripflow.functions.times import from_micros


def high_water_mark(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum of the timestamp column ``time_col``, or ``None`` if there are no rows."""
    micros = df.selectExpr(f"unix_micros(max({time_col}))").first()[0]
    return None if micros is None else from_micros(micros)


def is_after_watermark(time_col: str, watermark: datetime | None) -> str:
    """Return a SQL predicate for ``time_col`` being strictly after the watermark. With no watermark, all rows match.

    The watermark is a literal in the plan, so the scan can prune whole directories and row groups.
    """
    return "true" if watermark is None else f"({time_col} > {literal(watermark)})"
