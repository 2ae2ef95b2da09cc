"""Applying the same transformation to multiple feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tripflow.feeds import Feed


def union_across_feeds(
    tables: Mapping[Feed, DataFrame], transform: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each feed's table and union the results, with a leading ``feed`` column."""
    results = [
        transform(df, feed).selectExpr(f"'{feed.name}' AS feed", "*")
        for feed, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, results)
