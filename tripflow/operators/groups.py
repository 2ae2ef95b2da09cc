"""Skew-tolerant joins between rows and their group-level data. Null keys form groups too."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns


def join_by_group(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, adding the non-key columns of ``groups_df``.

    Joining on derived keys prevents Spark from reusing the partitioning of an aggregation upstream of
    ``groups_df``. Spark only splits a skewed key across tasks if it shuffles both sides for the join.
    """
    keys_sql = ", ".join(keys)
    key_exprs = (f"xxhash64({keys_sql}) AS _hash", f"struct({keys_sql}) AS _keys")
    joined = df.selectExpr("*", *key_exprs).join(
        groups_df.selectExpr("*", *key_exprs).drop(*keys), ["_hash", "_keys"], how
    )
    return joined.drop("_hash", "_keys")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], having: str = "true", **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    A window would send a whole group to one task, so groups are partially aggregated before the shuffle and joined back.
    """
    return join_by_group(
        df, df.groupBy(*keys).agg(*named_columns(**aggregates)).filter(having), keys
    )
