"""Enriching facts with dimension attributes. Fact rows are never dropped or duplicated.

No broadcast hints are used. Spark broadcasts a dimension if its size is within
``spark.sql.autoBroadcastJoinThreshold``, and otherwise uses a shuffle join and splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_dimension(
    fact_df: DataFrame,
    fact_key: str,
    dim_df: DataFrame,
    dim_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join on ``fact_key`` and the unique ``dim_key``, adding ``columns`` (output name to dimension column)."""
    lookup_df = dim_df.selectExpr(
        f"{dim_key} AS _key",
        *(f"{source} AS {alias}" for alias, source in columns.items()),
    )
    return fact_df.join(lookup_df, expr(f"{fact_key} = _key"), "left").drop("_key")


def join_dimension_as_of(
    fact_df: DataFrame,
    fact_key: str,
    event_time: str,
    dim_df: DataFrame,
    dim_key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Like ``join_dimension``, but use the SCD Type 2 version that was valid at the fact's ``event_time``."""
    lookup_df = dim_df.selectExpr(
        f"{dim_key} AS _key",
        "valid_from AS _from",
        "valid_to AS _to",
        *(f"{source} AS {alias}" for alias, source in columns.items()),
    )
    join_condition = f"{fact_key} = _key AND _from <= {event_time} AND (_to IS NULL OR {event_time} < _to)"
    return fact_df.join(lookup_df, expr(join_condition), "left").drop(
        "_key", "_from", "_to"
    )
