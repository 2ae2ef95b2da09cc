"""Referential integrity checks between fact and dimension tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tripflow.feeds import Feed
from tripflow.feeds.lookups import Lookup
from tripflow.functions.expressions import named_columns
from tripflow.plans.across_feeds import union_across_feeds


def find_orphan_codes(
    trips: Mapping[Feed, DataFrame], dimensions: Mapping[Lookup, DataFrame]
) -> DataFrame:
    """Return foreign key values with no current dimension row, flagging those that match an earlier version.

    ``dimensions`` must include all versions of the versioned lookups. Codes are aggregated before the join.
    """

    def count_foreign_keys(df: DataFrame, feed: Feed) -> DataFrame:
        codes = ", ".join(f"bigint({column})" for column in feed.foreign_keys)
        column_names = ", ".join(f"'{column}'" for column in feed.foreign_keys)
        lookup_names = ", ".join(
            f"'{lookup.name}'" for lookup in feed.foreign_keys.values()
        )
        return (
            df.selectExpr(
                f"{feed.pickup} AS pickup",
                f"posexplode(array({codes})) AS (number, code)",
            )
            .filter("code IS NOT NULL")
            .groupBy("number", "code")
            .agg(
                *named_columns(
                    trips="count(*)",
                    first_pickup="min(pickup)",
                    last_pickup="max(pickup)",
                )
            )
            .selectExpr(
                f"array({column_names})[number] AS column_name",
                f"array({lookup_names})[number] AS lookup",
                "*",
            )
        )

    dimension_codes = [
        df.selectExpr(
            f"'{lookup.name}' AS lookup",
            f"{lookup.code} AS code",
            f"{'valid_to IS NULL' if lookup.versioned else 'true'} AS is_current",
        )
        for lookup, df in dimensions.items()
    ]
    known_codes = (
        reduce(DataFrame.unionByName, dimension_codes)
        .groupBy("lookup", "code")
        .agg(*named_columns(is_current="any(is_current)"))
    )
    return (
        union_across_feeds(trips, count_foreign_keys)
        .join(known_codes, ["lookup", "code"], "left")
        .filter("is_current IS NOT TRUE")
        .selectExpr("*", "is_current IS NOT NULL AS once_known")
        .selectExpr(
            "feed",
            "column_name",
            "code",
            "trips",
            "once_known",
            "first_pickup",
            "last_pickup",
        )
    )
