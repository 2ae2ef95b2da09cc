"""Exact row numbers and quantiles for groups of any size, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.operators.groups import join_by_group
from tripflow.session import materialise

MEDIAN = Fraction(1, 2)
P90 = Fraction(9, 10)


def hash_prefix(column: str, num_rows: int) -> str:
    """Return a ``piece`` expression for hex hashes: a prefix long enough to give well over sqrt(``num_rows``) buckets."""
    return f"substr({column}, 1, {num_rows.bit_length() // 8 + 2})"


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    piece: Sequence[str],
    limit: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, in ascending ``order``, and the ``group_size``.

    ``piece`` is a coarser form of ``order``, such as a hash prefix. It splits a group into range buckets
    that are numbered in parallel, each offset by the row count of the preceding buckets.
    If ``limit``, a SQL expression over ``group_size``, is given, only positions up to it are kept.
    """
    bucket_cols = {f"_piece_{index}": expr for index, expr in enumerate(piece)}
    bucketed_df = df.select("*", *named_columns(**bucket_cols))
    partition_by = f"PARTITION BY {', '.join(group)}"
    offsets_df = (
        bucketed_df.groupBy(*group, *bucket_cols)
        .count()
        .selectExpr(
            *group,
            *bucket_cols,
            f"sum(count) OVER ({partition_by} ORDER BY {', '.join(bucket_cols)} ROWS UNBOUNDED PRECEDING) - count AS _before",
            f"sum(count) OVER ({partition_by}) AS group_size",
        )
    )
    if limit:
        # Materialise so Spark knows how few buckets remain and can drop the other buckets' rows without shuffling them.
        offsets_df = materialise(offsets_df.filter(f"_before < {limit}"))
    position = f"_before + row_number() OVER ({partition_by}, {', '.join(bucket_cols)} ORDER BY {', '.join(order)})"
    numbered_df = join_by_group(
        bucketed_df, offsets_df, [*group, *bucket_cols]
    ).selectExpr(*df.columns, f"{position} AS position", "group_size")
    return numbered_df.filter(f"position <= {limit}") if limit else numbered_df


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    **aggregates: str,
) -> DataFrame:
    """Return each group's ``group_size``, the named quantiles of the non-null ``value``, and any additive aggregates.

    Uses the nearest-rank method: quantile q of n values is the value at position ceil(qn), with no interpolation.
    Equal values are counted before the shuffle, so the cost scales with distinct values rather than rows.
    """
    partition_by = f"PARTITION BY {', '.join(group)}"
    histogram_df = df.groupBy(*group, *named_columns(_value=value)).agg(
        *named_columns(_rows="count(*)", **aggregates)
    )
    quantile_exprs = {
        name: f"min(CASE WHEN _up_to * {quantile.denominator} >= _all * {quantile.numerator} THEN _value END)"
        for name, quantile in quantiles.items()
    }
    return (
        histogram_df.selectExpr(
            "*",
            f"sum(_rows) OVER ({partition_by} ORDER BY _value ROWS UNBOUNDED PRECEDING) AS _up_to",
            f"sum(_rows) OVER ({partition_by}) AS _all",
        )
        .groupBy(*group)
        .agg(
            *named_columns(
                group_size="sum(_rows)",
                **quantile_exprs,
                **{name: f"sum({name})" for name in aggregates},
            )
        )
    )
