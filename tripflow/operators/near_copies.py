"""Near-duplicate detection on start and end times, without a pairwise self-join.

A burst of n near duplicates has O(n^2) pairs. Instead, rows are partitioned into cells by group and time slice,
and the duplicates within each cell are *counted* with a merge-sort tree, in O(n log^2 n).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.functions.times import epoch_seconds
from tripflow.operators.groups import join_by_group, with_group_aggregates
from tripflow.operators.ranking import hash_prefix, number_rows
from tripflow.session import materialise

# Pickle this module's two counting functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCES_PER_SLICE = 10
_BUCKETS_PER_CORE = 16
_POINT_COLUMNS = ("start", "end", "cell")
_TILE_COUNTS_SCHEMA = """start timestamp_ntz, end timestamp_ntz, cell string, id string, earlier_copies bigint,
    first_start timestamp_ntz, first_end timestamp_ntz, first_id string"""
_STACK_ROLES_SQL = "stack(2, asking, true, asked, false) AS (block, is_asking)"
_RESULT_COLUMNS = ("id", "start", "first_id", "first_start", "earlier_copies")


def find_earlier_near_duplicates(
    df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    id_col: str,
    tolerance_seconds: int,
    block_size: int = 250_000,
) -> DataFrame:
    """Return one row per input row that has an earlier near duplicate in ``start_col``, ``end_col``, ``id_col`` order.

    Near duplicates match on ``group_cols``, and their starts and their ends (non-null wall-clock times) are
    each at most ``tolerance_seconds`` apart. ``id_col`` is a unique hex hash. The result has the row's ``id`` and
    ``start``, the duplicate count ``earlier_copies``, and the earliest duplicate's ``first_id`` and ``first_start``.

    ``block_size`` limits the number of rows processed per block. It does not affect the result.
    """
    times_df = df.selectExpr(
        *group_cols, f"{start_col} AS start", f"{end_col} AS end", f"{id_col} AS id"
    )
    candidates_df = materialise(
        _assign_candidate_cells(times_df, group_cols, tolerance_seconds)
    )
    num_candidates, max_cell_size = candidates_df.selectExpr(
        "count(*)", "coalesce(max(cell_size), 0)"
    ).first()
    num_buckets = max(
        num_candidates // block_size,
        df.sparkSession.sparkContext.defaultParallelism * _BUCKETS_PER_CORE,
    )

    def count_matches(tiles_df: DataFrame) -> DataFrame:
        """Count near duplicates per tile, batching tiles into buckets to amortise the Python call overhead."""
        bucket_expr = f"pmod(xxhash64(tile), {num_buckets}) AS bundle"
        buckets = tiles_df.selectExpr(
            bucket_expr, "tile", "asks", "weight", "id", *_POINT_COLUMNS
        ).groupBy("bundle")
        return buckets.applyInArrow(
            lambda table: _count_in_tiles(table, tolerance_seconds * 1_000_000),
            _TILE_COUNTS_SCHEMA,
        )

    small_df = candidates_df.filter(f"cell_size <= {block_size}")
    counts = count_matches(
        small_df.selectExpr("*", "cell AS tile", "at_home AS asks", "1L AS weight")
    ).selectExpr(*_RESULT_COLUMNS)
    if max_cell_size > block_size:
        oversized_df = candidates_df.filter(f"cell_size > {block_size}")
        point_counts = count_matches(
            split_cells_into_tiles(oversized_df, block_size, tolerance_seconds)
        )
        counts = counts.union(
            _expand_points_to_rows(point_counts, oversized_df, max_cell_size)
        )
    return counts.filter("earlier_copies > 0")


def _assign_candidate_cells(
    times_df: DataFrame, group_cols: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    """Assign each row to a cell by group and time slice, replicating rows near the boundary into the next cell.

    Rows that are alone in their cell (the vast majority) have no near duplicate there and are dropped.
    """
    margin = tolerance_seconds + 1
    own_slice, last_slice = (
        f"floor((second + {offset}) / {margin * _TOLERANCES_PER_SLICE})"
        for offset in (0, margin)
    )
    cell_key = ", ".join([*group_cols, "slice"])
    exploded_df = (
        times_df.selectExpr("*", f"{epoch_seconds('start')} AS second")
        .selectExpr(
            "*", f"posexplode(sequence({own_slice}, {last_slice})) AS (step, slice)"
        )
        .selectExpr("*", f"xxhash64({cell_key}) AS cell_hash")
    )
    return with_group_aggregates(
        exploded_df, ["cell_hash"], having="cell_size > 1", cell_size="count(*)"
    ).selectExpr(
        f"md5(to_json(struct({cell_key}))) AS cell",
        "cell_size",
        "step = 0 AS at_home",
        "start",
        "end",
        "id",
    )


def split_cells_into_tiles(
    cells_df: DataFrame, block_size: int, tolerance_seconds: int
) -> DataFrame:
    """Split oversized cells into tiles, each pairing a query block with a candidate block.

    Rows with identical times collapse into one weighted point, and the points form time-ordered blocks. Each block
    is paired with itself and with every earlier block whose last start is within the tolerance of its first start.
    """
    points_df = materialise(
        cells_df.groupBy(*_POINT_COLUMNS, "at_home").agg(
            *named_columns(copies="count(*)", id="min(id)")
        )
    )
    numbered_df = number_rows(
        points_df, ["cell"], order=["start", "end"], piece=[epoch_seconds("start")]
    )
    assigned_df = materialise(
        numbered_df.selectExpr(
            *points_df.columns, f"(position - 1) DIV {block_size} AS block"
        )
    )
    bounds_df = assigned_df.groupBy("cell", "block").agg(
        *named_columns(opens="min(start)", closes="max(start)")
    )
    tile_blocks_df = (
        bounds_df.selectExpr("cell", "block AS asking", "opens")
        .join(bounds_df.selectExpr("cell", "block AS asked", "closes"), "cell")
        .filter(
            f"asked <= asking AND closes >= opens - INTERVAL {tolerance_seconds} SECONDS"
        )
        .selectExpr(
            "cell", "concat_ws('/', cell, asking, asked) AS tile", _STACK_ROLES_SQL
        )
    )
    return assigned_df.join(tile_blocks_df, ["cell", "block"]).selectExpr(
        "*", "is_asking AND at_home AS asks", "IF(is_asking, 0L, copies) AS weight"
    )


def _expand_points_to_rows(
    point_counts: DataFrame, cells_df: DataFrame, max_cell_size: int
) -> DataFrame:
    """Compute per-row counts by summing each point's counts across tiles and adding the row's offset within its point."""
    aggregates = named_columns(
        before="sum(earlier_copies)",
        first="min(struct(first_start, first_end, first_id))",
    )
    numbered_df = number_rows(
        cells_df.filter("at_home"),
        _POINT_COLUMNS,
        order=["id"],
        piece=[hash_prefix("id", max_cell_size)],
    )
    return (
        join_by_group(
            numbered_df,
            point_counts.groupBy(*_POINT_COLUMNS).agg(*aggregates),
            _POINT_COLUMNS,
        )
        .selectExpr("*", "first.*", "before + position - 1 AS earlier_copies")
        .selectExpr(*_RESULT_COLUMNS)
    )


def _count_in_tiles(tiles: pa.Table, tolerance_us: int) -> pa.Table:
    """For each query row, return the total weight of earlier near duplicates in its tile, and the first one (or itself)."""
    encoded = tiles.append_column(
        "number", tiles["tile"].combine_chunks().dictionary_encode().indices
    )
    rows = encoded.sort_by(
        [(column, "ascending") for column in ("number", "start", "end", "id", "weight")]
    )
    tile, start, end, weight = (
        rows[name].cast(pa.int64()).to_numpy()
        for name in ("number", "start", "end", "weight")
    )
    queries = np.flatnonzero(rows["asks"].to_numpy())

    # In this sort order, the earlier rows that start within the tolerance run from ``begin`` up to the query row.
    starts = np.sort(start)
    sort_key, lower_bound = (
        tile * len(starts) + starts.searchsorted(start - margin)
        for margin in (0, tolerance_us)
    )
    begin = sort_key.searchsorted(lower_bound[queries])
    counts, first_idx = _search_ranges(
        end,
        weight,
        begin,
        queries,
        end[queries] - tolerance_us,
        end[queries] + tolerance_us,
    )

    query_cols = {
        column: rows[column].take(queries) for column in (*_POINT_COLUMNS, "id")
    }
    first_match_cols = {
        f"first_{column}": rows[column].take(first_idx)
        for column in ("start", "end", "id")
    }
    return pa.table(query_cols | {"earlier_copies": counts} | first_match_cols)


def _search_ranges(
    values: np.ndarray,
    weights: np.ndarray,
    begin: np.ndarray,
    stop: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, return the total weight and first index of the ``values[begin:stop]`` within ``[low, high]``.

    Zero-weight values are ignored, and the index is ``stop`` if nothing matches.
    Level k of the merge-sort tree holds the values sorted within aligned runs of 2^k indices. Any index range is
    covered by runs of increasing and then decreasing length, each queried with two binary searches.
    """
    sorted_vals = np.sort(values)
    stride = len(values) + 1
    rank, low, high = (
        sorted_vals.searchsorted(values),
        sorted_vals.searchsorted(low),
        sorted_vals.searchsorted(high, side="right"),
    )
    tree = []
    for level in range(int((stop - begin).max(initial=0)).bit_length()):
        keys = (np.arange(len(values)) >> level) * stride + rank
        sort_idx = np.argsort(keys)
        tree.append(
            (level, keys[sort_idx], np.concatenate(([0], np.cumsum(weights[sort_idx]))))
        )

    def traverse(stop_at_match: bool) -> tuple[np.ndarray, np.ndarray]:
        cursor = begin.copy()
        total = np.zeros(len(begin), dtype=np.int64)
        for ascending, levels in ((True, tree), (False, tree[::-1])):
            for level, keys, prefix_sums in levels:
                length = 1 << level
                run_offset = (cursor >> level) * stride
                weight = (
                    prefix_sums[keys.searchsorted(run_offset + high)]
                    - prefix_sums[keys.searchsorted(run_offset + low)]
                )
                is_aligned = (
                    cursor % (2 * length) == length
                    if ascending
                    else cursor % length == 0
                )
                can_advance = (
                    is_aligned
                    & (cursor + length <= stop)
                    & ~(stop_at_match & (weight > 0))
                )
                total += weight * can_advance
                cursor += length * can_advance
        return total, cursor

    return traverse(stop_at_match=False)[0], traverse(stop_at_match=True)[1]
