"""Approximate nearest neighbour search by cosine similarity, for any number of queries and vectors.

Queries are shuffled to the inverted lists they probe; neither side is broadcast. The nearest list is scanned first,
and its k-th score is used to prune most candidates in the other lists after reading only some of their dimensions.
The number of lists to probe is calibrated with a brute-force search on a sample of the queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tripflow.llm.dimension_scan import DimensionScan, l2_normalize
from tripflow.llm.vector_index import (
    IndexSettings,
    VectorIndex,
    build_index,
    count_per_list,
    to_matrix,
    list_lookup_sql,
    split_batch,
    unpack_shard,
    filter_valid_vectors,
)
from tripflow.llm.workers import Columns, to_list_array, map_batches, map_tiles
from tripflow.session import materialise
from tripflow.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Recall is measured against a brute-force search for up to ``audit_queries`` queries.

    Enough lists are probed to cover ``target_recall`` of their true neighbours. If pruning pushes recall below
    ``min_recall``, the scan is retried with a higher ``caution``. ``tile_queries`` is the number of queries per tile.
    """

    target_recall: float = 0.98
    min_recall: float = 0.95
    audit_queries: int = 256
    tile_queries: int = 512
    caution: float = 2.1


class SearchResult(NamedTuple):
    """The neighbours, the number of lists probed per query, and the recall measured on the sampled queries."""

    neighbours: DataFrame
    probes: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame,
    query_filter: str,
    k: int,
    index_settings: IndexSettings = IndexSettings(),
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the ``k`` nearest neighbours of each row whose ``vec_id`` satisfies the SQL predicate ``query_filter``.

    ``embeddings`` must have ``vec_id`` and ``embedding`` columns; only rows that pass ``filter_valid_vectors`` are used.
    Results have ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity
    of the original vectors. Self-matches are excluded and ties are broken by the smaller id. If there are fewer than
    ``k`` other vectors, all are returned.
    """
    vectors = filter_valid_vectors(embeddings)
    queries = vectors.filter(query_filter)
    if queries.isEmpty():
        return SearchResult(
            create_empty_df(embeddings.sparkSession, _RESULT_SCHEMA), 0, 1.0
        )
    return search(build_index(vectors, index_settings), queries, k, settings)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Search the index for each query's ``k`` nearest neighbours, excluding vectors with the query's own id.

    ``queries`` must be non-empty output of ``filter_valid_vectors`` with the same dimension as the index.
    """
    queries = queries.selectExpr("vec_id AS query_id", "vector")
    sample = (
        queries.orderBy(xxhash64("query_id"))
        .limit(settings.audit_queries)
        .toArrow()
        .sort_by("query_id")
    )
    ground_truth = _brute_force_search(index, sample, k)
    nprobe = _estimate_nprobe(index, sample, ground_truth, settings.target_recall)
    routed_queries = materialise(_with_probe_lists(index, queries, nprobe, k))
    scan = DimensionScan(k, settings.caution)
    while True:
        neighbours = _scan_probed_lists(index, routed_queries, scan, settings)
        recall = _compute_recall(neighbours, ground_truth)
        logger.info(
            "Probing %d of %d lists gave a recall of %.3f",
            nprobe,
            len(index.list_sizes),
            recall,
        )
        if recall >= settings.min_recall or scan.is_exact(len(index.layout.rotation)):
            return SearchResult(neighbours, nprobe, recall)
        scan = replace(scan, caution=2 * scan.caution + 1)


def _scan_probed_lists(
    index: VectorIndex,
    routed_queries: DataFrame,
    scan: DimensionScan,
    settings: SearchSettings,
) -> DataFrame:
    """Scan each query's nearest list, then its other lists using the k-th score as the pruning threshold ``floor``."""
    nearest_list = routed_queries.selectExpr(
        "query_id", "vector", "lists[0] AS list_id", "double('-inf') AS floor"
    )
    initial_top_k = materialise(
        _best(_scan_lists(index, nearest_list, scan, settings), scan.k)
    )
    other_lists = routed_queries.join(
        initial_top_k.filter(f"rank = {scan.k}"), "query_id", "left"
    ).selectExpr(
        "query_id",
        "vector",
        "explode(slice(lists, 2, size(lists))) AS list_id",
        "coalesce(score, double('-inf')) AS floor",
    )
    candidates = initial_top_k.drop("rank").unionByName(
        _scan_lists(index, other_lists, scan, settings)
    )
    return materialise(_best(candidates, scan.k).select(*_RESULT_SCHEMA))


def _best(scored: DataFrame, k: int) -> DataFrame:
    ranked = scored.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank",
    )
    return ranked.filter(f"rank <= {k}")


def _with_probe_lists(
    index: VectorIndex, queries: DataFrame, nprobe: int, k: int
) -> DataFrame:
    """Add the ``lists`` to probe, nearest first. More than ``nprobe`` are used if those contain too few vectors."""
    layout, sizes = index.layout, index.list_sizes

    def route_queries(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in split_batch(batch):
            rankings = layout.lists_by_closeness(to_matrix(chunk["vector"]))
            counts = np.maximum(
                (np.cumsum(sizes[rankings], axis=1) <= k).sum(axis=1) + 1, nprobe
            )
            lists = to_list_array(
                [
                    ranking[:count].astype(np.int32)
                    for ranking, count in zip(rankings, counts)
                ]
            )
            yield {
                "query_id": chunk["query_id"],
                "vector": chunk["vector"],
                "lists": lists,
            }

    return map_batches(
        queries,
        route_queries,
        "query_id bigint, vector array<double>, lists array<int>",
    )


def _scan_lists(
    index: VectorIndex, probes: DataFrame, scan: DimensionScan, settings: SearchSettings
) -> DataFrame:
    """Return each shard's top candidates for the queries probing its list. A tile pairs a shard with a query bucket."""
    layout = index.layout
    n_buckets = list_lookup_sql(
        -(-count_per_list(probes, len(index.list_sizes)) // settings.tile_queries)
    )
    bucketed_probes = probes.selectExpr(
        "*",
        f"int(pmod(xxhash64(query_id), {n_buckets})) AS pack",
        f"posexplode(array_repeat(0, {list_lookup_sql(index.shard_counts)})) AS (shard, _)",
    )
    shards = index.shards.selectExpr(
        "*", f"posexplode(array_repeat(0, {n_buckets})) AS (pack, _)"
    )

    def scan_tile(tile: pa.Table) -> Columns:
        query_rows = tile.filter(tile["query_id"].is_valid())
        if not len(query_rows):
            return {"query_id": [], "vec_id": [], "score": []}
        queries = layout.prepare(
            query_rows["query_id"].to_numpy(), to_matrix(query_rows["vector"])
        )
        candidates = unpack_shard(tile.filter(tile["query_id"].is_null()), 0)
        matches = scan.nearest(queries, query_rows["floor"].to_numpy(), candidates)
        return {
            "query_id": queries.ids[matches.queries],
            "vec_id": matches.ids,
            "score": matches.scores,
        }

    tiles = bucketed_probes.unionByName(shards, allowMissingColumns=True).drop("_")
    return map_tiles(
        tiles,
        ["list_id", "shard", "pack"],
        scan_tile,
        "query_id bigint, vec_id bigint, score double",
    )


def _brute_force_search(index: VectorIndex, sample: pa.Table, k: int) -> pa.Table:
    """Return the exact nearest neighbours of the sampled queries, with each neighbour's ``list_id``."""
    query_ids = sample["query_id"].to_numpy()
    queries = l2_normalize(to_matrix(sample["vector"]))

    def score_shards(shards: pa.RecordBatch) -> Iterator[Columns]:
        for row, list_id in enumerate(shards["list_id"].to_pylist()):
            shard = unpack_shard(shards, row)
            scores = np.where(
                query_ids[:, None] == shard.ids,
                -np.inf,
                queries @ l2_normalize(shard.originals).T,
            )
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            yield {
                "query_id": np.repeat(query_ids, top_k.shape[1]),
                "vec_id": shard.ids[top_k].ravel(),
                "score": np.take_along_axis(scores, top_k, axis=1).ravel(),
                "list_id": np.full(top_k.size, list_id),
            }

    scored = map_batches(
        index.shards,
        score_shards,
        "query_id bigint, vec_id bigint, score double, list_id int",
    )
    return _best(scored.filter("vec_id != query_id"), k).toArrow()


def _estimate_nprobe(
    index: VectorIndex, sample: pa.Table, ground_truth: pa.Table, target_recall: float
) -> int:
    """Estimate how many nearest lists each query must probe to cover ``target_recall`` of the true neighbours."""
    if not len(ground_truth):
        return 1
    ranks = np.argsort(
        index.layout.lists_by_closeness(to_matrix(sample["vector"])), axis=1
    )
    query_idx = np.searchsorted(
        sample["query_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return (
        int(
            np.quantile(
                ranks[query_idx, ground_truth["list_id"].to_numpy()],
                target_recall,
                method="higher",
            )
        )
        + 1
    )


def _compute_recall(neighbours: DataFrame, ground_truth: pa.Table) -> float:
    """Return the fraction of true neighbours found. A result tied with the lowest-scoring one counts as a hit."""
    if not len(ground_truth):
        return 1.0
    cutoffs = neighbours.sparkSession.createDataFrame(
        ground_truth.group_by("query_id").aggregate([("score", "min")])
    )
    return neighbours.join(broadcast(cutoffs), "query_id").filter(
        "score >= score_min - 1e-12"
    ).count() / len(ground_truth)
