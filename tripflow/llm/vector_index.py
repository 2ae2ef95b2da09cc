"""An inverted-file (IVF) vector index, stored as a table of bounded-size shards in the shared directory."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tripflow.functions.expressions import is_finite, named_columns
from tripflow.llm.dimension_scan import Vectors, l2_normalize
from tripflow.llm.workers import Columns, to_list_array, map_batches, map_tiles
from tripflow.session import materialise

_ROWS_PER_CHUNK = 1024
# Stop k-means when an iteration improves the sample's mean cosine similarity to its centroids by less than this.
_CLUSTER_TOLERANCE = 1e-3


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings.

    Centroids are fitted on a sample of at most ``max_sample_values`` scalar values; every vector is indexed.
    """

    max_lists: int = 4096
    max_sample_values: int = 8_000_000
    shard_vectors: int = 2048
    block_dimensions: int = 16
    seed: int = 0


@dataclass(frozen=True)
class IndexLayout:
    """Parameters for assigning vectors to inverted lists, rotating them and splitting them into column blocks."""

    centroids: np.ndarray
    rotation: np.ndarray
    block_dimensions: int

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        return l2_normalize(vectors) @ self.centroids.T

    def lists_by_closeness(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-self.closeness(vectors), axis=1, kind="stable")

    def prepare(self, ids: np.ndarray, vectors: np.ndarray) -> Vectors:
        rotated = (l2_normalize(vectors) @ self.rotation).astype(np.float32)
        split_indices = range(
            self.block_dimensions, len(self.rotation), self.block_dimensions
        )
        return Vectors(
            ids,
            vectors,
            [block.copy() for block in np.split(rotated, split_indices, axis=1)],
        )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded IVF index.

    ``shards`` has one row per ``list_id`` and ``shard``, holding its ``ids``, ``originals`` and column ``blocks``.
    """

    layout: IndexLayout
    list_sizes: np.ndarray
    shard_counts: np.ndarray
    shards: DataFrame


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialise and return ``vec_id`` and ``vector`` for rows with a non-null id and a valid vector.

    Drops null, empty and zero vectors, those with a null or non-finite component, and those whose dimension
    differs from the most common one. Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    is_valid = f"forall(vector, x -> x IS NOT NULL AND {is_finite('x')}) AND exists(vector, x -> x != 0)"
    typed_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    grouped_by_id = typed_df.filter(f"vec_id IS NOT NULL AND {is_valid}").groupBy(
        "vec_id"
    )
    vectors_df = materialise(grouped_by_id.agg(*named_columns(vector="max(vector)")))
    most_common_dim = vectors_df.selectExpr("mode(size(vector), true)").first()[0]
    return vectors_df.filter(f"size(vector) = {most_common_dim or 0}")


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from the output of ``filter_valid_vectors``, which must be non-empty.

    Each inverted list is hash-partitioned into as many shards as its size requires.
    """
    num_vectors, num_dims = vectors.selectExpr("count(*)", "max(size(vector))").first()
    num_lists = min(math.ceil(math.sqrt(num_vectors) / 2), settings.max_lists)
    sample_size = max(min(64 * num_lists, settings.max_sample_values // num_dims), 1)
    sample = (
        vectors.orderBy(xxhash64("vec_id", lit(settings.seed)))
        .limit(sample_size)
        .toArrow()
    )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(settings.seed).standard_normal((num_dims, num_dims))
    )
    layout = IndexLayout(
        _fit_centroids(l2_normalize(to_matrix(sample["vector"])), num_lists),
        rotation,
        settings.block_dimensions,
    )

    def assign_lists(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in split_batch(batch):
            list_ids = layout.closeness(to_matrix(chunk["vector"])).argmax(axis=1)
            yield {
                "vec_id": chunk["vec_id"],
                "vector": chunk["vector"],
                "list_id": list_ids,
            }

    assigned_df = materialise(
        map_batches(
            vectors, assign_lists, "vec_id bigint, vector array<double>, list_id int"
        )
    )
    list_sizes = count_per_list(assigned_df, len(layout.centroids))
    shard_counts = -(-list_sizes // settings.shard_vectors)

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by("vec_id")
        packed = layout.prepare(shard["vec_id"].to_numpy(), to_matrix(shard["vector"]))
        blocks = to_list_array([block.ravel() for block in packed.blocks])
        return {
            "list_id": shard["list_id"][:1],
            "shard": shard["shard"][:1],
            "ids": to_list_array([packed.ids]),
            "originals": to_list_array([packed.originals.ravel()]),
            "blocks": pa.ListArray.from_arrays([0, len(blocks)], blocks),
        }

    sharded_df = assigned_df.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {list_lookup_sql(shard_counts)})) AS shard"
    )
    schema = "list_id int, shard int, ids array<bigint>, originals array<double>, blocks array<array<float>>"
    packed_shards_df = materialise(
        map_tiles(sharded_df, ["list_id", "shard"], pack_shard, schema)
    )
    return VectorIndex(layout, list_sizes, shard_counts, packed_shards_df)


def unpack_shard(shards: pa.Table | pa.RecordBatch, row_idx: int) -> Vectors:
    ids = shards["ids"][row_idx].values.to_numpy()
    blocks = [
        block.values.to_numpy().reshape(len(ids), -1)
        for block in shards["blocks"][row_idx].values
    ]
    return Vectors(
        ids,
        shards["originals"][row_idx].values.to_numpy().reshape(len(ids), -1),
        blocks,
    )


def count_per_list(df: DataFrame, num_lists: int) -> np.ndarray:
    counts_table = df.groupBy("list_id").count().toArrow()
    counts = np.zeros(num_lists, np.int64)
    counts[counts_table["list_id"].to_numpy()] = counts_table["count"].to_numpy()
    return counts


def list_lookup_sql(counts: np.ndarray) -> str:
    """Return a SQL expression that indexes ``counts`` by the row's ``list_id``."""
    return f"array({', '.join(map(str, counts))})[list_id]"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    return (
        pa.chunked_array(vectors)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks small enough for their centroid similarity matrix to fit in memory."""
    return (
        batch[start : start + _ROWS_PER_CHUNK]
        for start in range(0, len(batch), _ROWS_PER_CHUNK)
    )


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means on unit vectors that are already in random order. Empty clusters keep their centroids."""
    centroids = sample[:num_lists].copy()
    mean_similarity = -np.inf
    while True:
        chunks = np.array_split(sample, math.ceil(len(sample) / _ROWS_PER_CHUNK))
        cluster_sums = np.zeros_like(centroids)
        np.add.at(
            cluster_sums,
            np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]),
            sample,
        )
        norms = np.linalg.norm(cluster_sums, axis=1)
        centroids[norms > 0] = l2_normalize(cluster_sums[norms > 0])
        prev_similarity = mean_similarity
        mean_similarity = norms.sum() / len(sample)
        if mean_similarity - prev_similarity < _CLUSTER_TOLERANCE:
            return centroids
