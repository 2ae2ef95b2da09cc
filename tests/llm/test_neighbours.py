"""Tests for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import values
from tripflow.llm.dimension_scan import DimensionScan, l2_normalize
from tripflow.llm.neighbours import SearchSettings, nearest_neighbours
from tripflow.llm.vector_index import IndexSettings, build_index, filter_valid_vectors

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'extra' AS vector", "0 AS score", "0 AS list_id"
    )


@pytest.mark.parametrize("spread", [0, 3], ids=["uniform", "clustered"])
def test_recall_and_exact_scores(spark, spread):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3000, 40))
        + spread * rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    )
    vectors *= rng.uniform(0.1, 10, size=(3000, 1))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 10)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }

    settings = SearchSettings(audit_queries=100, tile_queries=64)
    result = nearest_neighbours(
        embeddings(spark, enumerate(vectors)), "vec_id % 10 = 0", 5, settings=settings
    )
    actual = values(result.neighbours, *RESULT_COLUMNS)
    recall = len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected)
    assert (
        len(actual) == len(expected)
        and recall >= 0.95
        and result.recall == pytest.approx(recall, abs=0.03)
    )
    assert [score for *_, score in actual] == pytest.approx(
        [cosines[row[0], row[2]] for row in actual], abs=1e-14
    )
    assert result.probes <= 3 or not spread


def test_low_recall_scan_is_retried_with_less_pruning(spark, caplog):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(3).normal(size=(2000, 64)))
    )
    with caplog.at_level("INFO", "tripflow"):
        result = nearest_neighbours(
            embeddings_df, "vec_id % 20 = 0", 5, settings=SearchSettings(caution=0)
        )
    assert result.recall >= 0.95 and len(caplog.records) > 1


def test_distant_candidates_are_pruned_before_reading_remaining_dimensions():
    unit_vectors = l2_normalize(
        np.random.default_rng(1).normal(size=(500, 128))
    ).astype(np.float32)
    queries = np.split(unit_vectors[:1], 8, axis=1)
    candidates = np.split(unit_vectors, 8, axis=1)
    candidates[2:] = [block[:1] for block in candidates[2:]]
    _, candidate_indices = DimensionScan(k=1).survivors(
        queries, candidates, limits=np.array([0.2])
    )
    assert candidate_indices.tolist() == [0]


def test_duplicate_vectors_are_sharded_and_ties_break_by_smallest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    settings = IndexSettings(shard_vectors=50)
    shard_sizes = values(
        build_index(filter_valid_vectors(embeddings_df), settings).shards, "size(ids)"
    )
    assert sum(shard_sizes) == 900 and max(shard_sizes) < 80
    neighbours_df = nearest_neighbours(
        embeddings_df, "vec_id IN (3, 600)", 3, settings
    ).neighbours
    assert [row[2] for row in values(neighbours_df, *RESULT_COLUMNS)] == [
        0,
        6,
        9,
        0,
        3,
        6,
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (-1, [1e300, 0.0]),
        (-2, [3e-300, 4e-300]),
        (-2, [3e-300, 4e-300]),
        (-3, [-1.0, 0.0]),
    ]
    result = nearest_neighbours(
        embeddings(
            spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
        ),
        "vec_id > -2",
        5,
    )
    assert values(result.neighbours, *RESULT_COLUMNS) == [
        (-1, 1, -2, pytest.approx(0.6)),
        (-1, 2, -3, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "alone"])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    neighbours_df = nearest_neighbours(embeddings(spark, rows), "true", 5).neighbours
    assert (
        neighbours_df.dtypes
        == list(zip(RESULT_COLUMNS, ("bigint", "int", "bigint", "double")))
        and neighbours_df.isEmpty()
    )
