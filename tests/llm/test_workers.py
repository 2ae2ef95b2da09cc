"""Tests for sending text to Python workers and joining the results back to documents."""

import zipfile
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.texts import corpus_from_texts
from tests.rows import values
from tripflow.llm import corpus
from tripflow.llm.__main__ import main
from tripflow.llm.workers import SLICE_BYTES, ship_package, slice_by_size
from tripflow.session import materialise


def test_slices_are_bounded_and_preserve_all_rows():
    sizes = np.array([0, 5 * SLICE_BYTES, *[SLICE_BYTES // 3] * 10, 0])
    slices = [
        batch["size"].to_pylist()
        for batch in slice_by_size(pa.record_batch({"size": sizes}), sizes)
    ]
    assert sum(slices, []) == sizes.tolist()
    assert all(sum(row_sizes[1:]) < SLICE_BYTES for row_sizes in slices)


def test_package_is_shipped_once_via_checkpoint_dir(spark):
    ship_package(spark)
    ship_package(spark)
    [archive] = Path(spark.conf.get("spark.checkpoint.dir")).glob("tripflow-code-*.zip")
    assert "tripflow/llm/workers.py" in zipfile.ZipFile(archive).namelist()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).toDF("doc_id")
    candidate_df, excluded_df = corpus.split_by_candidate_keys(
        df, df.filter("doc_id % 100 = 0"), "doc_id"
    )
    assert excluded_df.filter("doc_id % 100 = 0").isEmpty()
    assert 1000 <= candidate_df.count() == 100_000 - excluded_df.count() < 1030


def test_results_join_correctly_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_SIEVE_WORDS", 1)
    documents_df = corpus_from_texts(spark, map(str, range(1000)))
    result_df = materialise(
        corpus.select_keyed_texts(documents_df)
        .filter("doc_id % 2 = 0")
        .withColumnRenamed("text", "found")
    )
    joined_rows = values(
        corpus.join_results(documents_df, result_df), "doc_id", "string(found)"
    )
    assert joined_rows == [
        (doc_id, None if doc_id % 2 else str(doc_id)) for doc_id in range(1000)
    ]


def test_cli_runs_job(spark, sample_dir, tmp_path):
    main(["source_mixture", "--data", sample_dir, "--out", str(tmp_path / "mixture")])
    assert set(pq.read_table(tmp_path / "mixture")["domain"].to_pylist()) == {
        "web",
        "news",
        "books",
        "science",
    }
