"""Tests for the predefined queries and the pipeline, run on the sample corpus."""

import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.test_tokenizers import BYTES, PIECES
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_corpus,
    with_conflicting_columns,
)
from tests.rows import values, write_file
from tripflow.llm import queries, sql
from tripflow.session import materialise


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(
            pq.read_table(f"{sample_dir}/documents.parquet")
        ).items()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copies, sql.EXACT_DUPLICATES),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, sample_dir, query, statement):
    assert_same_rows(
        query(spark, sample_dir), connect_duckdb(sample_dir).sql(statement)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_documents(
    spark, sample_dir, query, label
):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    predictions = collect_by_doc_id(query(spark, data_dir))
    ground_truth = collect_by_doc_id(pq.read_table(f"{data_dir}/labels.parquet"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    for true_class in (0, 1):
        rows = [
            predictions[doc_id]
            for doc_id, label_row in ground_truth.items()
            if label_row[label] == true_class
        ]
        is_correct = [row["predicted"] == true_class for row in rows if row["held_out"]]
        assert sum(is_correct) >= 0.9 * len(is_correct)


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    training_ids = values(queries.training_labels(spark, sample_dir, "toxic"), "doc_id")
    assert training_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in training_ids
    )


def test_token_counts(spark, sample_dir, texts):
    counts = dict(
        zip(
            texts,
            map(
                len,
                SentencePieceProcessor(model_file=PIECES).encode(list(texts.values())),
            ),
        )
    )
    assert values(
        queries.token_counts(spark, sample_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == sorted(
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 4096)
        for doc_id, text in texts.items()
    )


def test_token_digests(spark, sample_dir, texts):
    encodings = Tokenizer.from_file(BYTES).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    result_df = queries.token_round_trip(spark, sample_dir)
    assert values(result_df, *result_df.columns) == sorted(
        (
            doc_id,
            len(encoding),
            sha256(struct.pack(f"<{len(encoding)}I", *encoding.ids)),
            sha256(text.encode()),
        )
        for (doc_id, text), encoding in zip(texts.items(), encodings)
    )


def test_personal_data_query_returns_counts_and_spans(spark, tmp_path):
    # The email address, card number and phone number are synthetic.
    rows = [(1, "é 4111 1111 1111 1111, +1 (202) 555-0100 or a@example.com"), (2, None)]
    write_file(
        tmp_path / "documents.parquet", {"doc_id": "bigint", "text": "string"}, *rows
    )
    result_df = queries.personal_data(spark, str(tmp_path))
    expected_spans = "card:2:21,phone:23:40,email:44:57"
    assert values(result_df, *result_df.columns) == [
        (1, 1, 0, 1, 1, sha256(expected_spans.encode()), expected_spans, 0),
        (2, 0, 0, 0, 0, sha256(b""), "", 0),
    ]


def test_pipeline_stages_filter_rows_and_preserve_schema(spark, sample_dir):
    sample_df = queries.read_table(spark, sample_dir, "documents")
    edge_case_df = make_corpus(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "doc_id + 5000 AS doc_id", "* EXCEPT (doc_id)"
    )
    stage_dfs = [
        with_conflicting_columns(
            sample_df.unionByName(edge_case_df, allowMissingColumns=True)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, filtered, exact_deduped, near_deduped, mixed = (
        values(df, "doc_id", "sha2(text, 256)") for df in stage_dfs[:-1]
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert sorted(digest for _, digest in exact_deduped) == sorted(
        {digest for _, digest in filtered}
    )
    assert values(stage_dfs[-1], "doc_id", "decoded_sha256") == mixed


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded_df.columns[:3] == ["doc_id", "packed_ids", "n_tokens"]
        and encoded_df.isEmpty()
    )
