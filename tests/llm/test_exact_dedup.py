"""Tests for exact deduplication using content-defined chunking."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    corpus_from_texts,
    make_edge_case_corpus,
    make_text,
)
from tests.rows import values
from tripflow.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)

SMALL_CHUNKS = Chunker(min_bytes=4, max_bytes=32, cut_bits=3)


@given(st.binary(max_size=400))
def test_chunks_reconstruct_text_and_respect_size_limits(text):
    chunks = SMALL_CHUNKS.chunks(text)
    assert b"".join(chunks) == text
    assert all(0 < len(chunk) <= 32 for chunk in chunks) and all(
        len(chunk) >= 4 for chunk in chunks[:-1]
    )


def test_insertion_changes_only_nearby_chunks():
    text = make_text(20_000, "chunks").encode()
    before = Chunker().chunks(text)
    after = Chunker().chunks(b"a new start " + text)
    assert len(before) > 50 and len(set(after) - set(before)) <= 2


@pytest.mark.parametrize("fingerprint_bits", [1, 8, 63])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    base = make_text(40, "base")
    other = make_text(40, "other")
    texts = [
        base,
        base + " ",
        base.upper(),
        base,
        base + other,
        other + base,
        other,
        "é",
        "é",
        "a",
        "b",
        base,
    ]
    chunker = Chunker(4, 32, 3, fingerprint_bits)
    actual = values(
        find_exact_duplicates(corpus_from_texts(spark, texts), chunker),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    assert actual == [
        (doc_id, max_ids[text], texts.count(text), max_ids[text] == doc_id)
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    actual = find_exact_duplicates(make_edge_case_corpus(spark)).toArrow().to_pylist()
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    duplicates = sorted(
        (row["doc_id"], row["keep_id"], row["kept"])
        for row in actual
        if row["group_size"] > 1
    )
    assert duplicates == [(1, 2, False), (2, 2, True), (6, 6, False), (6, 6, True)]
    assert all(row["kept"] for row in actual if row["group_size"] == 1)
    digests = [
        hashlib.sha256((row[1] or "").encode()).hexdigest()
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(row["text_sha256"] for row in actual) == sorted(digests)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    documents = make_edge_case_corpus(spark)
    deduped_df = drop_exact_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert values(deduped_df, "doc_id", "`a.b`.extra") == [
        (doc_id, doc_id) for doc_id in (-8, 2, 3, 4, 5, 6, 7, 7, None)
    ]


def test_dedup_ranks_ids_per_text_with_nulls_last(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (None, "a"), (None, "c"), (None, "c")]
    assert values(
        drop_exact_duplicates(make_corpus(spark, rows)), "doc_id", "text"
    ) == [(1, "a"), (2, "b"), (None, "c")]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).isEmpty()
