"""Helpers for generating synthetic words, texts and document DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.rows import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "text_key",
    "score",
    "label",
    "wins",
    "kept",
    "spans",
    "recipe",
    "set_id",
    "row_number",
    "domain",
    "epoch",
    "n_tokens",
    "token_ids",
    "count",
    "_hash",
    "_keys",
    "_word",
    "_bits",
    "a.b",
)


def words(count: int, seed: object) -> list[str]:
    """Generate pronounceable pseudo-words. Different seeds produce unrelated word sequences."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a document DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    return make_df(spark, DOCUMENT_SCHEMA, [(*row, "en", "src0")[:4] for row in rows])


def corpus_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_corpus(spark, enumerate(texts))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, {"doc_id": "bigint", "label": "int"}, list(rows))


def with_conflicting_columns(documents_df: DataFrame) -> DataFrame:
    return documents_df.selectExpr(
        "*", *(f"map('extra', doc_id) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(data: DataFrame | pa.Table) -> dict[int, dict]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return {row["doc_id"]: row for row in table.to_pylist()}


LONG_TEXT = make_text(400_000, "long")

# Null, empty, blank, very long and whitespace-free texts, a duplicate row, a duplicate ID, and nulls in other columns.
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, "x" * 50_000),
    (6, make_text(60, "repeated")),
    (6, make_text(60, "repeated")),
    (7, make_text(60, "first of an id")),
    (7, make_text(60, "second of an id")),
    (None, make_text(60, "no id")),
    (-8, "Ünï çödé İ 🙂 \x00  ", None, None),
]


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_corpus(spark, EDGE_CASE_DOCUMENTS))
