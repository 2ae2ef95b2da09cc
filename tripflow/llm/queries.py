"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset
of the documents, and ``embeddings`` (vec_id, embedding). Vocabulary files are read from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripflow.llm.byte_pairs import BytePairTokenizer, round_trip
from tripflow.llm.exact_dedup import find_exact_duplicates
from tripflow.llm.identifiers import PII_KINDS
from tripflow.llm.jaccard_join import find_similar_documents
from tripflow.llm.mixing import Recipe, sample_mixture
from tripflow.llm.neighbours import nearest_neighbours
from tripflow.llm.passages import remove_duplicate_passages
from tripflow.llm.personal_data import DISCOVERED_KIND, find_personal_data
from tripflow.llm.quality import MIN_QUALITY, fit_quality, score_quality
from tripflow.llm.token_counts import TokenCounter, count_tokens
from tripflow.llm.toxicity import fit_toxicity, score_toxicity
from tripflow.sources.files import escape_glob

# Hold out 20% of the documents from training to evaluate classifier accuracy.
IS_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"

CONTEXT_TOKENS = 4096

# The training mixture matches the corpus word count, with at most two epochs per document.
_SOURCE_NUMBERS = {
    "web": range(0, 10),
    "news": range(10, 14),
    "books": range(14, 18),
    "science": range(18, 20),
}
TRAINING_MIXTURE = Recipe(
    weights={
        ("web",): 45,
        ("news",): 15,
        ("books",): 25,
        ("science",): 15,
        ("*", "en"): 55,
        ("*", "de"): 15,
        ("*", "es"): 15,
        ("*", "fr"): 15,
    },
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{table_name}.parquet"))


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents in the training split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {IS_HELD_OUT}")
        .selectExpr("doc_id", f"{label_col} AS label")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and matched terms."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(spark, data_dir, "toxic"))
    terms_expr = "array_join(array_distinct(hits.term), ',') AS terms"
    return _with_predictions(score_toxicity(documents, model), 0.5, terms_expr)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected fraction of good text and its number of bad lines."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, training_labels(spark, data_dir, "quality"))
    bad_lines_expr = "size(filter(line_scores, good -> good < 0.5)) AS n_bad_lines"
    return _with_predictions(
        score_quality(documents, model),
        MIN_QUALITY,
        "size(line_scores) AS n_lines",
        bad_lines_expr,
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in the group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_key"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_similar_documents(read_table(spark, data_dir, "documents")).drop(
        "text_key", "component_key"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50 or more words shared across documents, and each text with later occurrences removed."""
    return remove_duplicate_passages(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, with recall measured against brute-force search."""
    result = nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5
    )
    return result.neighbours.withColumn("measured_recall", lit(result.recall))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and SentencePiece token counts, and whether it exceeds the context window."""
    counter = TokenCounter.from_file(
        _vocabulary_file(tokenizer_dir, "piece_bpe_32k.model")
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a digest of the known-format spans, and all spans as a string."""

    def format_spans_sql(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    known_spans_expr = f"filter(spans, span -> span.kind != '{DISCOVERED_KIND}')"
    return find_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents.selectExpr(
        "doc_id",
        *map(count_spans_sql, PII_KINDS),
        f"sha2({format_spans_sql(known_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql(DISCOVERED_KIND),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level token ids and of the decoded text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("packed_ids")


def encode_and_decode(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``packed_ids``, ``n_tokens``, and SHA-256 digests of the ids and decoded text per row."""
    tokenizer = BytePairTokenizer.from_file(
        _vocabulary_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    return round_trip(documents, tokenizer).selectExpr(
        "doc_id",
        "packed_ids",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, returning one row per sampled document and epoch."""
    sampled_df = sample_mixture(
        read_table(spark, data_dir, "documents"), TRAINING_MIXTURE
    )
    return sampled_df.selectExpr("document.doc_id", "* EXCEPT (document)")


def _with_predictions(
    scores_df: DataFrame, threshold: float, *extra_exprs: str
) -> DataFrame:
    prediction_expr = f"int(score >= {threshold}D) AS predicted"
    return scores_df.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr, *extra_exprs
    )


def _vocabulary_file(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
