"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
returns rows from its input and preserves all columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.exact_dedup import drop_exact_duplicates
from tripflow.llm.jaccard_join import drop_similar_documents
from tripflow.llm.mixing import sample_mixture
from tripflow.llm.quality import drop_low_quality, fit_quality
from tripflow.llm.queries import (
    TRAINING_MIXTURE,
    encode_and_decode,
    read_table,
    training_labels,
)
from tripflow.session import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including those with null, empty or blank text.

    The classifier is trained on the ``documents`` table in ``sf_dir``, because the labels refer to that table.
    """
    model = fit_quality(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Documents with no words are always kept."""
    return drop_similar_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, one row per sampled document and epoch. Documents with no words are excluded."""
    return sample_mixture(docs, TRAINING_MIXTURE).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text produces no tokens."""
    return encode_and_decode(docs)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
