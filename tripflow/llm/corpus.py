"""Select texts from a document table and join results back to it while shuffling few of the texts.

Results reference a document by ``doc_id`` and ``text_key``, a hash that distinguishes texts with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.operators import sieve
from tripflow.operators.groups import join_by_group
from tripflow.session import materialise

DOCUMENT_KEY = ("doc_id", "text_key")
TEXT_BYTES = "binary(coalesce(text, ''))"

# The bitmap filter is capped at this many 64-bit words regardless of key count, so it is safe to broadcast.
_SIEVE_WORDS = 1 << 18


def text_key(text: str = "text") -> str:
    return f"xxhash64(coalesce({text}, ''))"


def select_binary_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, any ``extra_exprs``, and ``text`` as UTF-8 bytes (empty for null)."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", *extra_exprs, f"{TEXT_BYTES} AS text"
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``select_binary_texts`` columns plus ``text_key``."""
    return select_binary_texts(documents, f"{text_key()} AS text_key")


def split_by_candidate_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows whose ``key`` may occur in ``keys_df`` and all other rows."""
    return sieve.split_by_bitmap_filter(df, keys_df, key, _SIEVE_WORDS)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``documents`` to ``results``, keeping each original row in the struct column ``document``.

    ``results`` must be materialised, with at most one row per document key. Only documents that may match are shuffled.
    """
    df = documents.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
    candidates, unmatched = split_by_candidate_keys(df, results, "doc_id")
    keyed = candidates.selectExpr("*", f"{text_key('document.text')} AS text_key")
    return join_by_group(keyed, results, DOCUMENT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def resolve_duplicates(
    documents: DataFrame, duplicates: DataFrame, wins: str
) -> DataFrame:
    """Drop the documents listed in ``duplicates`` unless one of their rows there satisfies the predicate ``wins``.

    Retained duplicates with the same id and text are reduced to one row, chosen by a hash of all its values.
    """
    keep_flags = duplicates.groupBy(*DOCUMENT_KEY).agg(
        *named_columns(wins=f"any({wins})")
    )
    flagged = join_results(documents, materialise(keep_flags))
    dedup_aggs = named_columns(document="min_by(document, xxhash64(string(document)))")
    deduplicated = flagged.filter("wins").groupBy(*DOCUMENT_KEY).agg(*dedup_aggs)
    return (
        flagged.filter("wins IS NULL")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )
