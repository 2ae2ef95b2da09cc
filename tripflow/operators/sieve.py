"""Bitmap pre-filters that let rows with no possible key match skip the shuffle of a join or deduplication."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripflow.functions.expressions import named_columns
from tripflow.session import cached

# Maximum bitmap size in 64-bit words. It is independent of the key count, so the bitmap is safe to broadcast.
_SIEVE_WORDS = 1 << 20


def split_by_bitmap_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, num_words: int = _SIEVE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``key`` in ``keys_df``.

    The filter is a fixed-size bitmap (a single-hash Bloom filter). False positives grow with the number of keys,
    so it must be followed by an exact check. The key must have the same types on both sides.
    """
    word_index = f"pmod(xxhash64({key}) >> 6, {num_words})"
    mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap_df = broadcast(
        keys_df.groupBy(*named_columns(_word=word_index)).agg(
            *named_columns(_bits=f"bit_or({mask})")
        )
    )
    might_contain = expr(f"_word = {word_index} AND (_bits & {mask}) != 0")
    return rows.join(bitmap_df, might_contain, "left_semi"), rows.join(
        bitmap_df, might_contain, "left_anti"
    )


@contextmanager
def sift_copies(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the possible duplicates on ``keys`` and the definitely unique rows, for use within the ``with`` block.

    Only 40-bit hashes are shuffled, after partial aggregation. Null keys are treated as equal.
    """
    hashed_df = rows.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({', '.join(keys)}), 24) AS _hash"
    )
    with cached(
        hashed_df.groupBy("_hash").count().filter("count > 1")
    ) as duplicate_hashes_df:
        candidates_df, unique_df = split_by_bitmap_filter(
            hashed_df, duplicate_hashes_df, "_hash"
        )
        yield candidates_df.drop("_hash"), unique_df.drop("_hash")
