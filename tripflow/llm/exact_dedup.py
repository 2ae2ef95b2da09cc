"""Exact deduplication using content-defined chunking. A text's recipe is the ordered list of its chunk identifiers.

Full texts are not shuffled. Only chunks with a repeated fingerprint are shuffled, once, for a byte comparison.
Equality never relies on a hash alone, so short fingerprints affect performance but not correctness.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tripflow.llm.corpus import (
    resolve_duplicates,
    select_keyed_texts,
    split_by_candidate_keys,
)
from tripflow.llm.workers import Columns, annotate_texts, map_texts, get_texts
from tripflow.operators.groups import with_group_aggregates
from tripflow.session import materialise

_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 32 for byte in range(256)], np.uint32
)
# Colliding fingerprints are tracked modulo this value, which bounds the size of the collision set.
_COLLISION_SLOTS = 1 << 18


@dataclass(frozen=True)
class Chunker:
    """Splits text where a Gear hash of the last 32 bytes has ``cut_bits`` leading zeros, subject to size limits."""

    min_bytes: int = 256
    max_bytes: int = 8192
    cut_bits: int = 10
    fingerprint_bits: int = 63

    def chunks(self, text: bytes) -> list[bytes]:
        """Split ``text`` into ordered chunks. An edit shifts only nearby chunk boundaries."""
        rolling_hash = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
        for shift in (1, 2, 4, 8, 16):
            rolling_hash[shift:] += rolling_hash[:-shift] << shift
        bounds = [
            *(np.flatnonzero(rolling_hash >> (32 - self.cut_bits) == 0) + 1).tolist(),
            len(text),
        ]
        chunks, start = [], 0
        while start < len(text):
            end = min(
                bounds[bisect_left(bounds, start + self.min_bytes, hi=len(bounds) - 1)],
                start + self.max_bytes,
            )
            chunks.append(text[start:end])
            start = end
        return chunks

    def fingerprint(self, chunk: bytes) -> int:
        return xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)

    def recipe(self, text: bytes, collision_slots: Collection[int]) -> list[bytes]:
        """Return an identifier for each chunk: its fingerprint, or its raw bytes if the fingerprint may collide."""
        hashed = ((chunk, self.fingerprint(chunk)) for chunk in self.chunks(text))
        return [
            (
                b"=" + chunk
                if fp % _COLLISION_SLOTS in collision_slots
                else b"#" + fp.to_bytes(8)
            )
            for chunk, fp in hashed
        ]


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Group documents with byte-identical texts. Null and empty texts form one group.

    Each output row has ``doc_id``, ``text_key``, ``keep_id`` (the group's largest id), ``group_size`` (its row
    count), a ``kept`` flag and ``text_sha256``. Exactly one row per group is kept, even if that row is duplicated.
    Null ids rank below all other ids.
    """
    texts = select_keyed_texts(documents)
    collision_slots = _find_collision_slots(texts.select("text"), chunker)
    recipes = annotate_texts(
        texts.selectExpr("*", "sha2(text, 256) AS text_sha256"),
        lambda texts: {
            "recipe": [chunker.recipe(text, collision_slots) for text in texts]
        },
        "recipe array<binary>",
    )
    # Row numbers distinguish identical rows. Materialise them before use so task retries can't change them.
    numbered = materialise(
        recipes.selectExpr("*", "monotonically_increasing_id() AS row_number")
    )
    grouped = with_group_aggregates(
        numbered,
        ["recipe"],
        last="max(struct(doc_id, row_number))",
        group_size="count(*)",
    )
    return grouped.selectExpr(
        "doc_id",
        "text_key",
        "last.doc_id AS keep_id",
        "group_size",
        "row_number = last.row_number AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    return resolve_duplicates(
        documents,
        find_exact_duplicates(documents, chunker).filter("group_size > 1"),
        "kept",
    )


def _find_collision_slots(texts: DataFrame, chunker: Chunker) -> frozenset[int]:
    """Detect hash collisions and return the slots of fingerprints shared by chunks with different bytes."""

    def fingerprint_chunks(texts: list[bytes]) -> Columns:
        chunks = [chunk for text in texts for chunk in chunker.chunks(text)]
        return {
            "fingerprint": list(map(chunker.fingerprint, chunks)),
            "content": chunks,
        }

    def find_repeated_fingerprints(df: DataFrame) -> DataFrame:
        return df.groupBy("fingerprint").count().filter("count > 1")

    chunks = map_texts(
        texts,
        lambda batch: fingerprint_chunks(get_texts(batch)),
        "fingerprint bigint, content binary",
    )
    candidates, _ = split_by_candidate_keys(
        chunks, materialise(find_repeated_fingerprints(chunks)), "fingerprint"
    )
    slots = (
        find_repeated_fingerprints(candidates.distinct())
        .selectExpr(f"fingerprint % {_COLLISION_SLOTS}")
        .distinct()
    )
    return frozenset(row[0] for row in slots.collect())
