"""Byte-level BPE: encode text to token ids and decode token ids to text."""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from io import BytesIO
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, normalizers

from tripflow.llm.corpus import select_binary_texts
from tripflow.llm.word_cache import WordCache
from tripflow.llm.workers import (
    Columns,
    annotate_texts,
    decode_utf8,
    to_list_array,
    ship_package,
)

# Byte-level pre-tokenization: splits text into words before merges are applied.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# These bytes map to their own code points; the rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_NO_MERGE = (1 << 30) - 1


def merge_pairs(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], products: Sequence[int]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost on ties. Each merge produces ``products[rank]``.

    Leaf i of a segment tree holds the rank of the pair starting at position i, and each internal node holds the
    minimum of its children. The root is therefore the next rank to merge, and descending to the leftmost leaf
    with that rank locates the pair. Each merge updates three leaves and their ancestors.
    """
    n_symbols, get_rank = len(symbols), ranks.get
    n_leaves = 1 << (n_symbols - 1).bit_length()
    tree = [_NO_MERGE] * (2 * n_leaves)
    tree[n_leaves : n_leaves + n_symbols - 1] = map(
        get_rank, pairwise(symbols), repeat(_NO_MERGE)
    )
    for node in range((n_leaves + n_symbols - 2) // 2, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_rank(position: int, rank: int) -> None:
        node = n_leaves + position
        while node and tree[node] != rank:
            tree[node] = rank
            if tree[node ^ 1] < rank:
                rank = tree[node ^ 1]
            node >>= 1

    symbols = [*symbols, -1]
    next_pos = list(range(1, n_symbols + 1))
    prev_pos = list(range(-1, n_symbols))
    while (min_rank := tree[1]) != _NO_MERGE:
        node = 1
        while node < n_leaves:
            node *= 2
            if tree[node] != min_rank:
                node += 1
        first = node - n_leaves
        predecessor = prev_pos[first]
        second = next_pos[first]
        successor = next_pos[first] = next_pos[second]
        prev_pos[successor] = first
        symbols[first], symbols[second] = products[min_rank], -1
        update_rank(second, _NO_MERGE)
        if predecessor >= 0:
            update_rank(
                predecessor, get_rank((symbols[predecessor], symbols[first]), _NO_MERGE)
            )
        update_rank(first, get_rank((symbols[first], symbols[successor]), _NO_MERGE))
    return [symbol for symbol in symbols if symbol >= 0]


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer whose token ids and decoded text match the ``tokenizers`` library."""

    byte_ids: Sequence[int]
    ranks: Mapping[tuple[int, int], int]
    products: Sequence[int]
    special_ids: Mapping[str, int]
    token_bytes: Mapping[int, bytes]
    unassigned: frozenset[str]

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Load a local ``tokenizer.json``, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_bytes())
        _require_byte_level(path, config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
            chr(256 + i): b for i, b in enumerate(unprintable)
        }
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        token_bytes = {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab
            if token not in special_ids
        }
        return cls(
            byte_ids=[
                vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
            ],
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            products=[vocab[left + right] for left, right in merges],
            special_ids=special_ids,
            token_bytes=token_bytes
            | {token_id: token.encode() for token, token_id in special_ids.items()},
            unassigned=_unsupported_alphanumerics(),
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens are not added, but any present in the text map to their ids."""
        buffer = BytesIO()
        for i, part in enumerate(self._special_tokens.split(text)):
            if i % 2:
                buffer.write(array("i", [self.special_ids[part]]))
            else:
                buffer.writelines(map(self._packed_ids.__getitem__, self._words(part)))
        return np.frombuffer(buffer.getvalue(), np.int32)

    def decode(self, token_ids: Iterable[int]) -> str:
        """Decode ids to text, including special tokens. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        buffer = BytesIO()
        buffer.writelines(map(self.token_bytes.get, token_ids, repeat(b"")))
        return decode_utf8(buffer.getvalue())

    def _words(self, text: str) -> list[str]:
        if text.isascii() or self.unassigned.isdisjoint(text):
            return _PRETOKENIZE_PATTERN.findall(text)
        masked = text.translate(
            {ord(char): "�" for char in self.unassigned.intersection(text)}
        )
        return [
            text[word.start() : word.end()]
            for word in _PRETOKENIZE_PATTERN.finditer(masked)
        ]

    @cached_property
    def _special_tokens(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _packed_ids(self) -> WordCache[bytes]:
        return WordCache(
            partial(_encode_word, self.byte_ids, self.ranks, self.products)
        )


def _encode_word(
    byte_ids: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    products: Sequence[int],
    word: str,
) -> bytes:
    symbols = list(map(byte_ids.__getitem__, word.encode()))
    return array("i", merge_pairs(symbols, ranks, products)).tobytes()


def encode_documents(documents: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. Null or empty text yields an empty list."""
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: list[bytes]) -> Columns:
        return {
            "token_ids": to_list_array(
                [tokenizer_bc.value.encode(decode_utf8(text)) for text in texts]
            )
        }

    return annotate_texts(
        select_binary_texts(documents), encode, "token_ids array<int>"
    )


def round_trip(documents: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode in a single pass, using half as many Python workers as two separate passes.

    Each output row has ``doc_id``, ``packed_ids`` (little-endian 32-bit integers, the format training loaders
    memory-map) and the ``decoded`` text. The last two are empty for null or empty text.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: list[bytes]) -> Columns:
        encoded = [tokenizer_bc.value.encode(decode_utf8(text)) for text in texts]
        return {
            "packed_ids": [ids.astype("<u4").tobytes() for ids in encoded],
            "decoded": [tokenizer_bc.value.decode(ids.data) for ids in encoded],
        }

    return annotate_texts(
        select_binary_texts(documents),
        encode_and_decode,
        "packed_ids binary, decoded string",
    )


def decoded_text(
    spark: SparkSession, token_ids: Column | str, tokenizer: BytePairTokenizer
) -> Column:
    """Decode a column of token id lists. Null lists decode to empty strings; null and unknown ids are skipped."""
    ship_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = (
            id_list.values.fill_null(-1).to_numpy().data if id_list.is_valid else []
            for id_list in id_lists
        )
        return pa.array(map(tokenizer_bc.value.decode, ids), pa.string())

    return decode(token_ids)


def _require_byte_level(path: str, config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")


def _unsupported_alphanumerics() -> frozenset[str]:
    """Return letters and digits newer than the Unicode version of ``tokenizers``, which splits them as symbols."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    alphanumerics = regex.sub(r"[^\p{L}\p{N}]+", "", all_chars)
    return frozenset(
        normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumerics)
    )
