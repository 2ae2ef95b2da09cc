"""Count SentencePiece BPE tokens without materialising them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tripflow.llm.corpus import select_binary_texts
from tripflow.llm.word_cache import WordCache
from tripflow.llm.workers import Columns, annotate_texts, decode_utf8

# SentencePiece's space marker. It only appears at the start of a piece, so each word can be merged independently.
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*+[^{_SPACE}]+|{_SPACE}+")


def count_merges(word: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in ``word``, applying the lowest rank first and breaking ties by leftmost position.

    Symbols form a doubly linked list of start positions. The heap holds (rank, start, end) for each candidate pair;
    an entry is stale if its two symbols no longer span exactly that range.
    """
    length, get_rank = len(word), ranks.get
    next_pos = [*range(1, length + 1), -1]
    prev_pos = list(range(-1, length))
    heap = [
        (rank, i, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        right_start = next_pos[start]
        if next_pos[right_start] != end:
            continue
        num_merges += 1
        next_pos[start], next_pos[right_start], prev_pos[end] = end, length, start
        prev_start = prev_pos[start]
        next_end = next_pos[end]
        if prev_start >= 0 and (rank := get_rank(word[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, end))
        if next_end >= 0 and (rank := get_rank(word[start:next_end])) is not None:
            heappush(heap, (rank, start, next_end))
    return num_merges


@dataclass(frozen=True)
class TokenCounter:
    """Token counter backed by a model's piece ranks. Pieces with equal scores have equal ranks."""

    ranks: Mapping[str, int]
    adds_leading_space: bool

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a local ``.model`` file. It must be a BPE model with byte fallback and no text normalisation."""
        model = ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normaliser = model.normalizer_spec
        piece_types = ModelProto.SentencePiece
        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece_types.NORMAL
        }
        unsupported = {
            "is no BPE model with byte fallback": trainer.model_type != TrainerSpec.BPE
            or not trainer.byte_fallback,
            "normalises text": bool(normaliser.precompiled_charsmap)
            or normaliser.remove_extra_whitespaces,
            "marks no word starts": trainer.treat_whitespace_as_suffix
            or not normaliser.escape_whitespaces,
            "has custom pieces": any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in model.pieces
            ),
            "has pieces across words": not all(map(_WORD.fullmatch, scores)),
            "lacks characters of its own pieces": not set("".join(scores))
            <= scores.keys(),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{path} {' and '.join(reasons)}.")
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        return cls(
            {piece: rank_by_score[score] for piece, score in scores.items()},
            normaliser.add_dummy_prefix,
        )

    def count(self, text: str) -> int:
        """Return the token count, excluding BOS and EOS. Strings such as ``<s>`` are treated as plain text."""
        if text and self.adds_leading_space:
            text = f" {text}"
        return sum(
            map(self._counts.__getitem__, _WORD.findall(text.replace(" ", _SPACE)))
        )

    @cached_property
    def _counts(self) -> WordCache[int]:
        characters = frozenset(piece for piece in self.ranks if len(piece) == 1)
        return WordCache(partial(_count_word_tokens, self.ranks, characters))


def _count_word_tokens(
    ranks: Mapping[str, int], characters: frozenset[str], word: str
) -> int:
    """Count tokens as initial symbols minus merges.

    Out-of-vocabulary characters fall back to one symbol per byte and never merge.
    """
    num_symbols = len(word)
    if not characters.issuperset(word):
        num_symbols += sum(
            len(character.encode()) - 1
            for character in word
            if character not in characters
        )
    return num_symbols - count_merges(word, ranks)


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row. Both counts are 0 for null or empty text."""
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: list[bytes]) -> Columns:
        return {
            "n_bytes": list(map(len, texts)),
            "n_tokens": [
                broadcast_counter.value.count(decode_utf8(text)) for text in texts
            ],
        }

    return annotate_texts(
        select_binary_texts(documents), count_batch, "n_bytes bigint, n_tokens bigint"
    )
