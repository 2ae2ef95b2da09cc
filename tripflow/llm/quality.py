"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

Each line is represented by its own surface features and those of the adjacent lines. The features are
vocabulary-independent, so one model covers all whitespace-delimited languages.
"""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import partial
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from xxhash import xxh3_64_intdigest

from tripflow.llm.chain_crf import ChainCRF
from tripflow.llm.corpus import TEXT_BYTES, select_binary_texts
from tripflow.llm.training import sample_labelled_documents
from tripflow.llm.workers import (
    Columns,
    annotate_texts,
    decode_utf8,
    to_list_array,
    text_score_column,
)

MIN_QUALITY = 0.3

_SENTENCE_ENDS = tuple('.!?…。"”»)')
_PROSE_PUNCTUATION = ".,;:?'\"()-–—…’‘“”«»¿。、，"
_DOCUMENTS_PER_CHAIN = 4


class _CharClass(IntEnum):
    """Character classes whose per-line fractions are used as features."""

    LETTER, CAPITAL, DIGIT, SPACE, PROSE_MARK, SYMBOL = range(6)


_NUM_LINE_FEATURES = len(_CharClass) + 6


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 32,
    penalty: float = 0.1,
) -> ChainCRF:
    """Fit a CRF on up to ``max_documents`` labelled documents, using up to ``max_lines`` consecutive lines of each.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for good). Lines inherit their document's label. Documents
    are concatenated into longer sequences so that the CRF also sees transitions between good and bad text.
    With no training examples, the model assigns every line a probability of 0.5.
    """

    def extract_excerpt_features(text: bytes) -> np.ndarray:
        lines = lines_of(text)
        start = xxh3_64_intdigest(text) % max(len(lines) - max_lines + 1, 1)
        return _extract_line_features(lines[start : start + max_lines]).ravel()

    features_df = annotate_texts(
        sample_labelled_documents(documents, labels, max_documents),
        lambda texts: {
            "features": to_list_array(list(map(extract_excerpt_features, texts)))
        },
        "features array<double>",
    )
    examples = features_df.filter("size(features) > 0").toArrow().sort_by("example")
    doc_features = examples["features"].combine_chunks()
    line_counts = (
        doc_features.value_lengths().to_numpy().astype(np.int64) // _NUM_LINE_FEATURES
    )
    seq_lengths = np.add.reduceat(
        line_counts, np.arange(0, len(line_counts), _DOCUMENTS_PER_CHAIN)
    )
    features = _add_neighbour_features(
        doc_features.flatten().to_numpy().reshape(-1, _NUM_LINE_FEATURES), seq_lengths
    )
    return ChainCRF.fit(
        features,
        np.repeat(examples["label"].to_numpy(), line_counts),
        seq_lengths,
        penalty,
    )


def score_quality(documents: DataFrame, model: ChainCRF) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``line_scores`` for each row.

    ``line_scores`` holds the marginal probability that each non-blank line is good, given the whole text. ``score``
    is their length-weighted mean, i.e. the expected fraction of good text, or 0 if there are no non-blank lines.
    """
    return annotate_texts(
        select_binary_texts(documents),
        partial(_score_texts, model),
        "score double, line_scores array<double>",
    )


def drop_low_quality(
    documents: DataFrame, model: ChainCRF, min_score: float = MIN_QUALITY
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns. Does not shuffle."""
    score = text_score_column(
        documents.sparkSession,
        lambda texts: _score_texts(model, texts)["score"],
        expr(TEXT_BYTES),
    )
    return documents.filter(score >= min_score)


def lines_of(text: bytes) -> list[str]:
    """Return the non-blank lines, stripped of surrounding whitespace."""
    return list(filter(None, map(str.strip, decode_utf8(text).splitlines())))


def _score_texts(model: ChainCRF, texts: list[bytes]) -> Columns:
    lines_per_doc = list(map(lines_of, texts))
    lines = [line for doc_lines in lines_per_doc for line in doc_lines]
    line_counts = np.array(list(map(len, lines_per_doc)))
    seq_lengths = line_counts[line_counts > 0]
    probs = model.posterior(
        _add_neighbour_features(_extract_line_features(lines), seq_lengths), seq_lengths
    ).marginals
    doc_indices = np.repeat(np.arange(len(texts)), line_counts)
    line_lengths = np.array(list(map(len, lines)))
    good_chars, total_chars = (
        np.bincount(doc_indices, weights, len(texts))
        for weights in (probs * line_lengths, line_lengths)
    )
    line_scores = to_list_array(np.split(probs, np.cumsum(line_counts)[:-1]))
    return {
        "score": good_chars / np.maximum(total_chars, 1),
        "line_scores": line_scores,
    }


def _extract_line_features(lines: list[str]) -> np.ndarray:
    """Return one feature row per line. Class fractions are square-rooted to spread out small, informative values."""
    line_lengths = np.array(list(map(len, lines)), np.int64)
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.int32)
    class_lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(class_lookup)
    class_lookup[unique_code_points] = [
        _classify_char(chr(code_point)) for code_point in unique_code_points
    ]
    flat_indices = (
        np.repeat(np.arange(len(lines)) * len(_CharClass), line_lengths)
        + class_lookup[code_points]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(lines) * len(_CharClass)
    ).reshape(-1, len(_CharClass))
    word_features = np.array(list(map(_extract_word_features, lines))).reshape(
        -1, _NUM_LINE_FEATURES - len(_CharClass)
    )
    return np.hstack([np.sqrt(class_counts / line_lengths[:, None]), word_features])


def _extract_word_features(line: str) -> tuple[float, ...]:
    """Return features for word count, word length, repeats, consecutive repeats, initial capital and sentence end."""
    words = line.lower().split()
    return (
        len(words) / (len(words) + 20),
        len(line) / (len(line) + 7 * len(words)),
        1 - len(set(words)) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        line[0].isupper(),
        line.endswith(_SENTENCE_ENDS),
    )


def _classify_char(character: str) -> _CharClass:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CharClass.CAPITAL if category == "Lu" else _CharClass.LETTER
    if category[0] == "N":
        return _CharClass.DIGIT
    if character.isspace():
        return _CharClass.SPACE
    return (
        _CharClass.PROSE_MARK if character in _PROSE_PUNCTUATION else _CharClass.SYMBOL
    )


def _add_neighbour_features(
    features: np.ndarray, seq_lengths: np.ndarray
) -> np.ndarray:
    """Add a bias term and feature deltas to the previous and next lines (zero at sequence boundaries)."""
    indices = np.arange(len(features))
    ends = np.repeat(np.cumsum(seq_lengths), seq_lengths)
    prev_idx = np.maximum(indices - 1, ends - np.repeat(seq_lengths, seq_lengths))
    next_idx = np.minimum(indices + 1, ends - 1)
    return np.hstack(
        [
            np.ones((len(features), 1)),
            features,
            features[prev_idx] - features,
            features[next_idx] - features,
        ]
    )
