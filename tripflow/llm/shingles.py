"""64-bit hashing of words and word shingles. Text is split on ASCII whitespace, and only A-Z is lowercased."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


def word_hashes(text: bytes) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, text.lower().split())), "<u8")


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    is_space = np.frombuffer(b"\1" + text.translate(_IS_SPACE), bool)
    return np.flatnonzero(is_space[:-1] > is_space[1:])


def shingle_hashes(words: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each sliding window of ``shingle_size`` words, in order. The result is empty if there are too few words."""
    num_shingles = max(len(words) - shingle_size + 1, 0)
    return combine_hashes(
        [words[offset : offset + num_shingles] for offset in range(shingle_size)]
    )


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct shingle hashes in ascending order.

    Text with fewer than ``shingle_size`` words yields one shingle; text with no words yields none.
    """
    words = word_hashes(text)
    if not words.size:
        return words.view(np.int64)
    shingles = np.sort(
        shingle_hashes(words, min(shingle_size, len(words))).view(np.int64)
    )
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def combine_hashes(hash_arrays: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine ``hash_arrays`` element-wise into one array of order-sensitive hashes."""
    hashes = np.full(len(hash_arrays[0]), seed + 1, np.uint64)
    for hash_array in hash_arrays:
        hashes *= _GOLDEN_GAMMA
        hashes += hash_array
    for multiplier in _MULTIPLIERS:
        hashes ^= hashes >> np.uint64(31)
        hashes *= multiplier
    return hashes
