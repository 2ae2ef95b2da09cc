"""Compute MinHash signatures for all passages of a token sequence without enumerating the passages.

In the Cartesian tree of the token hashes, each node is the minimum hash of its range, so all passages that lie in
the range and contain the node share that MinHash. They form one compact window (Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).
For passages of w tokens there are about 2 / (w + 1) windows per token.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tripflow.llm.shingles import combine_hashes

_LOW_32_MASK = np.uint64(2**32 - 1)
# Fibonacci hashing: multiplying by 2^32 / golden ratio gives an invertible permutation of positions.
_HASH_MULTIPLIER = 0x9E3779B9
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class Windows(NamedTuple):
    """Compact windows: passages starting in ``[first, last]`` share ``signature`` and contain position ``anchor``."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


def hash_factor(seed: int) -> np.uint64:
    """Return an odd multiplier for multiply-shift hashing, which suffices as token hashes are already well mixed."""
    return np.uint64(xxh3_64_intdigest(b"", seed=seed) | 1)


class TokenSequences:
    """The concatenated token hashes of several texts."""

    def __init__(self, tokens_by_text: Sequence[np.ndarray]) -> None:
        lengths = np.array(list(map(len, tokens_by_text)))
        self.tokens = np.concatenate(tokens_by_text)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.text_of = np.repeat(np.arange(len(lengths)), lengths)
        # Break ties between equal hashes by permuted position to keep the tree shallow for repetitive text.
        positions = np.arange(len(self.tokens)) - self.starts[self.text_of]
        self._tie_breaks = (
            positions.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
        ) & _LOW_32_MASK

    def compact_windows(self, seed: int, width: int) -> Windows:
        """Return the sorted compact windows for passages of ``width`` tokens under one hash function.

        Each passage belongs to exactly one window. All trees are built together, level by level, stopping at
        ranges too short to hold a passage.
        """
        keys = np.append(self.tokens, np.uint64(0))
        keys *= hash_factor(seed)
        keys &= ~_LOW_32_MASK
        keys[:-1] |= self._tie_breaks
        offset = self.starts
        left = self.starts
        right = self.ends
        levels = [np.empty((3, 0), np.int64)]
        while (fits_passage := right - left >= width).any():
            offset = offset[fits_passage]
            left = left[fits_passage]
            right = right[fits_passage]
            min_keys = np.minimum.reduceat(keys, _interleave(left, right))[::2]
            node = offset + (
                min_keys * np.uint64(_HASH_MULTIPLIER_INVERSE) & _LOW_32_MASK
            ).astype(np.int64)
            levels.append(
                np.stack(
                    [
                        np.maximum(left, node - width + 1),
                        np.minimum(node, right - width),
                        node,
                    ]
                )
            )
            offset = np.repeat(offset, 2)
            left = _interleave(left, node + 1)
            right = _interleave(node, right)
        first, last, anchor = np.sort(np.hstack(levels), axis=1)
        return Windows(combine_hashes([self.tokens[anchor]], seed), first, last, anchor)


def join_intervals(window_sets: Sequence[Windows]) -> Windows:
    """Intersect the windows of several hash functions, so passages in each output window share all MinHashes."""
    starts = np.sort(
        np.concatenate(
            [
                windows.first * len(window_sets) + i
                for i, windows in enumerate(window_sets)
            ]
        )
    )
    first, hash_idx = np.divmod(starts, len(window_sets))
    distinct_idx = np.flatnonzero(np.diff(first, append=-1))
    overlapping = [
        (windows, np.cumsum(hash_idx == i)[distinct_idx] - 1)
        for i, windows in enumerate(window_sets)
    ]
    return Windows(
        signature=combine_hashes(
            [windows.signature[indices] for windows, indices in overlapping]
        ),
        first=first[distinct_idx],
        last=np.minimum.reduce(
            [windows.last[indices] for windows, indices in overlapping]
        ),
        anchor=window_sets[0].anchor[overlapping[0][1]],
    )


def shared_token_mask(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return a mask with one row per sequence, marking tokens that also occur nearby in the other sequence.

    The inputs are aligned sequences of 31-bit tokens. Occurrences of a token count as nearby as long as each is
    less than ``width`` positions from the next.
    """
    is_shared = np.tile(left == right, (2, 1))
    diff_idx = np.flatnonzero(~is_shared[0])
    keys = np.sort(
        np.concatenate(
            [
                left[diff_idx] << 32 | diff_idx << 1,
                right[diff_idx] << 32 | diff_idx << 1 | 1,
            ]
        )
    )
    is_near = np.diff(keys) < 2 * width
    keys = keys[(np.append(is_near, False) | np.append(False, is_near))[: len(keys)]]
    run_ids = np.cumsum(np.diff(keys, prepend=keys[:1]) >= 2 * width)
    sides = keys & 1
    on_both_sides = (np.bincount(run_ids, sides) > 0) & (
        np.bincount(run_ids, 1 - sides) > 0
    )
    is_shared[sides, (keys & 0xFFFFFFFF) >> 1] = on_both_sides[run_ids]
    return is_shared


def count_common_tokens(
    left: np.ndarray, right: np.ndarray, is_shared: np.ndarray, width: int
) -> np.ndarray:
    """Return the size of the two sequences' multiset intersection for each sliding window of ``width`` tokens.

    Tokens that match at the same position are counted directly. The remaining tokens in ``shared_token_mask`` use
    a sweep line per token value: each passage gains the smaller of the two sides' counts for that value.
    """
    is_equal = left == right
    sides, positions = np.nonzero(is_shared & ~is_equal)
    events = np.append(np.maximum(positions - width + 1, 0), positions + 1)
    order = np.lexsort(
        (events, np.tile(np.where(sides, right[positions], left[positions]), 2))
    )
    counts = [np.cumsum(np.append(side, -side)[order]) for side in (sides, 1 - sides)]
    deltas = np.bincount(
        events[order], np.diff(np.minimum(*counts), prepend=0), len(left)
    ).astype(np.int64)
    match_prefix_sum = np.append(0, np.cumsum(is_equal))
    aligned_matches = match_prefix_sum[width:] - match_prefix_sum[:-width]
    return aligned_matches + np.cumsum(deltas[: len(aligned_matches)])


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
