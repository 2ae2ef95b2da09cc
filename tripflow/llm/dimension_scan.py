"""Nearest-neighbour search that scans vectors one block of dimensions at a time and prunes candidates early.

After a random rotation, the first d of D dimensions account for about d / D of a squared distance. A candidate is
pruned once its partial distance rejects the hypothesis that it is nearer than the current k-th neighbour
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance
Comparison Operations", 2023).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Rotated vectors are single precision. This tolerance on squared distances stops rounding errors from breaking ties.
_TOLERANCE = 1e-4
_STRIP_VECTORS = 128
_MAX_BATCH_VALUES = 1 << 21


class Vectors(NamedTuple):
    """Ids, the original vectors in double precision, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: Sequence[np.ndarray]


class Neighbours(NamedTuple):
    """Pairs of query index and candidate id, with their cosine similarity."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Rows must be non-zero."""
    scaled = _rescale_rows(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Identical pairs score the same at any row position, preserving ties."""
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


@dataclass(frozen=True)
class DimensionScan:
    """A top-k scan whose probability of pruning a true neighbour decays as exp(-c * ``caution`` ** 2)."""

    k: int
    caution: float = 2.1

    def is_exact(self, n_dims: int) -> bool:
        """Return whether candidates are pruned only when their partial distance already exceeds the limit."""
        return self.caution**2 >= n_dims

    def nearest(
        self, queries: Vectors, min_scores: np.ndarray, candidates: Vectors
    ) -> Neighbours:
        """Return each query's top ``k`` candidates with cosine similarity at least ``min_scores``, excluding itself.

        Candidates are processed in batches, and each batch raises the score thresholds for the next.
        """
        min_scores = min_scores.copy()
        top_k = Neighbours(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        batch_size = max(
            min(_STRIP_VECTORS, _MAX_BATCH_VALUES // queries.originals.size), 1
        )
        for start in range(0, len(candidates.ids), batch_size):
            blocks = [block[start : start + batch_size] for block in candidates.blocks]
            query_idx, candidate_idx = self.survivors(
                queries.blocks, blocks, 2 - 2 * min_scores
            )
            scores = cosine_similarities(
                queries.originals[query_idx],
                candidates.originals[start + candidate_idx],
            )
            matches = Neighbours(
                query_idx, candidates.ids[start + candidate_idx], scores
            )
            is_eligible = (matches.ids != queries.ids[query_idx]) & (
                scores >= min_scores[query_idx]
            )
            merged = Neighbours(
                *(np.append(old, new[is_eligible]) for old, new in zip(top_k, matches))
            )
            top_k, is_kth = self._best_per_query(merged)
            min_scores[top_k.queries[is_kth]] = top_k.scores[is_kth]
        return top_k

    def survivors(
        self,
        query_blocks: Sequence[np.ndarray],
        candidate_blocks: Sequence[np.ndarray],
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of pairs whose squared distance may be within the query's limit.

        Each block is evaluated only for pairs that earlier blocks did not prune.
        """
        cum_dims = np.cumsum([block.shape[1] for block in query_blocks])
        ratios = np.minimum(
            cum_dims / cum_dims[-1] * (1 + self.caution / np.sqrt(cum_dims)) ** 2, 1
        )
        left, right = query_blocks[0], candidate_blocks[0]
        partial_dist = (
            (left * left).sum(axis=1)[:, None]
            + (right * right).sum(axis=1)
            - 2 * left @ right.T
        )
        query_idx, candidate_idx = np.nonzero(
            partial_dist <= ratios[0] * limits[:, None] + _TOLERANCE
        )
        partial_dist = partial_dist[query_idx, candidate_idx]
        for left, right, ratio in zip(
            query_blocks[1:], candidate_blocks[1:], ratios[1:]
        ):
            diffs = left.take(query_idx, axis=0) - right.take(candidate_idx, axis=0)
            partial_dist += np.einsum("ij,ij->i", diffs, diffs)
            in_range = partial_dist <= ratio * limits[query_idx] + _TOLERANCE
            query_idx = query_idx[in_range]
            candidate_idx = candidate_idx[in_range]
            partial_dist = partial_dist[in_range]
        return query_idx, candidate_idx

    def _best_per_query(self, matches: Neighbours) -> tuple[Neighbours, np.ndarray]:
        """Return the top ``k`` per query by descending score then ascending id, and a mask of the k-th entries."""
        order = np.lexsort((matches.ids, -matches.scores, matches.queries))
        ranks = np.arange(len(order)) - np.searchsorted(
            matches.queries[order], matches.queries[order]
        )
        in_top_k = ranks < self.k
        return (
            Neighbours(*(column[order[in_top_k]] for column in matches)),
            ranks[in_top_k] == self.k - 1,
        )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless and prevents overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
