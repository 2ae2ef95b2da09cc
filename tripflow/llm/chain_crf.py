"""A linear-chain conditional random field with binary labels, vectorised over many sequences.

Sequences are concatenated into one array of items and delimited by their ``lengths``, which must be non-zero.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tripflow.llm.training import logistic, minimise


class Posterior(NamedTuple):
    """Each item's probability of label 1, the expected count of each transition, and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class ChainCRF:
    """A CRF that scores ``features @ weights`` for each item labelled 1, plus ``transitions[previous, next]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float,
    ) -> ChainCRF:
        """Maximise the conditional log-likelihood minus ``l2_penalty`` times half the squared parameter norm."""
        next_idx = np.flatnonzero(_places(lengths))
        observed = np.append(
            labels @ features,
            np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4),
        )

        def unpack(parameters: np.ndarray) -> ChainCRF:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            posterior = unpack(parameters).posterior(features, lengths)
            expected = np.append(posterior.marginals @ features, posterior.transitions)
            loss = (
                posterior.log_partition
                - observed @ parameters
                + l2_penalty * parameters @ parameters / 2
            )
            return loss, expected - observed + l2_penalty * parameters

        return unpack(minimise(objective, np.zeros(len(observed))))

    def posterior(self, features: np.ndarray, lengths: np.ndarray) -> Posterior:
        """Run the forward-backward algorithm. With binary labels, each message is a scalar: the log odds of label 1."""
        scores = features @ self.weights
        forward = _pass_messages(scores, lengths, self.transitions)
        backward = _pass_messages(scores[::-1], lengths[::-1], self.transitions.T)[::-1]

        next_idx = np.flatnonzero(_places(lengths))
        alpha = forward[next_idx - 1]
        beta = backward[next_idx]
        pair_scores = np.stack(
            [np.zeros_like(alpha), beta, alpha, alpha + beta]
        ) + self.transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        log_normalizers = np.logaddexp(
            self.transitions[0, 0], alpha + self.transitions[1, 0]
        )
        return Posterior(
            marginals=logistic(forward + backward - scores),
            transitions=(pair_scores / pair_scores.sum(axis=0))
            .sum(axis=1)
            .reshape(2, 2),
            log_partition=log_normalizers.sum()
            + np.logaddexp(0, forward[np.cumsum(lengths) - 1]).sum(),
        )


def _pass_messages(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each item's log odds given its sequence up to and including that item, using a parallel prefix scan.

    ``paths[a, b]`` is the log-sum-exp over paths from label a at an earlier item to label b at the current one.
    Each step doubles the distance covered, so a sequence of a million items takes twenty steps.
    """
    positions = _places(lengths)
    paths = transitions[:, :, None] * (positions > 0) + np.stack(
        [np.zeros_like(scores), scores]
    )
    distance = 1
    while (indices := np.flatnonzero(positions >= distance)).size:
        left = paths[:, :, indices - distance]
        right = paths[:, :, indices]
        paths[:, :, indices] = np.logaddexp(
            left[:, :1] + right[0], left[:, 1:] + right[1]
        )
        distance *= 2
    return paths[0, 1] - paths[0, 0]


def _places(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its sequence."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
