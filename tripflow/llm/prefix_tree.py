"""Set similarity join of two blocks of ordered sets: build a trie from one and probe it with all of the other at once.

Elements are ranks in a global order. Each represents a run of ``lengths[rank]`` shingles that always occur together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class OrderedSets:
    """Each set's ranks in ascending order, and its size, which includes shingles unique to that set."""

    paths: Sequence[np.ndarray]
    sizes: np.ndarray
    lengths: np.ndarray


@dataclass
class TrieNode:
    """A node of a compressed trie (radix tree), in which each single-child chain is merged into one ``edge``."""

    edge: np.ndarray
    smallest_set: int
    longest_rest: int
    ends: list[int] = field(default_factory=list)
    children: list[TrieNode] = field(default_factory=list)


def build_trie(sets: OrderedSets, set_ids: Sequence[int]) -> list[TrieNode]:
    """Build a trie of the sets in ``set_ids`` and return its top-level nodes. The sets must be non-empty."""
    paths = sets.paths
    roots: list[TrieNode] = []
    stack = [(roots, sorted(set_ids, key=lambda set_id: paths[set_id].tolist()), 0, 0)]
    path_lengths = {
        set_id: int(sets.lengths[paths[set_id]].sum()) for set_id in set_ids
    }
    while stack:
        siblings, subtree_ids, depth, parent_length = stack.pop()
        for _, group in groupby(subtree_ids, key=lambda set_id: paths[set_id][depth]):
            branch_ids = list(group)
            edge = _common_prefix(
                paths[branch_ids[0]][depth:], paths[branch_ids[-1]][depth:]
            )
            prefix_length = parent_length + int(sets.lengths[edge].sum())
            node = TrieNode(
                edge,
                int(sets.sizes[branch_ids].min()),
                max(map(path_lengths.get, branch_ids)) - prefix_length,
            )
            node.ends = [
                set_id
                for set_id in branch_ids
                if len(paths[set_id]) == depth + len(edge)
            ]
            siblings.append(node)
            stack.append(
                (
                    node.children,
                    branch_ids[len(node.ends) :],
                    depth + len(edge),
                    prefix_length,
                )
            )
    return roots


def find_similar_sets(
    sets: OrderedSets,
    trie: list[TrieNode],
    probes: np.ndarray,
    allowed_first_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield sets in the trie, each with the ``probes`` whose Jaccard similarity to it meets the ``threshold``.

    Overlaps computed at a node are reused for all sets in its subtree. A probe is pruned once the shorter of its own
    suffix and the subtree's longest suffix can't supply the required overlap, and subtrees with no active probes are
    skipped. Only pairs whose first common element is set in ``allowed_first_mask`` are reported.
    """
    probe_index = _ProbeIndex(sets, probes)
    probe_sizes = sets.sizes[probes]

    def meets_threshold(overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (combined_sizes - overlap) * threshold.numerator
        )

    stack = [
        (node, np.arange(len(probes)), np.zeros(len(probes), np.int64)) for node in trie
    ]
    while stack:
        node, active, overlap = stack.pop()
        hits = probe_index.table(node.edge, active)
        has_disallowed_first = (
            (overlap == 0)
            & hits.any(axis=0)
            & ~allowed_first_mask[node.edge[hits.argmax(axis=0)]]
        )
        overlap = overlap + sets.lengths[node.edge] @ hits
        max_overlap = overlap + np.minimum(
            node.longest_rest, probe_index.rest_after(node.edge[-1], active)
        )
        is_candidate = ~has_disallowed_first & meets_threshold(
            max_overlap, probe_sizes[active] + node.smallest_set
        )
        active, overlap = active[is_candidate], overlap[is_candidate]
        if active.size:
            for set_id in node.ends:
                yield set_id, probes[
                    active[
                        meets_threshold(
                            overlap, probe_sizes[active] + sets.sizes[set_id]
                        )
                    ]
                ]
            stack += [(child, active, overlap) for child in node.children]


class _ProbeIndex:
    """An index of the elements in each probe and the number of its shingles after any given element."""

    def __init__(self, sets: OrderedSets, probes: np.ndarray) -> None:
        counts = [len(sets.paths[probe]) for probe in probes]
        ranks = np.concatenate([sets.paths[probe] for probe in probes])
        probe_indices = np.repeat(np.arange(len(probes)), counts)
        self._has = np.zeros((len(sets.lengths), len(probes)), bool)
        self._has[ranks, probe_indices] = True
        self._places = probe_indices * len(self._has) + ranks
        self._passed = np.append(0, np.cumsum(sets.lengths[ranks]))
        self._passed_at_end = self._passed[np.cumsum(counts)]

    def table(self, ranks: np.ndarray, active: np.ndarray) -> np.ndarray:
        return self._has[ranks][:, active]

    def rest_after(self, rank: int, active: np.ndarray) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._places, active * len(self._has) + rank, side="right"
        )
        return self._passed_at_end[active] - self._passed[suffix_starts]


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return left[: mismatches[0] if mismatches.size else length]
