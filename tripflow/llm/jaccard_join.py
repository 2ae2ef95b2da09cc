"""Jaccard similarity self-join of documents on word shingles, implemented as a distributed prefix-tree join.

1. Deduplicate identical shingle sets and prune sets that provably have no match.
2. Sort the remaining sets' shingles in a global order, rarest first. Sets of equal size that differ only in unique
   shingles, such as pages from the same template, have the same matches and are collapsed into one profile.
3. Assign each profile to the groups of its prefix shingles that could yield a match. Split large groups into tiles.
4. In each tile, build a trie from one block of profiles and probe it with another. Emit link counts and
   a spanning forest instead of the matching pairs.

There are no false negatives. Shingles and sets are identified by 64-bit hashes, which are assumed not to collide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tripflow.functions.expressions import named_columns
from tripflow.llm.corpus import (
    resolve_duplicates,
    select_keyed_texts,
    split_by_candidate_keys,
)
from tripflow.llm.prefix_tree import OrderedSets, build_trie, find_similar_sets
from tripflow.llm.shingles import shingle_set
from tripflow.llm.workers import Columns, annotate_texts, to_list_array, map_tiles
from tripflow.operators.graphs import connected_components
from tripflow.operators.groups import join_by_group, with_group_aggregates
from tripflow.session import materialise


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and average block sizes for tiling. Block sizes don't affect the result."""

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    block_sets: int = 512
    block_runs: int = 100_000

    def __post_init__(self) -> None:
        if not (isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1):
            raise ValueError(
                "The threshold must be a Fraction above 0 and at most 1, so that ties are exact."
            )


def find_similar_documents(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity at or above the threshold.

    Each input row yields ``doc_id``, ``text_key``, ``n_shingles``, ``n_links`` (the number of other rows it matches)
    and ``component_id`` (the smallest id in its connected component, null only if all of those ids are null).
    ``component_key`` distinguishes linked components even when ids are null or duplicated.
    A text shorter than a shingle counts as one shingle. A text without words has no shingles and matches nothing,
    not even its exact duplicates.
    """
    texts = select_keyed_texts(documents)
    doc_sets = materialise(
        _with_shingle_sets(texts, settings, listed=Fraction(0)).drop("shingles")
    )
    by_set = doc_sets.filter("n_shingles > 0").groupBy("set_id")
    sets = materialise(
        by_set.agg(
            *named_columns(
                size="max(n_shingles)", first_id="min(doc_id)", copies="count(*)"
            )
        )
    )

    candidates = materialise(_apply_prefix_filter(texts, sets, settings))
    runs = materialise(_build_ordered_runs(texts, candidates, settings))
    linked_sets = materialise(
        _find_linked_sets(
            materialise(_with_profiles(runs, settings.threshold)), settings
        )
    )
    components = with_group_aggregates(
        linked_sets, ["root"], smallest_id="min(first_id)"
    ).drop("first_id")
    return join_by_group(
        doc_sets, sets.join(components, "set_id", "left"), ["set_id"], "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(smallest_id, first_id, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(root, set_id) AS component_key",
    )


def drop_similar_documents(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Drop near-duplicates, keeping the full row with the smallest id in each ``find_similar_documents`` component."""
    duplicates = materialise(
        find_similar_documents(documents, settings).filter("n_links > 0")
    )
    sort_key = "struct(doc_id IS NULL AS lacks_id, doc_id, text_key)"
    ranked = with_group_aggregates(
        duplicates, ["component_key"], first=f"min({sort_key})"
    )
    return resolve_duplicates(documents, ranked, f"{sort_key} <=> first")


def _with_shingle_sets(
    texts: DataFrame, settings: JoinSettings, listed: Fraction
) -> DataFrame:
    """Add each text's ``set_id``, ``n_shingles`` and the first ``listed`` fraction of its ``shingles`` in hash order."""

    def shingle_batch(texts: list[bytes]) -> Columns:
        sets = [shingle_set(text, settings.shingle_words) for text in texts]
        return {
            "set_id": np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(
                np.int64
            ),
            "n_shingles": list(map(len, sets)),
            "shingles": to_list_array(
                [shingles[: math.ceil(listed * len(shingles))] for shingles in sets]
            ),
        }

    return annotate_texts(
        texts, shingle_batch, "set_id bigint, n_shingles bigint, shingles array<bigint>"
    )


def _apply_prefix_filter(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune sets with an extended prefix filter in hash order. Sets that have a match always pass.

    Matching sets overlap in at least ``threshold`` of the larger set. At most ``1 - prefix_fraction`` of that set
    can be shared yet missing from either prefix, so the rest of the overlap must appear in both prefixes.
    Hashes are truncated to reduce shuffle size, which can only add false positives.
    """
    prefix_fraction = min(2 * (1 - settings.threshold), Fraction(1))
    min_overlap = settings.threshold + prefix_fraction - 1
    unshared_counts = (
        _with_shingle_sets(texts.select("text"), settings, prefix_fraction)
        .selectExpr("set_id", "explode(shingles) AS shingle")
        .groupBy(*named_columns(shortened="shiftrightunsigned(shingle << 16, 16)"))
        .agg(*named_columns(set_id="min(set_id)", last_set="max(set_id)"))
        .filter("set_id = last_set")
        .groupBy("set_id")
        .agg(*named_columns(unshared="count(*)"))
    )
    overlap = f"(ceil(size * {prefix_fraction.numerator} / {prefix_fraction.denominator}) - coalesce(unshared, 0))"
    has_min_overlap = (
        f"{overlap} * {min_overlap.denominator} >= size * {min_overlap.numerator}"
    )
    return (
        sets.join(unshared_counts, "set_id", "left")
        .filter(has_min_overlap)
        .drop("unshared")
    )


def _build_ordered_runs(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per set and run of shared shingles, with its ``length`` and inclusive suffix length ``rest``.

    Shingles are sorted by ``frequency`` across sets, then by ``holders``, a hash of their posting list. Shingles with
    the same posting list are therefore adjacent in every set and form a run. Its ``anchor`` is the smallest set id
    in that list.
    """
    candidate_texts, _ = split_by_candidate_keys(
        texts, sets.selectExpr("first_id AS doc_id"), "doc_id"
    )
    shingled = _with_shingle_sets(
        candidate_texts.select("text"), settings, listed=Fraction(1)
    ).dropDuplicates(["set_id"])
    candidate_sets = materialise(shingled.join(sets, "set_id", "left_semi"))
    postings = candidate_sets.selectExpr("set_id", "explode(shingles) AS shingle")
    posting_aggs = named_columns(
        frequency="count(*)", holders="bit_xor(set_id)", anchor="min(set_id)"
    )
    shared_shingles = materialise(
        postings.groupBy("shingle").agg(*posting_aggs).filter("frequency > 1")
    )

    suffix_len = "sum(length) OVER (PARTITION BY set_id ORDER BY frequency DESC, holders DESC ROWS UNBOUNDED PRECEDING)"
    return (
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "frequency", "holders", "anchor")
        .agg(*named_columns(length="count(*)"))
        .join(sets, "set_id")
        .selectExpr("*", f"{suffix_len} AS rest")
    )


def _prefix_group_memberships(runs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``set_id`` and ``anchor`` of every run that could be the first shared run of a matching pair.

    From that run on, each set's suffix must hold at least ``threshold`` of its shingles, and more for the smaller set.
    Matching sets are also close in size, so assigning each to its own size bucket and the next puts them in a common
    bucket. Runs are grouped by anchor so that a set is shuffled once per near-duplicate cluster, not once per shingle.
    """

    def has_min_suffix(fraction: Fraction) -> str:
        return f"rest * {fraction.denominator} >= size * {fraction.numerator}"

    size_class = f"floor(log({1.01 / threshold}D, size))"
    prefixes = runs.filter(has_min_suffix(threshold)).selectExpr(
        "set_id",
        "anchor",
        "holders",
        f"{has_min_suffix(2 * threshold / (1 + threshold))} AS may_be_smaller",
        f"explode(array({size_class}, {size_class} + 1)) AS size_class",
    )
    has_candidate_pair = "count(*) > 1 AND any(may_be_smaller)"
    memberships = with_group_aggregates(
        prefixes, ["holders", "size_class"], having="met", met=has_candidate_pair
    )
    return memberships.select("set_id", "anchor")


def _with_profiles(runs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per candidate set with its ``runs``, its groups' ``anchors`` and its ``profile`` hash."""
    sorted_runs = "sort_array(collect_list(struct(frequency, holders, anchor, length)))"
    sets = runs.groupBy("set_id", "size", "first_id", "copies").agg(
        *named_columns(runs=sorted_runs, shared="sum(length)")
    )
    anchors = (
        _prefix_group_memberships(runs, threshold)
        .groupBy("set_id")
        .agg(*named_columns(anchors="collect_set(anchor)"))
    )
    return sets.join(anchors, "set_id").selectExpr(
        "*", "xxhash64(size, runs) AS profile"
    )


def _find_linked_sets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked set with its number of ``links`` to documents in other sets and its component ``root``."""
    profile_aggs = named_columns(
        size="first(size)", runs="first(runs)", anchors="first(anchors)"
    )
    profiles = materialise(
        sets.groupBy("profile").agg(
            *profile_aggs, *named_columns(documents="sum(copies)")
        )
    )
    tile_links = materialise(_join_tiles(profiles, settings))
    roots = connected_components(
        tile_links.selectExpr("profile AS source", "root AS target")
    )

    threshold = settings.threshold
    matches_own_profile = f"shared * {threshold.denominator} >= (2 * size - shared) * {threshold.numerator}"
    link_count = (
        f"coalesce(links, 0) + IF({matches_own_profile}, documents - copies, 0)"
    )
    profile_stats = (
        profiles.select("profile", "documents")
        .join(
            tile_links.groupBy("profile").agg(*named_columns(links="sum(links)")),
            "profile",
            "left",
        )
        .join(roots.withColumnRenamed("node", "profile"), "profile", "left")
    )
    return (
        join_by_group(sets, profile_stats, ["profile"])
        .selectExpr(
            "set_id",
            "first_id",
            f"{link_count} AS links",
            "coalesce(component, profile) AS root",
        )
        .filter("links > 0")
    )


def _join_tiles(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per tile and linked ``profile``, with its document ``links`` and tile-local component ``root``."""
    exploded = profiles.selectExpr("* EXCEPT (anchors)", "explode(anchors) AS anchor")
    n_blocks = f"int(ceil(greatest(count(*) / {settings.block_sets}, sum(size(runs)) / {settings.block_runs})))"
    members = with_group_aggregates(
        exploded, ["anchor"], having="members > 1", members="count(*)", blocks=n_blocks
    )
    tiles = members.selectExpr(
        "*",
        "int(pmod(profile, blocks)) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    ).selectExpr(
        "* EXCEPT (members, blocks, other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    join_tile = partial(_join_tile, threshold=settings.threshold)
    return map_tiles(
        tiles,
        ["anchor", "low", "high"],
        join_tile,
        "profile bigint, links bigint, root bigint",
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    """Join a tile's low and high blocks. Each pair is counted only in the group of its first shared run."""
    profiles, doc_counts, blocks = (
        tile[name].to_numpy() for name in ("profile", "documents", "block")
    )
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    links = np.zeros(len(tile), np.int64)
    roots = profiles.copy()
    if (probes := np.flatnonzero(blocks == high)).size:
        sets, anchors = _rank_runs(tile)
        trie = build_trie(sets, np.flatnonzero(blocks == low).tolist())
        for probe, similar in find_similar_sets(
            sets, trie, probes, anchors == anchor, threshold
        ):
            matches = similar[similar > probe] if low == high else similar
            links[probe] += doc_counts[matches].sum()
            links[matches] += doc_counts[probe]
            roots_to_merge = np.append(roots[matches], roots[probe])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return {
        "profile": profiles[links > 0],
        "links": links[links > 0],
        "root": roots[links > 0],
    }


def _rank_runs(tile: pa.Table) -> tuple[OrderedSets, np.ndarray]:
    """Return the tile's sets with their runs dense-ranked in the global order, and the anchor of each rank."""
    run_lists = tile["runs"].combine_chunks()
    frequency, posting_hash, anchor, length = (
        column.to_numpy() for column in run_lists.flatten().flatten()
    )
    order = np.lexsort((posting_hash, frequency))
    is_new_run = np.append(
        True, (np.diff(posting_hash[order]) != 0) | (np.diff(frequency[order]) != 0)
    )
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(is_new_run) - 1
    paths = np.split(ranks, np.cumsum(run_lists.value_lengths().to_numpy())[:-1])
    return (
        OrderedSets(paths, tile["size"].to_numpy(), length[order[is_new_run]]),
        anchor[order[is_new_run]],
    )
