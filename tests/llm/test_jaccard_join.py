"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    corpus_from_texts,
    make_edge_case_corpus,
    make_text,
    words,
)
from tests.rows import values
from tripflow.llm.jaccard_join import (
    JoinSettings,
    drop_similar_documents,
    find_similar_documents,
)
from tripflow.llm.prefix_tree import OrderedSets, build_trie, find_similar_sets

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, length: int) -> set[tuple]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return (
        {
            tuple(tokens[pos : pos + length])
            for pos in range(max(len(tokens) - length, 0) + 1)
        }
        if tokens
        else set()
    )


def brute_force_join(texts: list[str | None], settings: JoinSettings) -> list[tuple]:
    sets = [shingles(text, settings.shingle_words) for text in texts]
    components, link_counts = list(range(len(sets))), [0] * len(sets)
    for left, right in combinations(range(len(sets)), 2):
        if sets[left] and len(sets[left] & sets[right]) >= settings.threshold * len(
            sets[left] | sets[right]
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            low, high = sorted((components[left], components[right]))
            components = [
                low if component == high else component for component in components
            ]
    return list(zip(range(len(sets)), map(len, sets), components, link_counts))


def run_jaccard_join(spark, texts, settings) -> list[tuple]:
    result_df = find_similar_documents(corpus_from_texts(spark, texts), settings)
    return values(result_df, "doc_id", "n_shingles", "component_id", "n_links")


def make_near_duplicate_texts() -> list[str | None]:
    """Generate edited copies above and below the threshold, a long chain, a shared passage and short edge cases."""
    rng, texts = random.Random(1), []
    for cluster, size in enumerate((2, 3, 12, 90)):
        for member in range(size):
            edited = words(100, cluster)
            for edit in range(rng.randint(0, 4)):
                pos = rng.randrange(len(edited))
                edited[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 2), (edit, member % 5)
                )
            texts.append(" ".join(edited))
    chain = words(300, "chain")
    texts += [" ".join(chain[start : start + 46]) for start in range(0, 240, 6)]
    texts += [
        " ".join(words(50, "passage") + words(suffix_length, suffix_length))
        for suffix_length in range(20)
    ]
    texts += [
        None,
        "",
        " ",
        "A b",
        "a\tB\n",
        "a b c",
        "É b",
        "é b",
        "a\xa0b",
        "x x x x x",
        "x x x x x x",
        "x x x x",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(block_sets=7),
        JoinSettings(Fraction(2, 5), 2, block_runs=300),
    ],
    ids=["default", "many tiles", "loose"],
)
def test_components_and_links_match_brute_force(spark, settings):
    texts = make_near_duplicate_texts()
    assert run_jaccard_join(spark, texts, settings) == brute_force_join(texts, settings)


def test_templated_pages_link_directly_or_transitively(spark):
    suffix_lengths = {"close": 2, "apart": 8, "bridged": 8}
    texts = [
        f"{make_text(44, name)} {make_text(length, (name, page))}"
        for name, length in suffix_lengths.items()
        for page in range(3)
    ]
    texts += [texts[0], texts[3], texts[6], make_text(44, "bridged")]
    actual = run_jaccard_join(spark, texts, JoinSettings())
    assert actual == brute_force_join(texts, JoinSettings())
    assert [component for _, _, component, _ in actual] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        6,
        0,
        3,
        6,
        6,
    ]


def test_large_template_cluster_avoids_quadratic_work(spark):
    pages_df = spark.range(100_000).selectExpr(
        "id AS doc_id", f"'{make_text(15, 'template')} ' || id AS text"
    )
    counts_df = (
        find_similar_documents(pages_df).groupBy("component_id", "n_links").count()
    )
    assert values(counts_df, *counts_df.columns) == [(0, 99_999, 100_000)]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_text(44, "at"),
        make_text(34, "at"),
        make_text(44, "below"),
        make_text(33, "below"),
    ]
    assert run_jaccard_join(spark, texts, JoinSettings()) == [
        (0, 40, 0, 1),
        (1, 30, 0, 1),
        (2, 40, 2, 0),
        (3, 29, 3, 0),
    ]


@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=12),
    st.fractions(Fraction(1, 9), 1, max_denominator=9),
)
def test_trie_traversal_does_not_prune_similar_pairs(members, threshold):
    lengths = np.arange(1, 9)
    paths = [np.array(sorted(member)) for member in members]
    sets = OrderedSets(
        paths, np.array([lengths[path].sum() for path in paths]), lengths
    )
    set_ids = range(len(paths))
    matches = find_similar_sets(
        sets, build_trie(sets, set_ids), np.array(set_ids), np.ones(8, bool), threshold
    )

    def sum_weights(ranks):
        return sum(rank + 1 for rank in ranks)

    assert {(member, probe) for member, probes in matches for probe in probes} == {
        (left, right)
        for left in set_ids
        for right in set_ids
        if sum_weights(members[left] & members[right])
        >= threshold * sum_weights(members[left] | members[right])
    }


def test_handles_edge_case_rows(spark):
    actual = values(
        find_similar_documents(make_edge_case_corpus(spark)),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )
    expected = [
        (doc_id, len(shingles(text, 5)), doc_id, int(doc_id == 6))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_dedup_keeps_smallest_id_per_component(spark):
    documents = make_edge_case_corpus(spark)
    near_dup_exprs = ("doc_id + 100", "text || ' more'", "* EXCEPT (doc_id, text)")
    deduped_df = drop_similar_documents(
        documents.union(
            documents.filter("doc_id IN (4, 7)").selectExpr(*near_dup_exprs)
        )
    )
    assert deduped_df.dtypes == documents.dtypes
    assert values(deduped_df, "doc_id") == [-8, 1, 2, 3, 4, 5, 6, 7, 7, None]


def test_dedup_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    ids = {"a": (1, 1, 2), "b": (1, None, 3), "c": (None, None, None)}
    rows = [
        (doc_id, f"{name} {make_text(50, name)} {i}")
        for name in ids
        for i, doc_id in enumerate(ids[name])
    ]
    assert values(
        drop_similar_documents(make_corpus(spark, rows)), "left(text, 1)", "doc_id"
    ) == [("a", 1), ("b", 1), ("c", None)]


def test_handles_empty_input(spark):
    assert drop_similar_documents(make_corpus(spark, [])).isEmpty()
