"""Tests for compact windows and passage-level deduplication."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_corpus,
    corpus_from_texts,
    make_text,
    with_conflicting_columns,
    words,
)
from tests.rows import values
from tests.stages import collect_stages
from tripflow.llm.compact_windows import (
    TokenSequences,
    count_common_tokens,
    hash_factor,
    join_intervals,
    shared_token_mask,
)
from tripflow.llm.passages import (
    PassageSettings,
    _pack_word_hashes,
    _verified,
    _verify_candidates,
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tripflow.llm.shingles import combine_hashes

TOKENS = st.lists(st.integers(0, 5), max_size=30)


@given(st.lists(TOKENS, min_size=1, max_size=4), st.integers(1, 8))
def test_each_passage_maps_to_one_window_with_its_minhash_signature(texts, width):
    sequences = TokenSequences([np.array(tokens, np.uint64) for tokens in texts])
    windows = join_intervals([sequences.compact_windows(i, width) for i in (0, 1)])
    actual = [
        (start, signature)
        for signature, first, last, _ in zip(*windows)
        for start in range(first, last + 1)
    ]

    def compute_signature(passage):
        min_hashes = [
            combine_hashes([passage[[(passage * hash_factor(i)).argmin()]]], i)
            for i in (0, 1)
        ]
        return combine_hashes(min_hashes)[0]

    starts = [
        start
        for begin, end in zip(sequences.starts, sequences.ends)
        for start in range(begin, end - width + 1)
    ]
    assert actual == [
        (start, compute_signature(sequences.tokens[start : start + width]))
        for start in starts
    ]


def test_window_count_is_bounded_for_distinct_and_identical_tokens():
    for tokens in (np.arange(200_000, dtype=np.uint64), np.zeros(200_000, np.uint64)):
        assert (
            len(TokenSequences([tokens]).compact_windows(0, 46).first)
            < 3 * len(tokens) / 46
        )


@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4)), max_size=30),
    st.integers(1, 8),
)
def test_common_token_counts_match_multiset_intersection(pairs, width):
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    shared = [
        Counter(left[pos : pos + width]) & Counter(right[pos : pos + width])
        for pos in range(len(left) - width + 1)
    ]
    actual = count_common_tokens(
        left, right, shared_token_mask(left, right, width), width
    )
    assert actual.tolist() == [counts.total() for counts in shared]


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    passage = words(80, "passage")
    edited = [*passage[:30], "changed", *passage[31:60], "inserted", *passage[60:]]
    variants = [
        passage,
        passage,
        [word.upper() for word in passage],
        edited,
        passage[:35],
        [],
    ]
    texts = [
        f"{make_text(20, (n, 0))}\n{' '.join(variant)}  {make_text(30, (n, 1))}"
        for n, variant in enumerate(variants)
    ]
    actual = collect_by_doc_id(
        remove_duplicate_passages(corpus_from_texts(spark, texts))
    )

    assert [
        (row["repeated_words"], row["removed_words"])
        for _, row in sorted(actual.items())
    ] == [
        (80, 0),
        (80, 80),
        (80, 80),
        (81, 81),
        (0, 0),
        (0, 0),
    ]
    assert actual[0]["passages"] == [{"start": 20, "end": 100, "removed": False}]
    assert actual[1]["text"] == f"{make_text(20, (1, 0))}\n{make_text(30, (1, 1))}"
    assert [actual[doc_id]["text"] for doc_id in (0, 4, 5)] == [
        texts[doc_id] for doc_id in (0, 4, 5)
    ]


def test_earlier_fragments_do_not_mask_exact_duplicates(spark):
    """Each passage signature is likely to occur first in a fragment that is too short to qualify as a match."""
    passages = [words(50, n) for n in range(20)]
    fragments = [
        " ".join(passages[n][pos : pos + 43] + words(9, (n, pos)))
        for n in range(20)
        for pos in range(8)
    ]
    full_texts = [" ".join(passage) for passage in passages]
    actual = collect_by_doc_id(
        remove_duplicate_passages(
            corpus_from_texts(spark, [*fragments, *full_texts, *full_texts])
        )
    )
    assert [actual[len(fragments) + 20 + n]["removed_words"] for n in range(20)] == [
        50
    ] * 20


def test_finds_all_exact_duplicates_without_false_positives(spark):
    rng, pool = random.Random(2), words(1500, "pool")
    texts = []
    for n in range(60):
        spans = [(rng.randrange(1400), rng.randint(10, 90)) for _ in range(3)]
        texts.append(
            [
                word
                for pos, size in spans
                for word in pool[pos : pos + size] + words(n % 9, (n, pos))
            ]
        )
    duplicates = values(
        find_duplicate_passages(corpus_from_texts(spark, map(" ".join, texts))),
        "doc_id",
        "start",
        "end",
        "source_id",
        "source_start",
        "source_end",
    )

    covered = {
        (doc_id, word_index)
        for doc_id, start, end, *_ in duplicates
        for word_index in range(start, end)
    }
    first_doc_ids, expected = {}, set()
    for doc_id, text in enumerate(texts):
        for pos in range(len(text) - 49):
            if first_doc_ids.setdefault(tuple(text[pos : pos + 50]), doc_id) < doc_id:
                expected |= {
                    (doc_id, word_index) for word_index in range(pos, pos + 50)
                }
    assert expected and expected <= covered

    def count_shingles(doc_id, start, end):
        return Counter(
            tuple(texts[doc_id][pos : pos + 5]) for pos in range(start, end - 4)
        )

    for match in duplicates:
        assert (
            match[3] < match[0]
            and (count_shingles(*match[:3]) & count_shingles(*match[3:])).total() >= 40
        )


def test_recall_is_high_near_similarity_threshold(spark):
    passages = [words(50, n) for n in range(200)]
    edited = [[*passage[:25], "changed", *passage[26:]] for passage in passages]
    assert (
        len(
            set(
                values(
                    find_duplicate_passages(
                        corpus_from_texts(spark, map(" ".join, passages + edited))
                    ),
                    "doc_id",
                )
            )
        )
        >= 190
    )


def test_frequent_lines_do_not_mask_near_duplicates(spark):
    lines = [words(40, ("line", n)) for n in range(100)]
    earlier = [
        line + words(10, (n, copy))
        for n, line in enumerate(lines)
        for copy in range(20)
    ]
    passages = [line + words(10, ("rest", n)) for n, line in enumerate(lines)]
    edited = [[*passage[:40], "changed", *passage[41:]] for passage in passages]
    documents = corpus_from_texts(spark, map(" ".join, earlier + passages + edited))

    baseline_pairs = set(
        values(
            find_duplicate_passages(documents.filter(f"doc_id >= {len(earlier)}")),
            "doc_id",
            "source_id",
        )
    )
    full_corpus_pairs = set(
        values(find_duplicate_passages(documents), "doc_id", "source_id")
    )
    assert len(baseline_pairs & full_corpus_pairs) == len(baseline_pairs) >= 95


def test_candidate_sources_are_verified_until_exhausted(spark):
    """Each shingle of the passage occurs in 150 earlier documents whose overlap is too short to match."""
    passage = words(50, "passage")
    fragments = [
        words(9, (n, 0)) + part + words(9, (n, 1))
        for n in range(150)
        for part in (passage[:40], passage[10:])
    ]
    edited = [*passage[:25], "changed", *passage[26:]]
    duplicates_df = find_duplicate_passages(
        corpus_from_texts(spark, map(" ".join, [*fragments, passage, edited]))
    )
    assert set(
        values(duplicates_df.filter("doc_id >= 300"), "doc_id", "source_id")
    ) == {(301, 300)}


@pytest.fixture
def trials(monkeypatch) -> list[int]:
    """Record the number of candidates in each verification pass."""
    counts = []

    def count_and_verify(candidates_df, *args):
        counts.append(candidates_df.count())
        return _verified(candidates_df, *args)

    monkeypatch.setattr("tripflow.llm.passages._verified", count_and_verify)
    return counts


def test_frequent_lines_and_short_word_runs_avoid_pairwise_verification(spark, trials):
    # All texts are synthetic; the repeated-word runs simulate spam.
    lines = [
        words(30, ("head", head)) + words(30, ("tail", tail))
        for head in range(12)
        for tail in range(12)
    ]
    runs = [
        words(10, (n, 0)) + ["buy"] * size + words(10, (n, 1))
        for n, size in enumerate([*range(30, 43), 70, 60])
    ]
    actual = collect_by_doc_id(
        remove_duplicate_passages(corpus_from_texts(spark, map(" ".join, lines + runs)))
    )

    removed = {
        doc_id: row["removed_words"]
        for doc_id, row in actual.items()
        if row["removed_words"]
    }
    assert removed == {len(actual) - 1: 60}
    assert sum(trials[1:]) < len(actual)


def test_duplicate_can_be_the_only_source_of_a_later_duplicate(spark):
    original = words(50, "passage")
    edited_once = [*original[:15], "changed", *original[16:]]
    edited_twice = [*edited_once[:35], "altered", *edited_once[36:]]
    duplicates_df = find_duplicate_passages(
        corpus_from_texts(spark, map(" ".join, [original, edited_once, edited_twice]))
    )
    assert set(values(duplicates_df, "doc_id", "source_id")) == {(1, 0), (2, 1)}


def test_exact_duplicate_is_fully_removed_despite_earlier_near_duplicate(spark):
    passages = [words(50, n) for n in range(20)]
    similar = [passage[:49] + ["changed"] for passage in passages]
    actual = collect_by_doc_id(
        remove_duplicate_passages(
            corpus_from_texts(spark, map(" ".join, similar + passages + passages))
        )
    )
    assert [actual[40 + n]["removed_words"] for n in range(20)] == [50] * 20


def test_windows_and_shingles_are_shuffled_in_batches(spark):
    texts = [make_text(5000, n % 20) for n in range(40)]
    documents = corpus_from_texts(spark, texts)
    actual = {}
    stages = collect_stages(
        spark,
        lambda: actual.update(collect_by_doc_id(remove_duplicate_passages(documents))),
    )
    assert [actual[doc_id]["removed_words"] for doc_id in range(40)] == [0] * 20 + [
        5000
    ] * 20
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 40 * 5000 / 20


def test_match_boundaries_are_independent_of_adjacent_candidates():
    passage = words(60, "passage")
    line = words(5, "line")

    def verify_batch(*candidates):
        sides = (
            [" ".join(text).encode() for text in side] for side in zip(*candidates)
        )
        later, earlier = (_pack_word_hashes(texts)["words"] for texts in sides)
        zero_columns = dict.fromkeys(
            ("text_key", "source_id", "source_key", "start", "shift"), [0] * len(later)
        )
        batch = pa.record_batch(
            zero_columns
            | {"doc_id": range(len(later)), "later": later, "earlier": earlier}
        )
        return [
            row
            for columns in _verify_candidates(batch, PassageSettings())
            for row in pa.table(columns).to_pylist()
        ]

    candidate = (passage + line, passage + words(5, "other"))
    neighbour = (words(60, "own"), line + words(55, "rest"))
    assert [row["shared_end"] for row in verify_batch(candidate)] == [60]
    assert verify_batch(candidate, neighbour) == verify_batch(candidate)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, f"{LONG_TEXT} more"),
        (0, EDGE_CASE_DOCUMENTS[8][1]),
        (11, EDGE_CASE_DOCUMENTS[9][1]),
    ]
    actual = (
        remove_duplicate_passages(with_conflicting_columns(make_corpus(spark, rows)))
        .toArrow()
        .to_pylist()
    )
    changed = sorted(
        (row["doc_id"], row["removed_words"], row["text"])
        for row in actual
        if row["removed_words"]
    )
    assert changed == [(7, 60, ""), (10, 400_000, "more")]
    unchanged = Counter(row["text"] for row in actual if not row["removed_words"])
    assert unchanged.total() == len(rows) - 2 and unchanged <= Counter(
        row[1] or "" for row in rows
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(make_corpus(spark, [])).isEmpty()
