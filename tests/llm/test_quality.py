"""Tests for the linear-chain conditional random field (CRF) and CRF-based quality scoring."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_corpus,
    labels,
    corpus_from_texts,
    make_edge_case_corpus,
    make_text,
    words,
)
from tests.rows import values
from tripflow.llm.chain_crf import ChainCRF
from tripflow.llm.quality import drop_low_quality, fit_quality, score_quality


def good_line(seed) -> str:
    return f"{make_text(25, seed).capitalize()}."


def bad_line(seed) -> str:
    """Generate a low-quality line: pipe-delimited words, uppercase exclamations or repeated words."""
    line_words = words(25, seed)
    return (
        " | ".join(line_words),
        "!! ".join(line_words).upper(),
        " ".join(line_words[:2] * 12),
    )[seed[0] % 3]


def document(doc_id: int) -> str:
    return "\n".join(
        (bad_line if doc_id % 4 == 0 else good_line)((doc_id, line_index))
        for line_index in range(1 + doc_id % 5)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, ((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)))
    return fit_quality(corpus_from_texts(spark, map(document, range(300))), labels_df)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5])
    crf = ChainCRF(rng.normal(size=2), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 2))
    label_sequences = np.array(list(product((0, 1), repeat=9)))
    transition_counts = np.zeros((len(label_sequences), 2, 2))
    for index, sequence in enumerate(label_sequences):
        for chain in np.split(sequence, [3, 4]):
            for transition in pairwise(chain):
                transition_counts[index][transition] += 1
    weights = np.exp(
        label_sequences @ features @ crf.weights
        + (transition_counts * crf.transitions).sum(axis=(1, 2))
    )

    posterior = crf.posterior(features, lengths)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals == pytest.approx(
        np.average(label_sequences, axis=0, weights=weights)
    )
    assert posterior.transitions == pytest.approx(
        np.average(transition_counts, axis=0, weights=weights)
    )


def test_drops_low_quality_held_out_documents(spark, model):
    held_out_df = make_corpus(
        spark, ((doc_id, document(doc_id)) for doc_id in range(200, 300))
    )
    assert values(drop_low_quality(held_out_df, model), "doc_id") == [
        doc_id for doc_id in range(200, 300) if doc_id % 4
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        good_line(1),
        good_line(2),
        good_line(3),
        bad_line((0, 0)),
        bad_line((1, 0)),
        bad_line((0, 1)),
    ]
    [row] = collect_by_doc_id(
        score_quality(corpus_from_texts(spark, ["\r\n\n".join(lines)]), model)
    ).values()
    assert [score > 0.5 for score in row["line_scores"]] == [True] * 3 + [False] * 3
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=list(map(len, lines)))
    )


def test_line_score_depends_on_adjacent_lines(spark, model):
    texts = [
        f"{context_line}\nSee also: page 7\n{context_line}"
        for context_line in (good_line(1), bad_line((0, 0)))
    ]
    good_context_row, bad_context_row = values(
        score_quality(corpus_from_texts(spark, texts), model),
        "doc_id",
        "line_scores[1]",
    )
    assert good_context_row[1] > bad_context_row[1]


def test_scores_long_document_without_truncation(spark, model):
    good, bad = good_line(1), bad_line((0, 0))
    text = "\n".join([good] * 15_000 + [bad] * 15_000)
    [(line_count, score)] = values(
        score_quality(corpus_from_texts(spark, [text]), model),
        "size(line_scores)",
        "score",
    )
    assert (line_count, score) == (
        30_000,
        pytest.approx(len(good) / len(good + bad), abs=0.01),
    )


def test_handles_edge_case_rows_and_labels(spark):
    documents_df = make_edge_case_corpus(spark)
    labels_df = labels(
        spark, [(1, 0), (2, None), (None, 1), (4, 1), (5, 0), (6, 1), (6, 0), (7, 1)]
    )
    fitted_model = fit_quality(documents_df, labels_df)
    scores = values(score_quality(documents_df, fitted_model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1, 2, 3)] == [0, 0, 0]

    filtered_df = drop_low_quality(documents_df, fitted_model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, score in scores if score >= 0.3
    ]


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = make_corpus(spark, [])
    fitted_model = fit_quality(empty_df, labels(spark, []))
    assert values(
        score_quality(corpus_from_texts(spark, ["Some text.\n###"]), fitted_model),
        "score",
    ) == [0.5]
    assert drop_low_quality(empty_df, fitted_model).isEmpty()
