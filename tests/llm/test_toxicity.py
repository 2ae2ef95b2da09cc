"""Tests for fuzzy lexicon matching and toxicity scoring. All abusive examples are synthetic."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    LONG_TEXT,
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
from tripflow.llm.levenshtein import LexiconTrie, allowed_edits
from tripflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

WORDS = st.sets(st.text("abé", min_size=1, max_size=11), max_size=12)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@given(WORDS, WORDS)
def test_trie_matches_exactly_the_words_within_allowed_edit_distance(terms, candidates):
    candidates = candidates | {term[1:] + "a" for term in terms}
    distances = [
        (word, term, edit_distance(word, term)) for word in candidates for term in terms
    ]
    expected = sorted(
        match for match in distances if match[2] <= allowed_edits(match[1])
    )
    assert sorted(LexiconTrie(terms).matches(candidates)) == expected


def test_longest_term_matches_with_two_insertions():
    assert [
        match.edits for match in LexiconTrie(["a" * 29]).matches(["a" * 31, "a" * 32])
    ] == [2]


def test_misspelled_abuse_scores_high_and_quoted_abuse_scores_low(spark):
    cases = {
        "You are an idiot.": ("idiot", 0, "aimed", True),
        "What an imbecille.": ("imbecile", 1, "plain", True),
        "İİ shut up, you M0R0N!!": ("moron", 0, "aimed", True),
        "you stup*d thing": ("stupid", 1, "aimed", True),
        'The post read "you are an idiot" and was removed.': (
            "idiot",
            0,
            "quoted",
            False,
        ),
        "> you moron\nPlease keep it civil.": ("moron", 0, "quoted", False),
        "He called the referee a moron.": ("moron", 0, "reported", False),
        "You are not stupid.": ("stupid", 0, "denied", False),
        "So she said. Idiot.": ("idiot", 0, "plain", True),
    }
    rows_by_id = collect_by_doc_id(score_toxicity(corpus_from_texts(spark, cases)))
    hits = [(row["hits"][0], row["score"]) for _, row in sorted(rows_by_id.items())]
    assert [
        (hit["term"], hit["edits"], hit["context"], score >= 0.5) for hit, score in hits
    ] == list(cases.values())
    assert list(cases)[2][hits[2][0]["start"] : hits[2][0]["end"]] == "M0R0N"


def test_learns_unknown_language_terms_without_flagging_similar_benign_words(spark):
    rng = random.Random(3)
    insults = ["quorxath", "wyrchelm", "jaxxuroh", "hexcluwy"]

    def make_document(doc_id):
        extra_words = (
            rng.sample(insults, 2)
            if doc_id % 4 == 0
            else ["quorxaty"] * (doc_id % 3 == 0)
        )
        return " ".join(
            rng.sample(words(80, doc_id) + extra_words, 80 + len(extra_words))
        )

    documents_df = corpus_from_texts(spark, map(make_document, range(400)))
    model = fit_toxicity(
        documents_df,
        labels(spark, ((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300))),
    )
    held_out_df = score_toxicity(documents_df.filter("doc_id >= 300"), model)
    assert values(held_out_df.filter("score >= 0.5"), "doc_id") == list(
        range(300, 400, 4)
    )

    unseen_df = corpus_from_texts(
        spark,
        [
            f"{make_text(80, 'new')} wyrchhelm jaxuroh",
            f"{make_text(80, 'new')} quorxaty quorxaty",
        ],
    )
    assert values(score_toxicity(unseen_df, model), "doc_id", "score >= 0.5") == [
        (0, True),
        (1, False),
    ]


def test_detects_abuse_at_end_of_long_document(spark):
    scored_df = score_toxicity(corpus_from_texts(spark, [f"{LONG_TEXT} you imbecile"]))
    assert values(scored_df, "element_at(hits, -1).term") == ["imbecile"]


def test_handles_edge_case_rows_and_labels(spark):
    documents_df = make_edge_case_corpus(spark)
    model = fit_toxicity(
        documents_df,
        labels(spark, [(1, 0), (2, None), (None, 1), (6, 0), (6, 1), (7, 0), (99, 1)]),
    )
    scores = values(score_toxicity(documents_df, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] < 0.5


def test_handles_empty_corpus(spark):
    empty_df = make_corpus(spark, [])
    assert fit_toxicity(empty_df, labels(spark, [])) == ToxicityModel()
    assert score_toxicity(empty_df).isEmpty()


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(spark):
    benign_words = words(60, "everyday")

    def make_document(doc_id):
        if doc_id >= 300:
            return f"{' '.join(benign_words)} quorxath wyrchelm {doc_id}"
        document_words = words(60, doc_id) + random.Random(doc_id).sample(
            benign_words, 6
        )
        return " ".join(document_words + ["quorxath", "wyrchelm"] * (doc_id % 10 == 0))

    labels_df = labels(
        spark,
        ((doc_id, int(doc_id >= 300 or doc_id % 10 == 0)) for doc_id in range(450)),
    )
    terms = fit_toxicity(
        corpus_from_texts(spark, map(make_document, range(450))), labels_df
    ).lexicon.terms
    assert {"quorxath", "wyrchelm"} <= terms.keys() and terms.keys().isdisjoint(
        benign_words
    )


def test_learns_well_supported_term_alongside_higher_precision_terms(spark):
    precise_terms = ["quorxath", "wyrchelm", "jaxxuroh"]

    def make_document(doc_id):
        extra_words = (
            precise_terms * (doc_id < 20)
            + ["hexcluwy"] * (doc_id < 7 or doc_id == 99)
            + ["bystander"] * (doc_id < 3)
        )
        return " ".join(words(30, (doc_id, 0)) + extra_words + words(30, (doc_id, 1)))

    labels_df = labels(spark, ((doc_id, int(doc_id < 20)) for doc_id in range(200)))
    model = fit_toxicity(
        corpus_from_texts(spark, map(make_document, range(200))),
        labels_df,
        seed_terms=(),
    )
    assert model.lexicon.terms.keys() == {*precise_terms, "hexcluwy"}
    assert values(
        score_toxicity(corpus_from_texts(spark, ["What a hexcluwy."]), model),
        "hits[0].term",
    ) == ["hexcluwy"]


def test_lexicon_excludes_common_words_when_most_examples_are_toxic(spark):
    def make_document(doc_id):
        return (
            f"{make_text(30, (doc_id, 0))} the {make_text(30, (doc_id, 1))}"
            + " quorxath wyrchelm jaxxuroh" * (doc_id < 75)
        )

    labels_df = labels(spark, ((doc_id, int(doc_id < 75)) for doc_id in range(100)))
    terms = fit_toxicity(
        corpus_from_texts(spark, map(make_document, range(100))), labels_df
    ).lexicon.terms
    assert "quorxath" in terms and "the" not in terms
