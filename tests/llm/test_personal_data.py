"""Tests for rule-based PII detection and pattern bootstrapping. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_by_doc_id,
    make_corpus,
    corpus_from_texts,
    with_conflicting_columns,
)
from tests.rows import values
from tripflow.llm.identifiers import find_pii_spans, mentions
from tripflow.llm.personal_data import find_personal_data


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(number))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
_TEXT_FRAGMENTS = (
    *"a@._-+ ()é🙂\n٣",
    "b.c",
    "a@b.c",
    "1",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 555 0100",
)


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pii_spans_match_reference_rules(text):
    assert find_pii_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


@pytest.mark.parametrize(
    ("run", "end"),
    [("a", " @"), ("1", ".1"), ("9", ".1.1.1"), ("1 ", "1x"), ("+1", "")],
)
def test_repetitive_input_avoids_quadratic_runtime(run, end):
    assert not any(span.kind for span in mentions(run * 300_000 + end))


def collect_span_labels(texts: list[str], result) -> dict[str, tuple[str, str]]:
    return {
        texts[doc_id][span["start"] : span["end"]]: (span["kind"], span["resembles"])
        for doc_id, row in collect_by_doc_id(result.documents).items()
        for span in row["spans"]
    }


def test_bootstrapping_discovers_identifiers_and_patterns_iteratively(spark):
    seeds = [f"Call me at +1 202 555 01{number:02} today." for number in range(40)]
    first_hop = [f"Call me at (202) 555-02{number:02} today." for number in range(8)]
    linking_texts = [f"Pager: (202) 555-02{number:02}" for number in range(8)]
    second_hop = ["Pager: PG-77123", "It was PG-77123 again."]
    unrelated = [f"Order 99{number}1234 has shipped." for number in range(10)] + [
        "Call me at noon today."
    ]
    texts = seeds + first_hop + linking_texts + second_hop + unrelated

    result = find_personal_data(corpus_from_texts(spark, texts))
    discovered = {
        span_text
        for span_text, label in collect_span_labels(texts, result).items()
        if label == ("identifier", "phone")
    }
    assert discovered == {f"(202) 555-02{number:02}" for number in range(8)} | {
        "PG-77123"
    }
    assert values(result.documents.filter("size(spans) > 0"), "doc_id") == list(
        range(len(texts) - len(unrelated))
    )
    assert {"call me at {}", "pager : {}"} <= set(values(result.patterns, "pattern"))


def test_pattern_is_trusted_when_half_of_matches_are_obfuscated(spark):
    templates = (
        "{}[at]example[dot]com",
        "{} (AT) example.org",
        "@{}_home",
        "{}@intranet",
    )
    obfuscated = [
        template.format(name) for template in templates for name in ("ann", "bo", "cy")
    ]
    texts = [
        f"Write to {address}, please."
        for address in (*obfuscated, *map("u{}@example.com".format, range(12)))
    ]
    span_labels = collect_span_labels(
        texts, find_personal_data(corpus_from_texts(spark, texts))
    )
    assert {
        span_text
        for span_text, label in span_labels.items()
        if label == ("identifier", "email")
    } == set(obfuscated)


def test_discovers_compound_short_and_long_identifiers(spark):
    identifiers = ["john.smith", "ann-lee", "@bob", "48213", "k7" * 100]
    addresses = (*identifiers, "everyone", *map("u{}@example.com".format, range(12)))
    texts = [f"Write to {address}, please." for address in addresses]
    span_labels = collect_span_labels(
        texts, find_personal_data(corpus_from_texts(spark, texts))
    )
    assert {
        span_text
        for span_text, label in span_labels.items()
        if label == ("identifier", "email")
    } == set(identifiers)


def test_short_number_is_flagged_only_in_trusted_pattern(spark):
    other_contexts = [
        "It was john.smith again.",
        "It was @bob again.",
        "They sold 48213 tickets.",
    ]
    addresses = (
        "48213",
        "john.smith",
        "@bob",
        *map("u{}@example.com".format, range(12)),
    )
    result = find_personal_data(
        corpus_from_texts(
            spark,
            other_contexts + [f"Write to {address}, please." for address in addresses],
        )
    )
    assert values(result.documents.filter("doc_id < 4"), "doc_id", "size(spans)") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
    ]


def test_generic_patterns_and_patterns_from_duplicates_are_not_trusted(spark):
    templates = (
        "see the u{}@example.com",
        "see the 10.0.0.{}",
        "see the +1 202 555 010{}",
    )
    generic_texts = [
        template.format(number) for template in templates for number in range(9)
    ]
    texts = [
        *generic_texts,
        "see the model-2000",
        *["write to one@example.com"] * 20,
        "write to room_101",
    ]
    span_labels = collect_span_labels(
        texts, find_personal_data(corpus_from_texts(spark, texts))
    )
    assert {kind for kind, _ in span_labels.values()} == {"email", "ip", "phone"}


def test_handles_edge_case_rows(spark):
    extra_rows = [(20, f"{LONG_TEXT} 🙂 10.0.0.1@example.com"), (None, "a@example.com")]
    extra_rows += [(21, "10.0.0.1"), (21, "10.0.0.1"), (21, "none")]
    result_df = find_personal_data(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_DOCUMENTS + extra_rows))
    ).documents
    assert result_df.count() == len(EDGE_CASE_DOCUMENTS) + len(extra_rows)
    start = len(LONG_TEXT) + 3
    assert values(
        result_df.filter("size(spans) > 0"), "doc_id", "spans.kind", "spans.start"
    ) == [
        (20, ["email", "ip"], [start, start]),
        (21, ["ip"], [0]),
        (21, ["ip"], [0]),
        (None, ["email"], [0]),
    ]


def test_handles_empty_corpus(spark):
    assert find_personal_data(make_corpus(spark, [])).documents.isEmpty()
