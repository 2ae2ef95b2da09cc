"""Detect structured PII and other potential identifiers in a single text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points. ``kind`` is ``None`` for unclassified candidates."""

    kind: str | None
    start: int
    end: int


class _Recognizer(NamedTuple):
    """A PII detector: ``sign`` prefilters texts, ``pattern`` finds matches and ``is_valid`` validates them."""

    sign: re.Pattern
    pattern: re.Pattern | regex.Pattern
    is_valid: Callable[[str], bool]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


# The lookbehinds don't affect the matches. They stop the regex engine from retrying at every character of a long run.
_RECOGNIZERS = {
    "email": _Recognizer(
        re.compile("@"),
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        bool,
    ),
    "ip": _Recognizer(
        re.compile(r"\.[0-9]"),
        re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    "card": _Recognizer(
        re.compile("[0-9]"), re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card
    ),
    "phone": _Recognizer(
        re.compile(r"\+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone
    ),
}
PII_KINDS = tuple(_RECOGNIZERS)

# Match digit groups, or words joined as in usernames and addresses, including obfuscated separators such as "[at]".
_GROUPED_DIGITS = r"(?:\+|\((?=\d++\)))?\d++(?:(?:[ ./-]|\) ?| \()\d++)+(?![\w@])"
_JOINED_WORDS = r"@?\w++(?:(?:[.@:/+-]| ?[\[(](?i:at|dot)[\])] ?)\w++)*"
_CANDIDATE_PATTERN = re.compile(f"{_GROUPED_DIGITS}|{_JOINED_WORDS}")
_DISTINCTIVE_LENGTH = 6

_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_WINDOW_CHARS = 80


def find_pii_spans(text: str) -> list[Span]:
    """Find valid emails, IPv4 addresses, card and phone numbers. Matches are leftmost and non-overlapping per kind."""
    return [
        Span(kind, *match.span())
        for kind, recognizer in _RECOGNIZERS.items()
        if recognizer.sign.search(text)
        for match in recognizer.pattern.finditer(text)
        if recognizer.is_valid(match.group())
    ]


def mentions(text: str) -> Iterator[Span]:
    """Yield PII spans, then candidates of any length that don't overlap them and aren't purely alphabetic."""
    pii_mask = bytearray(len(text))
    for span in find_pii_spans(text):
        pii_mask[span.start : span.end] = b"\1" * (span.end - span.start)
        yield span
    for match in _CANDIDATE_PATTERN.finditer(text):
        if not match.group().isalpha() and pii_mask.find(1, *match.span()) < 0:
            yield Span(None, *match.span())


def is_distinctive(candidate: str) -> bool:
    """Return whether a string is unambiguous out of context, as handles are and short numbers or abbreviations aren't."""
    return len(candidate) >= _DISTINCTIVE_LENGTH or "@" in candidate


def extract_context_patterns(text: str, span: Span) -> list[str]:
    """Return the lexical patterns surrounding a span, such as ``"call me at {}"``.

    Patterns use up to three preceding tokens and one following token from the same line.
    Patterns without a word, such as punctuation alone, are skipped.
    """
    line_before = text[
        max(span.start - _CONTEXT_WINDOW_CHARS, 0) : span.start
    ].rpartition("\n")[2]
    line_after = text[span.end : span.end + _CONTEXT_WINDOW_CHARS].partition("\n")[0]
    before = _CONTEXT_TOKEN.findall(line_before.lower())
    after = _CONTEXT_TOKEN.findall(line_after.lower())
    windows = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-3:], []),
        (before[-1:], after[:1]),
    ]
    word_windows = (
        window
        for window in windows
        if any(token[0].isalpha() for side in window for token in side)
    )
    return sorted({" ".join([*left, "{}", *right]) for left, right in word_windows})
