"""Toxicity scoring by fuzzy matching against a lexicon of abusive terms, weighted by context.

The lexicon is seeded with a few common insults and learns further terms, in any language, from labelled documents.
Terms in quotations or reported speech are down-weighted, and terms aimed at the reader count double.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, compress, count, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tripflow.functions.expressions import named_columns
from tripflow.llm.corpus import select_binary_texts
from tripflow.llm.levenshtein import LONGEST_TERM, LexiconTrie
from tripflow.llm.training import sample_labelled_documents, logistic, minimise
from tripflow.llm.workers import Columns, annotate_texts, decode_utf8, map_batches
from tripflow.session import materialise

# Common English insults that seed the lexicon, so that it works without labels.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
    "stupid",
)

# Context cues in English, German, French and Spanish: reported speech, negation and second-person address.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says called calling wrote quoted word term insult slur "
    "sagte nannte schrieb wort beleidigung dit traité écrit mot insulte dijo llamó escribió palabra insulto".split()
)
_NEGATION_WORDS = frozenset(
    "not never isn aren wasn nobody nicht kein keine nie pas jamais nunca nadie".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein tu toi vous eres tú usted".split()
)
_CONTEXT_WEIGHTS = {
    "quoted": 0.1,
    "reported": 0.25,
    "denied": 0.5,
    "plain": 1.0,
    "aimed": 2.0,
}
_WINDOW_WORDS = 4

# Words may have symbols in place of inner letters. Quotations cannot span lines; ">" quotes a whole line.
_WORD = re.compile(r"(\w+(?:[@$*!]\w+)*)")
_QUOTATION = re.compile(
    r'"[^"\n]*"|[“„][^“„”\n]*[“”]|«[^«»\n]*»|(?<!\w)\'[^\'\n]*\'(?!\w)|^[ \t]*>.*',
    re.MULTILINE,
)
_SENTENCE_END = re.compile(r"[.!?\n]")
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_WEIGHT_PER_EDIT = 0.8
_MIN_PRECISION = 0.3
# Thresholds for a high-confidence term: number of toxic examples, precision, and z-score of its toxic count
# against the base rate across all words.
_CONFIDENT_SUPPORT = 5
_CONFIDENT_PRECISION = 0.6
_CONFIDENT_Z_SCORE = 3
# Prior coefficients: intercept (log odds with no evidence), log evidence and log length.
# With these, one plain insult is enough to classify a text as toxic, even at an edit distance of two.
_PRIOR = np.array([-3.0, 6.5, 0.0])
_PRIOR_STRENGTH = 0.2

_HITS_SCHEMA = "array<struct<start: int, end: int, term: string, edits: int, context: string, weight: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms``, plus statistics on similarly spelled benign words.

    ``ordinary`` is an allowlist of words never treated as misspellings. ``crowding`` counts the benign words seen
    exactly once, per term and edit distance; it estimates how many unseen words will falsely match the term.
    """

    terms: Mapping[str, float]
    ordinary: Collection[str] = frozenset()
    crowding: Mapping[tuple[str, int], int] = field(default_factory=dict)

    @cached_property
    def trie(self) -> LexiconTrie:
        return LexiconTrie(self.terms)

    def examine(self, texts: list[bytes]) -> Columns:
        """Return ``n_words``, ``hits`` and ``evidence`` (the sum of the hit weights) for each text."""
        folded_texts = [_fold_case(text) for text in texts]
        words_per_doc = list(map(_WORD.findall, folded_texts))
        matches = self._readings(set().union(*words_per_doc))
        hits = [
            _find_hits(text, words, matches)
            for text, words in zip(folded_texts, words_per_doc)
        ]
        evidence = [sum(hit["weight"] for hit in doc_hits) for doc_hits in hits]
        return {
            "n_words": list(map(len, words_per_doc)),
            "hits": hits,
            "evidence": evidence,
        }

    def _readings(self, words: set[str]) -> dict[str, tuple[float, str, int]]:
        """Map each word with an exact or fuzzy match to the (weight, term, edits) of its highest-weighted match."""
        normalised = {
            word: _normalise_leetspeak(word) for word in filterfalse(str.isalpha, words)
        }
        best: dict[str, tuple[float, str, int]] = {}
        for word, term, edits in self.trie.matches(
            [*filter(str.isalpha, words), *normalised.values()]
        ):
            if not edits or word not in self.ordinary:
                weight = (
                    self.terms[term]
                    * _WEIGHT_PER_EDIT**edits
                    / (1 + self.crowding.get((term, edits), 0))
                )
                best[word] = max(best.get(word, (0,)), (weight, term, edits))
        return best | {
            word: best[spelling]
            for word, spelling in normalised.items()
            if spelling in best
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression that maps a text's evidence and length to a toxicity probability."""

    lexicon: Lexicon = Lexicon(dict.fromkeys(SEED_TERMS, 1.0))
    coefficients: tuple[float, ...] = tuple(_PRIOR)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_documents: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_documents`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for toxic). The lexicon contains the seed terms, up to
    ``max_terms`` learned terms and up to ``max_terms`` allowlisted words. With no training examples, the result
    is the default model with the given seed terms.
    """
    sample_df = materialise(sample_labelled_documents(documents, labels, max_documents))
    postings_df = annotate_texts(
        sample_df, _extract_vocabularies, "words array<string>"
    ).selectExpr("example", "label", "size(words) AS n_words", "explode(words) AS word")
    counts_df = materialise(
        postings_df.groupBy("word").agg(
            *named_columns(toxic="sum(label)", clean="sum(1 - label)")
        )
    )
    terms = _learn_terms(postings_df, counts_df, max_terms) | {
        _normalise_leetspeak(term.lower()): 1.0 for term in seed_terms
    }
    lexicon = _add_benign_near_matches(Lexicon(terms), counts_df, max_terms)

    annotations = (
        annotate_texts(sample_df, lexicon.examine, "n_words bigint, evidence double")
        .toArrow()
        .sort_by("example")
    )
    features = _build_features(annotations)
    is_toxic = annotations["label"].to_numpy()

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        prior_delta = coefficients - _PRIOR
        loss = (
            np.logaddexp(0, logits).sum()
            - is_toxic @ logits
            + _PRIOR_STRENGTH * prior_delta @ prior_delta / 2
        )
        return (
            loss,
            (logistic(logits) - is_toxic) @ features + _PRIOR_STRENGTH * prior_delta,
        )

    return ToxicityModel(lexicon, tuple(minimise(objective, _PRIOR)))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the toxicity probability) and the contributing ``hits`` for each row.

    Each hit has ``start`` and ``end`` offsets in code points, the matched ``term``, its edit distance (``edits``),
    a ``context`` and a ``weight``. Null or empty text has no hits and is scored with zero evidence.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: list[bytes]) -> Columns:
        annotations = broadcast_model.value.lexicon.examine(texts)
        return {
            "score": logistic(
                _build_features(annotations) @ broadcast_model.value.coefficients
            ),
            "hits": annotations["hits"],
        }

    return annotate_texts(
        select_binary_texts(documents),
        score_batch,
        f"score double, hits {_HITS_SCHEMA}",
    )


def _learn_terms(
    postings_df: DataFrame, counts_df: DataFrame, max_terms: int
) -> dict[str, float]:
    """Select words that predict toxicity, weighted by a conservative estimate of their precision.

    Words that meet the high-confidence thresholds are selected regardless of which words they co-occur with.
    Rarer words can have high precision by chance, so each toxic document votes only for its top candidates by
    precision: three, plus one per 100 distinct words. Such a word needs two votes, at least one from a document's
    top three. Near-duplicates vote for the same words, so any number of them adds at most three terms by voting.
    """
    base_rate = (
        counts_df.selectExpr("try_divide(sum(toxic), sum(toxic + clean))").first()[0]
        or 0.0
    )
    expected_toxic = f"(toxic + clean) * {base_rate}D"
    is_significant = f"toxic > {expected_toxic} + {_CONFIDENT_Z_SCORE} * sqrt({expected_toxic} * {1 - base_rate}D)"
    is_confident = f"toxic >= {_CONFIDENT_SUPPORT} AND precision >= {_CONFIDENT_PRECISION} AND {is_significant}"
    candidates_df = (
        counts_df.selectExpr("*", "(toxic - 0.5) / (toxic + clean + 1.5D) AS precision")
        .selectExpr("word", "precision", f"{is_confident} AS is_sure")
        .filter(f"precision >= {_MIN_PRECISION} AND length(word) <= {LONGEST_TERM}")
        .orderBy(desc("precision"), "word")
        .limit(max_terms)
    )
    votes_df = (
        postings_df.filter("label = 1")
        .join(broadcast(candidates_df), "word")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY example ORDER BY precision DESC, word) AS place",
        )
        .filter("place <= 3 + n_words DIV 100")
        .groupBy("word", "precision")
        .agg(*named_columns(is_term="count(*) > 1 AND min(place) <= 3"))
    )
    terms_df = candidates_df.filter("is_sure").union(votes_df.filter("is_term"))
    return {row.word: row.precision for row in terms_df.collect()}


def _add_benign_near_matches(
    lexicon: Lexicon, counts_df: DataFrame, max_words: int
) -> Lexicon:
    """Return the lexicon with an allowlist and false-match counts derived from fuzzy matches in clean documents."""

    def find_near_matches(batch: pa.RecordBatch) -> Iterator[Columns]:
        clean_counts = dict(zip(batch["word"].to_pylist(), batch["clean"].to_numpy()))
        matches = [
            match
            for match in lexicon.trie.matches(clean_counts)
            if match.word not in lexicon.terms
        ]
        if matches:
            words, terms, edits = zip(*matches)
            yield {
                "word": words,
                "term": terms,
                "edits": edits,
                "clean": [clean_counts[word] for word in words],
            }

    schema = "word string, term string, edits int, clean bigint"
    matches_df = materialise(
        map_batches(counts_df.filter("clean > 0"), find_near_matches, schema)
    )
    allowlist_rows = (
        matches_df.select("word", "clean")
        .distinct()
        .orderBy(desc("clean"), "word")
        .limit(max_words)
        .collect()
    )
    singleton_counts = (
        matches_df.filter("clean = 1").groupBy("term", "edits").count().collect()
    )
    return Lexicon(
        lexicon.terms,
        frozenset(row.word for row in allowlist_rows),
        {(term, edits): num_words for term, edits, num_words in singleton_counts},
    )


def _build_features(annotations: Columns) -> np.ndarray:
    evidence = np.asarray(annotations["evidence"], float)
    n_words = np.asarray(annotations["n_words"], float)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(n_words / 100)]
    )


def _fold_case(text: bytes) -> str:
    """Decode and lowercase text, preserving offsets. Only the dotted capital I would expand to two code points."""
    return decode_utf8(text).replace("İ", "i").lower()


def _normalise_leetspeak(word: str) -> str:
    """Replace leetspeak digits and symbols with letters. All-digit words are left unchanged."""
    return (
        word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_TABLE)
    )


def _extract_vocabularies(texts: list[bytes]) -> Columns:
    return {
        "words": [
            list(set(map(_normalise_leetspeak, set(_WORD.findall(_fold_case(text))))))
            for text in texts
        ]
    }


def _find_hits(
    text: str, words: list[str], matches: Mapping[str, tuple[float, str, int]]
) -> list[dict]:
    if matches.keys().isdisjoint(words):
        return []
    offsets = list(accumulate(map(len, _WORD.split(text))))
    starts, ends = offsets[::2], offsets[1::2]
    quote_offsets = [
        offset for quotation in _QUOTATION.finditer(text) for offset in quotation.span()
    ]
    hits = []
    for word_idx in compress(count(), map(matches.__contains__, words)):
        start, end, (weight, term, edits) = (
            starts[word_idx],
            ends[word_idx],
            matches[words[word_idx]],
        )
        if bisect_right(quote_offsets, start) % 2:
            context = "quoted"
        else:
            first = max(word_idx - _WINDOW_WORDS, 0)
            last = min(word_idx + _WINDOW_WORDS, len(words) - 1)
            context = _classify_context(
                text[starts[first] : start], text[end : ends[last]]
            )
        weight *= _CONTEXT_WEIGHTS[context]
        hits.append(
            {
                "start": start,
                "end": end,
                "term": term,
                "edits": edits,
                "context": context,
                "weight": weight,
            }
        )
    return hits


def _classify_context(left_context: str, right_context: str) -> str:
    """Classify an unquoted term's usage from cue words in its context window, limited to the same sentence."""
    preceding = _WORD.findall(_SENTENCE_END.split(left_context)[-1])
    if not _REPORTED_SPEECH_WORDS.isdisjoint(preceding):
        return "reported"
    if not _NEGATION_WORDS.isdisjoint(preceding):
        return "denied"
    following = _WORD.findall(_SENTENCE_END.split(right_context)[0])
    return (
        "plain" if _SECOND_PERSON_WORDS.isdisjoint(preceding + following) else "aimed"
    )
