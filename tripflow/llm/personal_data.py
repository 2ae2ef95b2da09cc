"""PII detection: find identifiers with known formats, and discover others that appear in the same contexts.

Identifiers with known formats are the seeds. Every mention of a string links it to the surrounding lexical patterns,
forming a bipartite graph of patterns and instances. A pattern is trusted when most of its distinct instances are of
one kind. Its other instances are then labelled as identifiers of that kind, which may make further patterns trusted.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tripflow.functions.expressions import literal, named_columns
from tripflow.llm.corpus import select_binary_texts
from tripflow.llm.identifiers import (
    PII_KINDS,
    is_distinctive,
    mentions,
    extract_context_patterns,
)
from tripflow.llm.workers import Columns, annotate_texts, decode_utf8
from tripflow.operators.groups import with_group_aggregates
from tripflow.session import materialise

DISCOVERED_KIND = "identifier"

_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, instance: binary, distinctive: boolean, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """A trusted pattern needs at least ``min_support`` identifiers of one kind and a confidence of ``min_confidence``.

    Confidence is the weighted mean of its instances' scores for that kind, smoothed with one extra zero-score instance.
    A seed has a score and weight of 1. Any other string is weaker evidence for or against, and gets ``unknown_weight``.
    Once discovered, it scores ``decay`` times the confidence of its best pattern, so scores fall with distance from
    the seeds. Iteration stops when no instance is added and no score increases by ``tolerance`` or more.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.5
    decay: float = 0.9
    tolerance: float = 0.05


class PersonalDataResult(NamedTuple):
    """The PII spans per document, and the trusted patterns (``pattern``, ``kind``, ``support``, ``confidence``)."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> PersonalDataResult:
    """Detect PII, returning each row's ``doc_id`` and ``spans``, sorted by start and then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the kind that it ``resembles``, and
    a ``score``. Null and empty texts have no spans. Discovered instances have the kind ``identifier`` and never
    overlap a span with a known format. They are reported wherever they occur, except that those under six characters
    without an at sign are reported only where they match a trusted pattern. Each string counts once per pattern, so
    duplicate texts do not affect the scores.
    """
    scanned = annotate_texts(
        select_binary_texts(documents), _scan, f"mentions {_MENTIONS_SCHEMA}"
    )
    # Row numbers distinguish duplicate rows. Materialise them before use so that a retried task can't change them.
    numbered_docs = materialise(
        scanned.selectExpr("*", "monotonically_increasing_id() AS row_number")
    )
    all_mentions = numbered_docs.selectExpr("row_number", "inline(mentions)")
    patterns, discovered_instances = _bootstrap_patterns(all_mentions, settings)

    kind_order_expr = f"array_position(array({', '.join(map(literal, [*PII_KINDS, DISCOVERED_KIND]))}), kind)"
    span_expr = "struct(kind, start, end, coalesce(resembles, kind) AS resembles, coalesce(score, 1D) AS score)"
    candidate_mentions = (
        all_mentions.filter("kind IS NULL")
        .drop("kind")
        .join(discovered_instances, "instance")
    )
    trusted_pattern_mentions = (
        candidate_mentions.filter("NOT distinctive")
        .selectExpr("*", "explode(patterns) AS pattern")
        .join(patterns, "pattern", "left_semi")
        .drop("pattern")
        .distinct()
    )
    discovered_mentions = candidate_mentions.filter("distinctive").unionByName(
        trusted_pattern_mentions
    )
    spans = (
        all_mentions.filter("kind IS NOT NULL")
        .unionByName(
            discovered_mentions.selectExpr("*", f"'{DISCOVERED_KIND}' AS kind"),
            allowMissingColumns=True,
        )
        .groupBy("row_number")
        .agg(
            *named_columns(
                ordered=f"sort_array(collect_list(struct(start, {kind_order_expr} AS place, {span_expr} AS span)))"
            )
        )
    )
    docs_with_spans = numbered_docs.join(spans, "row_number", "left").selectExpr(
        "doc_id", "coalesce(ordered.span, array()) AS spans"
    )
    return PersonalDataResult(docs_with_spans, patterns)


def _scan(texts: list[bytes]) -> Columns:
    """Extract each text's mentions. Instances are keyed by hash, so the graph doesn't store them in plain text."""

    def build_mention_records(text: str) -> list[tuple]:
        span_values = ((span, text[span.start : span.end]) for span in mentions(text))
        return [
            (
                *span,
                xxh3_128_digest(value.lower().encode()),
                is_distinctive(value),
                extract_context_patterns(text, span),
            )
            for span, value in span_values
        ]

    return {"mentions": [build_mention_records(decode_utf8(text)) for text in texts]}


def _bootstrap_patterns(
    all_mentions: DataFrame, settings: BootstrapSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns and the discovered instances (``instance``, ``resembles``, ``score``).

    An instance keeps the kind it was first assigned, so scores never decrease and the iteration converges.
    """
    raw_edges = all_mentions.selectExpr(
        "explode(patterns) AS pattern", "instance", "kind"
    )
    weight_expr = f"IF(count(kind) > 0, 1D, {settings.unknown_weight})"
    distinct_edges = raw_edges.groupBy("pattern", "instance").agg(
        *named_columns(kind="min(kind)", weight=weight_expr)
    )
    aggregates = {
        "has_enough": f"count(*) >= {settings.min_support}",
        "total_weight": "sum(weight)",
    }
    edges = materialise(
        with_group_aggregates(
            distinct_edges, ["pattern"], having="has_enough", **aggregates
        ).drop("has_enough")
    )
    seed_edges = edges.filter("kind IS NOT NULL").selectExpr(
        "* EXCEPT (kind)", "kind AS resembles", "1D AS score"
    )
    unlabelled_edges = edges.filter("kind IS NULL").drop("kind")

    discovered_instances = unlabelled_edges.selectExpr(
        "instance", "'' AS resembles", "0D AS score"
    ).limit(0)
    while True:
        scored_edges = seed_edges.unionByName(
            unlabelled_edges.join(discovered_instances, "instance")
        )
        patterns = materialise(_trusted_patterns(scored_edges, settings))
        candidate_labels = unlabelled_edges.join(patterns, "pattern").join(
            discovered_instances, "instance", "left"
        )
        rescored = materialise(
            candidate_labels.filter("resembles IS NULL OR resembles = kind")
            .groupBy("instance")
            .agg(
                *named_columns(
                    best=f"max(struct({settings.decay} * confidence AS score, kind))",
                    previous="max(score)",
                )
            )
            .selectExpr("instance", "best.kind AS resembles", "best.score", "previous")
        )
        discovered_instances = rescored.drop("previous")
        if rescored.filter(
            f"previous IS NULL OR score - previous >= {settings.tolerance}"
        ).isEmpty():
            return patterns, discovered_instances


def _trusted_patterns(
    scored_edges: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    Confidence is computed per kind, so a generic pattern that can precede anything, such as "the", is not trusted.
    """
    return (
        scored_edges.groupBy("pattern", *named_columns(kind="resembles"))
        .agg(
            *named_columns(
                support="count(*)",
                confidence="round(sum(weight * score) / (max(total_weight) + 1), 9)",
            )
        )
        .filter(
            f"support >= {settings.min_support} AND confidence >= {settings.min_confidence}"
        )
    )
