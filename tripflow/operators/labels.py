"""Labelling rows by ordered rules, and keeping or rejecting them by their labels."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripflow.functions.expressions import is_in, literal


@dataclass(frozen=True)
class LabelRule:
    """A rule that assigns ``label`` to rows matching the SQL predicate ``when``. A null result is not a match."""

    label: str
    when: str
    rejects: bool = False


def reject(label: str, when: str) -> LabelRule:
    """Create a rule that marks matching rows as invalid."""
    return LabelRule(label, when, rejects=True)


@dataclass(frozen=True)
class LabelColumn:
    """A column that holds the label of the first rule a row matches."""

    column: str
    rules: tuple[LabelRule, ...]
    otherwise: str

    @property
    def expression(self) -> str:
        branches = " ".join(
            f"WHEN {rule.when} THEN {literal(rule.label)}" for rule in self.rules
        )
        return f"CASE {branches} ELSE {literal(self.otherwise)} END"

    @property
    def kept_labels(self) -> list[str]:
        return [rule.label for rule in self.rules if not rule.rejects] + [
            self.otherwise
        ]

    @property
    def rejected_labels(self) -> list[str]:
        return [rule.label for rule in self.rules if rule.rejects]


def label(df: DataFrame, label_cols: Iterable[LabelColumn]) -> DataFrame:
    """Add one column per entry in ``label_cols``."""
    return df.selectExpr(
        "*",
        *(f"{label_col.expression} AS {label_col.column}" for label_col in label_cols),
    )


def is_rejected(label_cols: Iterable[LabelColumn]) -> str:
    """Return a SQL predicate that matches labelled rows that are invalid. It never evaluates to null."""
    return (
        "("
        + " OR ".join(
            is_in(label_col.column, label_col.rejected_labels)
            for label_col in label_cols
        )
        + ")"
    )
