"""Helpers for rendering identifiers and literals as Spark SQL, and converting SQL expressions to columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | date | datetime

# Escape the dollar sign too, or Spark would substitute a config value or environment variable for ${name}.
_TEXT_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for example ``df.agg(*named_columns(trips="count(*)"))``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Render a value as a SQL literal. A naive ``datetime`` is treated as UTC."""
    if isinstance(value, datetime):
        timestamp = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return f"TIMESTAMP '{timestamp.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_TEXT_ESCAPES)}'"
    return str(value)


def is_in(value: str, options: Iterable[Constant]) -> str:
    """Build an ``IN`` predicate for ``value``, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def is_finite(value: str) -> str:
    """Build a predicate that checks a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def share_of_group_total(amount: str, *partition_by: str) -> str:
    """Build a window expression for a row's share of its group total. Use it on already aggregated rows."""
    return f"({amount} / sum({amount}) OVER (PARTITION BY {', '.join(partition_by)}))"
