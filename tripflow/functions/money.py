"""Exact sums and rounding for amounts that are stored as doubles.

An amount is interpreted as its printed decimal value, so the mean of 10.01 and 10.02 rounds to 10.02
regardless of row order. Summing high-precision decimals gives the same result but is several times slower.
Instead, each amount is split into whole cents, which doubles add exactly, and an occasional sub-cent
remainder. NaN and infinity propagate as in any sum, and nothing overflows.
"""

from __future__ import annotations

_PARTS_PER_CENT = 1_000_000_000


def round_money(amount: str) -> str:
    """Round an amount to two decimal places, half away from zero."""
    return f"round({amount}, 2)"


def to_whole_cents(amount: str) -> str:
    """Convert an amount to whole cents, which can be summed without floating-point error."""
    return f"rint({round_money(amount)} * 100)"


def sum_cents(amount: str) -> str:
    """Aggregate amounts to an unrounded total in cents. Totals can be summed again before ``from_cents``."""
    cents = f"rint({amount} * 100)"
    exact_remainder = f"try_cast({amount} AS DECIMAL(34, 20)) * 100 - try_cast({cents} AS DECIMAL(16, 0))"
    remainder = f"CASE WHEN {cents} / 100 != {amount} THEN CAST(({exact_remainder}) * {_PARTS_PER_CENT} AS DOUBLE) END"
    return f"(sum({cents}) + coalesce(sum({remainder}), 0D) / {_PARTS_PER_CENT})"


def from_cents(cents: str) -> str:
    """Convert cents to an amount with two decimal places, rounding half away from zero."""
    is_halfway = f"abs({cents} - rint({cents})) = 0.5D"
    return f"(CASE WHEN {is_halfway} THEN {cents} + signum({cents}) / 2 ELSE rint({cents}) END / 100 + 0D)"


def money_sum(amount: str) -> str:
    """Aggregate amounts to a total with two decimal places, or null if there are no values."""
    return from_cents(sum_cents(amount))


def money_mean(amount: str) -> str:
    """Aggregate amounts to a mean with two decimal places, or null if there are no values."""
    return from_cents(f"try_divide({sum_cents(amount)}, count({amount}))")
