"""Surrogate keys."""

from __future__ import annotations

# The hash input is the values joined by this separator, with nulls replaced by this token.
# IDs already published by other tools depend on both, so they must never change.
SEPARATOR = "-"
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*values: str) -> str:
    """Build an expression for the hex MD5 hash of the values cast to strings. The result is never null.

    Pass timestamps as ``TIMESTAMP_NTZ``: casting a ``TIMESTAMP`` to a string depends on the session time zone.
    """
    string_exprs = ", ".join(
        f"coalesce(CAST({value} AS STRING), '{NULL_TOKEN}')" for value in values
    )
    return f"md5(concat_ws('{SEPARATOR}', {string_exprs}))"
