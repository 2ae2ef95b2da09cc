"""DuckDB equivalents of this package's expressions.

Each package's ``sql`` module defines the expected results of its queries as plain DuckDB SQL over the
tables of a bronze export. These reference queries favour clarity over speed, share no code with the
Spark jobs, and are used by the tests to validate the jobs' output.
"""

from __future__ import annotations

MARCH_START = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
APRIL_START = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"


def to_naive_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def month(timestamp: str) -> str:
    return f"date_trunc('month', {to_naive_utc(timestamp)})::DATE"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def duration_text(secs: str) -> str:
    return f"(left(printf('%02d', {secs} // 3600), 2) || printf(':%02d:%02d', {secs} // 60 % 60, {secs} % 60))"


def duration_seconds(text: str) -> str:
    return f"epoch({text}::INTERVAL)::BIGINT"


def double_text(number: str) -> str:
    """Format a double like the JVM, which switches to scientific notation earlier than DuckDB."""
    digits = f"trim(regexp_replace(split_part({number}::VARCHAR, 'e', 1), '[^0-9]', '', 'g'), '0')"
    exponent = f"split_part(printf('%.16e', {number}), 'e', 2)::INTEGER"
    return f"""CASE
        WHEN isnan({number}) THEN 'NaN'
        WHEN {number} = 0 THEN '0.0'
        WHEN abs({number}) >= 0.001 AND abs({number}) < 1e7 THEN {number}::VARCHAR
        WHEN isinf({number}) THEN if({number} < 0, '-Infinity', 'Infinity')
        ELSE if({number} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || {exponent}
    END"""


def hashed(*values: str) -> str:
    joined = " || '-' || ".join(
        f"coalesce(({value})::VARCHAR, '_dbt_utils_surrogate_key_null_')"
        for value in values
    )
    return f"md5({joined})"


def as_decimal(amount: str) -> str:
    return f"try_cast(({amount})::VARCHAR AS DECIMAL(34, 18))"


def rounded(amount: str) -> str:
    return f"coalesce(round({as_decimal(amount)}, 2)::DOUBLE, {amount})"


def money_sum(amount: str, window: str = "") -> str:
    float_sum = f"sum({amount}) {window}"
    return f"if(isfinite({float_sum}), round(sum({as_decimal(amount)}) {window}, 2)::DOUBLE, {float_sum})"


def money_mean(amount: str) -> str:
    total = f"sum({as_decimal(amount)})"
    count = f"count({amount})"
    cents = f"sign({total}) * ((floor(abs({total}) * 200)::HUGEINT + {count}) // nullif(2 * {count}, 0))"
    return f"if(isfinite(sum({amount})), ({cents})::DOUBLE / 100, sum({amount}))"


def union_all_sql(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
