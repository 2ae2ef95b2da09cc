"""Column-level data quality checks: find failing rows and count failures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tripflow.functions.expressions import Constant, is_in, literal, named_columns
from tripflow.operators.sieve import sift_copies

ERROR, WARN = "error", "warn"

FINDING_COLUMNS = {"number": "int", "value": "string", "failures": "bigint"}


@dataclass(frozen=True)
class Check:
    """An assertion about one column. ``broken_by`` is the predicate for failing rows, or ``None`` if not row-level."""

    column: str
    kind: str
    broken_by: str | None
    severity: str = ERROR

    @property
    def description(self) -> str:
        """The SQL select list of the three columns that identify the check."""
        return f"{literal(self.column)} AS column_name, '{self.kind}' AS check_type, '{self.severity}' AS severity"


def unique(column: str, severity: str = ERROR) -> Check:
    """Check that non-null values are unique. Each duplicated value is one failure."""
    return Check(column, "unique", None, severity)


def not_null(column: str, severity: str = ERROR) -> Check:
    """Check that the column has no nulls. Each null row is one failure."""
    return Check(column, "not_null", f"{column} IS NULL", severity)


def accepted_values(
    column: str, values: Iterable[Constant], severity: str = ERROR
) -> Check:
    """Check that every non-null value is in ``values``. Each distinct invalid value is one failure."""
    return Check(column, "accepted_values", f"NOT {is_in(column, values)}", severity)


def expression(column: str, condition: str, severity: str = ERROR) -> Check:
    """Check that the SQL condition is true or null. Each row where it is false is one failure."""
    return Check(column, "expression", f"NOT ({condition})", severity)


def find_violations(rows: DataFrame, check: Check) -> DataFrame:
    """Return one row per failure of a single check: the failing rows, or the failing values with their ``count``."""
    if check.kind == "unique":
        return (
            rows.filter(f"{check.column} IS NOT NULL")
            .groupBy(check.column)
            .count()
            .filter("count > 1")
        )
    failing_rows = rows.filter(check.broken_by)
    return (
        failing_rows.groupBy(check.column).count()
        if check.kind == "accepted_values"
        else failing_rows
    )


def find_failing_rows(
    rows: DataFrame, checks: Sequence[Check], row_id: str
) -> DataFrame:
    """Return one row per input row and failed row-level check, with the failing value cast to a string."""
    row_checks = [check for check in checks if check.broken_by]
    findings = ", ".join(
        f"CASE WHEN {check.broken_by} THEN struct({check.description}, CAST({check.column} AS STRING) AS bad_value) END"
        for check in row_checks
    )
    return rows.filter(_fails_any_check(row_checks)).selectExpr(
        row_id, f"inline(array_compact(array({findings})))"
    )


def count_failures(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of ``failures`` and its ``status``: pass, warn or fail."""
    return aggregate_findings(find_failures(rows, checks), checks)


@contextmanager
def suspects(rows: DataFrame, checks: Sequence[Check]) -> Iterator[DataFrame]:
    """Yield a subset of ``rows`` that contains every failure. It is valid only inside the ``with`` block.

    Best suited to materialised input, which is scanned several times to avoid shuffling values that occur only once.
    """
    with ExitStack() as stack:
        duplicate_dfs = []
        for column in (check.column for check in checks if check.kind == "unique"):
            duplicates, rows = stack.enter_context(sift_copies(rows, [column]))
            duplicate_dfs.append(duplicates)
        yield reduce(
            DataFrame.union, duplicate_dfs, rows.filter(_fails_any_check(checks))
        )


def find_failures(
    rows: DataFrame, checks: Sequence[Check], *partition_cols: str
) -> DataFrame:
    """Count ``failures`` per check ``number`` and invalid ``value``, grouped by ``partition_cols``.

    All checks share one scan. Each row emits only its failures and its values for uniqueness
    checks, and identical findings are pre-aggregated before the shuffle.
    """
    indexed_checks = list(enumerate(checks))
    findings = ", ".join(_finding_sql(index, check) for index, check in indexed_checks)
    uniqueness_findings = ", ".join(
        _finding_sql(index, check)
        for index, check in indexed_checks
        if check.kind == "unique"
    )
    is_unique_check = _is_kind(checks, "unique")
    return (
        rows.selectExpr(
            *partition_cols,
            f"explode(IF({_fails_any_check(checks)}, array({findings}), array({uniqueness_findings}))) AS finding",
        )
        .filter("finding IS NOT NULL")
        .groupBy(*partition_cols, "finding.number", "finding.value")
        .count()
        .filter(f"count > 1 OR NOT {is_unique_check}")
        .groupBy(
            *partition_cols,
            "number",
            *named_columns(value=f"IF({is_unique_check}, NULL, value)"),
        )
        .agg(*named_columns(failures=f"sum(IF({is_unique_check}, 1, count))"))
    )


def aggregate_findings(findings: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Aggregate the output of ``find_failures`` into the result of ``count_failures``.

    A value checked for uniqueness must not occur in more than one partition.
    """
    status = f"CASE WHEN failures = 0 THEN 'pass' WHEN severity = '{WARN}' THEN 'warn' ELSE 'fail' END"
    zero_counts = findings.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(checks) - 1})), NULL, 0L"
    )
    total_failures = f"IF({_is_kind(checks, 'accepted_values')}, count(DISTINCT value), sum(failures))"
    descriptions = ", ".join(f"struct({check.description})" for check in checks)
    return (
        findings.select(*FINDING_COLUMNS)
        .union(zero_counts)
        .groupBy("number")
        .agg(
            *named_columns(
                failures=total_failures, description=f"array({descriptions})[number]"
            )
        )
        .selectExpr("description.*", "failures", f"{status} AS status")
    )


def _is_kind(checks: Sequence[Check], kind: str) -> str:
    return is_in(
        "number", [index for index, check in enumerate(checks) if check.kind == kind]
    )


def _fails_any_check(checks: Sequence[Check]) -> str:
    return (
        " OR ".join(f"({check.broken_by})" for check in checks if check.broken_by)
        or "false"
    )


def _finding_sql(index: int, check: Check) -> str:
    """Build the SQL for a row's finding under one check. The value is null for checks that count rows."""
    value = check.column if check.kind in ("unique", "accepted_values") else "NULL"
    condition = check.broken_by or f"{check.column} IS NOT NULL"
    return f"CASE WHEN {condition} THEN struct({index} AS number, CAST({value} AS STRING) AS value) END"
