"""Tests that data quality checks detect injected violations."""

import pytest

from tests.rows import make_df, values
from tripflow.operators import checks

CHECKS = [
    checks.unique("id"),
    checks.not_null("id"),
    checks.accepted_values("kind", ["a", "it's"], checks.WARN),
    checks.expression("size", "size > 0"),
    checks.expression("size", "size < 10", checks.WARN),
]


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (1, "a", 1),
        (1, "A", 0),
        (1, "A", -1),
        (2, None, None),
        (None, "it's", 0),
        (None, "a ", 1),
    ]
    return make_df(spark, {"id": "int", "kind": "string", "size": "int"}, rows)


def test_reports_failure_counts_and_status(dirty):
    assert values(
        checks.count_failures(dirty, CHECKS),
        "check_type",
        "severity",
        "failures",
        "status",
    ) == [
        ("accepted_values", "warn", 2, "warn"),
        ("expression", "error", 3, "fail"),
        ("expression", "warn", 0, "pass"),
        ("not_null", "error", 2, "fail"),
        ("unique", "error", 1, "fail"),
    ]


def test_violation_counts_match_failure_counts(dirty):
    assert [checks.find_violations(dirty, check).count() for check in CHECKS] == [
        1,
        2,
        2,
        3,
        0,
    ]


@pytest.mark.parametrize(
    ("chosen", "failures"), [(CHECKS[:1], [1]), (CHECKS[1:2], [2])]
)
def test_counts_failures_for_single_check_type(dirty, chosen, failures):
    assert values(checks.count_failures(dirty, chosen), "failures") == failures


def test_all_checks_pass_on_empty_input(dirty):
    assert values(checks.count_failures(dirty.limit(0), CHECKS), "status") == [
        "pass"
    ] * len(CHECKS)


def test_row_is_reported_once_per_failed_check(dirty):
    failing_df = checks.find_failing_rows(dirty.filter("size <= 0"), CHECKS, "id")
    assert values(failing_df, "id", "check_type", "bad_value") == [
        (1, "accepted_values", "A"),
        (1, "accepted_values", "A"),
        (1, "expression", "-1"),
        (1, "expression", "0"),
        (None, "expression", "0"),
        (None, "not_null", None),
    ]
