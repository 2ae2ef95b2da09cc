"""Data quality checks for the four silver tables."""

from __future__ import annotations

import hashlib
import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.feeds import FEEDS, Feed
from tripflow.functions.expressions import is_in
from tripflow.operators.checks import (
    FINDING_COLUMNS,
    count_failures,
    find_failing_rows,
    find_failures,
    aggregate_findings,
    suspects,
)
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.plans.warehouse import Warehouse
from tripflow.session import map_concurrently
from tripflow.sources import files
from tripflow.sources.tables import BATCH, MONTH, BatchTable, Table, write

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = {
    **dict.fromkeys(("feed", "column_name", "check_type", "severity"), "string"),
    "failures": "bigint",
    "status": "string",
}
_MONTH_PARTITION_PATTERN = re.compile(rf"/{MONTH}=(-?\d+)/[^/]+/[^/]+$")


class CheckOutcome(NamedTuple):
    """The stored report, and whether any error-level check failed."""

    report: DataFrame
    failed: bool


def check_report(silver: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per feed and check, with its failure count and status."""
    return union_across_feeds(
        silver, lambda trips, feed: count_failures(trips, feed.checks)
    )


def find_failing_trips(silver: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row per trip and failed check, so that failures can be traced and fixed."""
    return union_across_feeds(
        silver,
        lambda trips, feed: find_failing_rows(
            trips, feed.checks, f"{feed.id_column} AS trip_id"
        ),
    )


def check_silver(warehouse: Warehouse, feeds: Iterable[Feed] = FEEDS) -> CheckOutcome:
    """Report on the full silver tables, scanning only the month partitions that changed since they were last checked."""

    def check_feed(feed: Feed) -> tuple[Feed, DataFrame]:
        return feed, aggregate_findings(
            _refresh_monthly_findings(warehouse, feed), feed.checks
        )

    reports = dict(map_concurrently(warehouse.spark, check_feed, feeds))
    return publish_report(
        union_across_feeds(reports, lambda report, _: report),
        warehouse.audit_path("check_report"),
    )


def publish_report(check_results: DataFrame, path: str) -> CheckOutcome:
    """Overwrite the report partitions of the feeds in ``check_results``, and log error-level failures across all feeds."""
    write(check_results, path, "overwrite", "feed", keep_other_partitions=True)
    report = Table(check_results.sparkSession, path, _REPORT_SCHEMA).read()
    failed_checks = report.filter("status = 'fail'").collect()
    if failed_checks:
        details = ", ".join(
            f"{row.feed}.{row.column_name} {row.check_type} ({row.failures})"
            for row in failed_checks
        )
        logger.warning("%d error-level checks failed: %s", len(failed_checks), details)
    return CheckOutcome(report, bool(failed_checks))


def _refresh_monthly_findings(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Update and return the stored findings for every month. They are additive because a trip id never spans months.

    A manifest maps each month's fingerprint, which covers its files and the checks, to the batch with its findings.
    """
    silver = warehouse.silver(feed)
    fingerprints = _month_fingerprints(silver.read_complete(), feed)
    findings = BatchTable(
        silver.spark,
        warehouse.audit_path(f"findings_{feed.name}"),
        FINDING_COLUMNS | {MONTH: "int"},
    )
    manifest_path = f"{findings.path}/_batches"
    batch_ids: dict[str, int] = files.read_json_file(silver.spark, manifest_path) or {}
    if changed_months := [
        month for month, digest in fingerprints.items() if digest not in batch_ids
    ]:
        batch_id = (
            max(files.partition_values(silver.spark, findings.path, BATCH), default=-1)
            + 1
        )
        with suspects(silver.read_months(changed_months), feed.checks) as trips:
            findings.write_batch(find_failures(trips, feed.checks, MONTH), batch_id)
        batch_ids = {
            digest: batch_ids.get(digest, batch_id) for digest in fingerprints.values()
        }
        files.write_note(silver.spark, manifest_path, json.dumps(batch_ids))
    is_current = is_in(
        f"concat({BATCH}, '/', {MONTH})",
        (f"{batch_ids[digest]}/{month}" for month, digest in fingerprints.items()),
    )
    return (
        Table(silver.spark, findings.path, {**findings.schema, BATCH: "bigint"})
        .read()
        .filter(is_current)
    )


def _month_fingerprints(silver: DataFrame, feed: Feed) -> dict[int, str]:
    """Hash each month's file paths together with the feed's checks. Paths suffice because files are immutable."""
    hashers = defaultdict(lambda: hashlib.sha256(repr(feed.checks).encode()))
    for path_match in map(_MONTH_PARTITION_PATTERN.search, sorted(silver.inputFiles())):
        hashers[int(path_match[1])].update(path_match[0].encode())
    return {month: hasher.hexdigest() for month, hasher in hashers.items()}
