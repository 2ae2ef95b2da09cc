"""Streaming data quality monitoring for metered trip records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.feeds import DELIVERY_COLUMNS
from tripflow.functions.expressions import named_columns, share_of_group_total
from tripflow.operators.labels import label
from tripflow.session import map_concurrently
from tripflow.sources.tables import BatchTable
from tripflow.streaming.runner import BronzeFiles, process_available_batches

_COUNT_KEY_SCHEMA = DELIVERY_COLUMNS | {
    "row_quality_flag": "string",
    "quarantined": "boolean",
}


class QualityMonitorResult(NamedTuple):
    """Accepted and quarantined rows, with row counts and shares per delivery and quality label."""

    accepted: DataFrame
    quarantined: DataFrame
    label_counts: DataFrame


def monitor_quality(source: BronzeFiles, folder: str) -> QualityMonitorResult:
    """Label a metered feed's new rows, quarantine invalid ones and count rows per label. Duplicates are kept."""
    spark, feed = source.spark, source.feed
    labelled_schema = feed.bronze_schema | {
        labelling.column: "string" for labelling in feed.labellings
    }
    accepted_table = BatchTable(spark, f"{folder}/accepted", labelled_schema)
    quarantine_table = BatchTable(spark, f"{folder}/quarantined", labelled_schema)
    counts_table = BatchTable(
        spark, f"{folder}/label_counts", _COUNT_KEY_SCHEMA | {"row_count": "bigint"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = [
            (accepted_table, batch_df.filter("NOT quarantined")),
            (quarantine_table, batch_df.filter("quarantined")),
            (
                counts_table,
                batch_df.groupBy(*_COUNT_KEY_SCHEMA).agg(
                    *named_columns(row_count="count(*)")
                ),
            ),
        ]
        map_concurrently(
            spark, lambda output: output[0].write_batch(output[1], batch_id), outputs
        )

    labelled_df = label(source.stream(), feed.labellings).selectExpr(
        "*", f"{feed.is_rejected} AS quarantined"
    )
    process_available_batches(labelled_df, f"{folder}/checkpoint", process_batch)

    totals_df = (
        counts_table.read()
        .groupBy(*_COUNT_KEY_SCHEMA)
        .agg(*named_columns(row_count="sum(row_count)"))
    )
    share_expr = f"{share_of_group_total('row_count', *DELIVERY_COLUMNS)} AS share"
    label_counts_df = totals_df.selectExpr(
        *DELIVERY_COLUMNS, "row_quality_flag", "row_count", "quarantined", share_expr
    )
    return QualityMonitorResult(
        accepted_table.read(), quarantine_table.read(), label_counts_df
    )
