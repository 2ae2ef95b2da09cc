"""Incrementally maintain cleaned trips and their daily summary from a stream of bronze rows.

Unlike a batch refresh, a stream can't assume that rows are processed in ingestion order. Invalid rows are
therefore dropped first, and valid rows are deduplicated against the stored records, keeping the latest per
trip. That makes the result independent of processing order, batch boundaries and replays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL
from tripflow.operators.dedup import keep_first, latest_first_order
from tripflow.operators.labels import label
from tripflow.plans.gold import recompute_groups, summary_table
from tripflow.plans.silver import conform, deduplicate_and_label, filter_valid
from tripflow.session import cached
from tripflow.sources.monthly import MonthlyTable, get_distinct_weeks
from tripflow.sources.tables import with_week
from tripflow.streaming.runner import BronzeFiles, process_available_batches


@dataclass(frozen=True)
class StreamingTripsTable:
    """Table of a feed's cleaned trips, stored at ``path`` and maintained by a stream.

    In addition to the silver columns, the table stores ``reported_<column>`` for each detail column that
    silver modifies or drops, because ties between duplicates are broken on the raw values.
    """

    source: BronzeFiles
    path: str

    @property
    def table(self) -> MonthlyTable:
        feed = self.source.feed
        schema = feed.silver_schema | {
            f"reported_{column}": feed.raw_schema[column] for column in self._reported
        }
        return MonthlyTable(
            self.source.spark, self.path, schema, (feed.id_column,), feed.pickup
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*self.source.feed.silver_schema)

    def absorb(self, bronze_df: DataFrame) -> DataFrame:
        """Upsert a batch of bronze rows into the table and return the batch's valid rows in the silver schema."""
        feed, table = self.source.feed, self.table
        valid_df = filter_valid(label(bronze_df, feed.labellings), feed)
        latest_df = conform(
            deduplicate_and_label(valid_df, feed),
            feed,
            *(f"{column} AS reported_{column}" for column in self._reported),
        )
        if table.exists():
            table.recover()
            tiebreak_columns = [
                f"reported_{column}" if column in self._reported else column
                for column in feed.details
            ]
            with cached(latest_df):
                existing_df = table.read_weeks(
                    get_distinct_weeks(with_week(latest_df, table.event_time))
                ).drop(*table.partitions)
                matched_df = existing_df.join(latest_df, list(table.key), "left_semi")
                table.upsert(
                    keep_first(
                        matched_df.unionByName(latest_df),
                        table.key,
                        latest_first_order(ARRIVAL, tiebreak_columns),
                    )
                )
        else:
            table.replace(latest_df)
        return conform(valid_df, feed)

    @property
    def _reported(self) -> list[str]:
        """The raw tie-breaking columns that silver fills with defaults, renames or drops."""
        feed = self.source.feed
        return [
            column
            for column in feed.details
            if column in feed.defaults or column not in feed.silver_columns
        ]


def maintain_trips(source: BronzeFiles, folder: str) -> DataFrame:
    """Upsert the bronze rows added since the last run into the cleaned trips table."""
    trips = StreamingTripsTable(source, f"{folder}/trips")
    process_available_batches(
        source.stream(),
        f"{folder}/checkpoint",
        lambda batch_df, _: trips.absorb(batch_df),
    )
    return trips.read()


def maintain_daily_summary(source: BronzeFiles, folder: str) -> DataFrame:
    """Upsert cleaned yellow trips and recompute the daily summary groups affected by each micro-batch."""
    trips = StreamingTripsTable(source, f"{folder}/trips")
    summary = summary_table(source.spark, f"{folder}/summary")

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        recompute_groups(trips.absorb(batch_df), trips.table, summary)

    process_available_batches(source.stream(), f"{folder}/checkpoint", apply_batch)
    return summary.read()
