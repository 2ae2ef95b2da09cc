"""Streaming deduplication that emits each trip key exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.times import utc_day
from tripflow.operators.groups import join_by_group
from tripflow.sources.tables import BatchTable, get_distinct_months
from tripflow.streaming.runner import BronzeFiles, process_available_batches


def append_new_trip_keys(source: BronzeFiles, folder: str) -> DataFrame:
    """Append the trip keys that aren't already in the output table.

    Duplicates can arrive arbitrarily late, so keys can never expire. To avoid storing every key a
    second time in a state store, each batch is anti-joined against the output table itself, reading
    only the pickup months present in the batch.
    """
    feed = source.feed
    key_schema = {
        column: dtype for column, dtype in feed.raw_schema.items() if column in feed.key
    }
    keys_table = BatchTable(
        source.spark, f"{folder}/trips", key_schema, event_time=utc_day(feed.pickup)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = batch_df.selectExpr(*key_schema)
        existing_keys_df = keys_table.read(
            get_distinct_months(batch_keys_df, keys_table.event_time),
            before_batch=batch_id,
        )
        keys_table.write_batch(
            join_by_group(
                batch_keys_df.distinct(),
                existing_keys_df,
                list(key_schema),
                "left_anti",
            ),
            batch_id,
        )

    process_available_batches(
        source.stream().selectExpr(*key_schema), f"{folder}/checkpoint", process_batch
    )
    return keys_table.read()
