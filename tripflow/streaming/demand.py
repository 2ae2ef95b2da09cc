"""Streaming pickup counts per zone over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from tripflow.functions.expressions import named_columns
from tripflow.functions.money import money_sum
from tripflow.functions.times import utc_day
from tripflow.session import overriding
from tripflow.sources.monthly import MonthlyTable
from tripflow.streaming.runner import BronzeFiles, process_available_batches

DEMAND_SCHEMA = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "pulocationid": "int",
    "pickups": "bigint",
    "total_fare": "double",
}

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def track_zone_demand(
    source: BronzeFiles, folder: str, length: str = "1 hour", step: str = "30 minutes"
) -> DataFrame:
    """Count raw high-volume for-hire (FHVHV) pickups and sum their fares per zone and window.

    The state holds one small row per zone and window, regardless of trip volume. Windows are never finalized,
    so the state is unbounded and is kept on disk in RocksDB. Each batch emits the full totals of the windows
    it updated, so the upsert is idempotent.
    """
    key_columns = ("window_start", "pulocationid")
    demand_table = MonthlyTable(
        source.spark,
        f"{folder}/windows",
        DEMAND_SCHEMA,
        key_columns,
        utc_day("window_start"),
    )

    windowed_df = (
        source.stream()
        .filter("pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL")
        .select(
            window("pickup_datetime", length, step),
            "pulocationid",
            "base_passenger_fare",
        )
        .groupBy(
            *named_columns(window_start="window.start", window_end="window.end"),
            "pulocationid",
        )
        .agg(
            *named_columns(
                pickups="count(*)", total_fare=money_sum("base_passenger_fare")
            )
        )
    )
    with overriding(
        source.spark,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_STATE_STORE_PROVIDER,
    ):
        process_available_batches(
            windowed_df,
            f"{folder}/checkpoint",
            lambda batch_df, _: demand_table.upsert(batch_df),
            output_mode="update",
        )
    return demand_table.read()
