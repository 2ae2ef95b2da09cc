"""Ingest raw files into bronze, loading each file exactly once.

Spark's Parquet streaming source drops undeclared columns and fails on type changes, so this module streams
the *paths* of new files instead. Each batch reads the files with their own schemas and conforms them to the
feed's declared schema, preserving nonconforming data in the rescue columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import ARRIVAL, FEEDS, Feed
from tripflow.operators.rescue import rescue_columns
from tripflow.plans.warehouse import Warehouse
from tripflow.session import map_concurrently
from tripflow.sources import files
from tripflow.sources.bronze import BronzeTable
from tripflow.sources.landing import RAW_ROOT, SOURCE_FILE
from tripflow.sources.layouts import read_grouped_by_schema
from tripflow.sources.tables import IncompleteTableError, Schema
from tripflow.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    read_file_stream,
)

_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}


def ingest_feeds(warehouse: Warehouse, at: datetime | None = None) -> None:
    """Ingest the four feeds concurrently, each with its own checkpoint.

    Blocks until all streams terminate. If one fails, its error is raised after the others finish.
    A feed with no deliveries yet gets an empty table.
    """
    if not files.exists(warehouse.spark, f"{warehouse.root}/{RAW_ROOT}"):
        raise IncompleteTableError(f"{warehouse.root}/{RAW_ROOT}")

    def ingest_feed(feed: Feed) -> None:
        files.make_folder(warehouse.spark, warehouse.bronze(feed).path)
        if files.exists(warehouse.spark, warehouse.raw_path(feed)):
            ingest(
                files.to_stream_glob(warehouse.raw_path(feed)),
                warehouse.bronze(feed),
                at,
            )

    map_concurrently(warehouse.spark, ingest_feed, FEEDS)


def ingest(
    pattern: str,
    bronze: BronzeTable,
    at: datetime | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append unprocessed files matching a glob pattern to a bronze table.

    The arrival timestamp is ``at`` or, by default, the current time: one value per batch, increasing across batches.
    """

    def process_batch(paths_df: DataFrame, batch_id: int) -> None:
        if bronze.has_batch(batch_id):
            bronze.finish_batch(batch_id)
        elif paths := [row.path for row in paths_df.collect()]:
            df = read_raw_files(bronze.spark, paths, bronze.delivered_schema)
            bronze.write_batch(
                df,
                batch_id,
                _next_arrival_timestamp(at, bronze.arrival_of(batch_id - 1)),
            )

    new_files_df = read_file_stream(
        bronze.spark, pattern, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
    )
    process_available_batches(
        new_files_df.selectExpr("path"), bronze.checkpoint, process_batch
    )


def read_raw_files(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read files, conform them to ``schema`` (which includes ``source_file``) and add the rescue columns.

    ``source_file`` is the name the file was landed under, falling back to the file's ``source_file`` column
    and then to its file name. Any arrival timestamp in the file is dropped, since ingestion assigns a new one.
    """
    dfs = []
    for raw_folder, group in groupby(
        sorted(paths, key=_get_landing_folder), key=_get_landing_folder
    ):
        options = (
            {"basePath": raw_folder} if raw_folder else {"recursiveFileLookup": "true"}
        )
        dfs += read_grouped_by_schema(spark, list(group), **options)

    def conform_to_schema(df: DataFrame) -> DataFrame:
        if SOURCE_FILE not in map(str.lower, df.columns):
            df = df.selectExpr(
                "*", f"{files.decoded('_metadata.file_name')} AS {SOURCE_FILE}"
            )
        return rescue_columns(df.drop(ARRIVAL), schema)

    return reduce(DataFrame.unionByName, map(conform_to_schema, dfs))


def _get_landing_folder(path: str) -> str:
    """Return the raw directory of a landed part file, or an empty string if the file was added another way."""
    return path.rpartition("/")[0].rpartition(f"/{SOURCE_FILE}=")[0]


def _next_arrival_timestamp(
    at: datetime | None, previous_arrival: datetime | None
) -> datetime:
    """Return ``at`` or the current time, advanced past ``previous_arrival`` if the clock moved backwards.

    Silver would never pick up rows with a timestamp below its high-water mark.
    """
    candidate = at or datetime.now(timezone.utc)
    if previous_arrival is None or previous_arrival == at:
        return candidate
    return max(candidate, previous_arrival + timedelta(microseconds=1))
