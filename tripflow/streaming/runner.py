"""Shared helpers for discovering files and running streaming queries to completion."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import Feed
from tripflow.sources import files
from tripflow.sources.tables import IncompleteTableError, Schema, schema_to_ddl

FILES_PER_BATCH = 10_000


def read_file_stream(
    spark: SparkSession,
    pattern: str,
    file_format: str,
    schema: Schema,
    files_per_batch: int,
) -> DataFrame:
    """Return a streaming DataFrame of the files at or below a glob pattern.

    By default Spark silently skips files more than a week older than the newest one. Monthly files are
    often older than that on arrival, so ``maxFileAge`` is effectively disabled.
    """
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        "maxFilesPerTrigger": str(files_per_batch),
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema_to_ddl(schema))
        .options(**options)
        .load(pattern)
    )


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all currently available micro-batches and return, raising if the query fails.

    After a failure the last batch is replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class BronzeFiles:
    """A streaming source for a feed's bronze Parquet files at or below ``path``."""

    spark: SparkSession
    path: str
    feed: Feed
    files_per_batch: int = FILES_PER_BATCH

    def stream(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            raise IncompleteTableError(self.path)
        pattern = files.to_stream_glob(self.path)
        return read_file_stream(
            self.spark,
            pattern,
            "parquet",
            self.feed.bronze_schema,
            self.files_per_batch,
        )
