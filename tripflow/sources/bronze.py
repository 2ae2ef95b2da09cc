"""Bronze tables that store each raw row exactly once, unchanged, with its source file and ingestion timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import ARRIVAL, Feed
from tripflow.functions.expressions import literal, quoted
from tripflow.functions.times import from_micros, to_micros
from tripflow.operators.rescue import RESCUE_COLUMNS
from tripflow.sources import files
from tripflow.sources.tables import BATCH, DeclaredTable, Schema, write

_ARRIVAL_PARTITION_COLUMN = "arrival_micros"


def add_ingestion_timestamp(df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add the ingestion timestamp, which downstream layers use to identify new rows."""
    return df.selectExpr("*", f"{literal(ingested_at)} AS {ARRIVAL}")


@dataclass(frozen=True)
class BronzeTable(DeclaredTable):
    """A feed's bronze table, partitioned by batch ID and ingestion timestamp.

    Filtering on the ingestion timestamp prunes older batches without opening any files. Batches are published only
    once fully written, and their files are immutable, so streaming readers see each row once.
    """

    partitions: ClassVar[Schema] = {
        BATCH: "bigint",
        _ARRIVAL_PARTITION_COLUMN: "bigint",
    }

    @classmethod
    def of_feed(cls, spark: SparkSession, path: str, feed: Feed) -> BronzeTable:
        return cls(spark, path, feed.bronze_schema | RESCUE_COLUMNS)

    @property
    def delivered_schema(self) -> dict[str, str]:
        """The schema that source files are conformed to."""
        return {
            name: dtype
            for name, dtype in self.schema.items()
            if name not in (ARRIVAL, *RESCUE_COLUMNS)
        }

    @property
    def checkpoint(self) -> str:
        """The ingestion checkpoint path. It is inside the table folder because the two must stay in sync."""
        return f"{self.path}/_checkpoint"

    def is_complete(self) -> bool:
        """Return whether ingestion has run and no batch is partially published.

        A partial publish can happen on file systems that implement rename as a copy.
        """
        started_batch_ids = filter(
            self.has_batch, files.partition_values(self.spark, self._incoming, BATCH)
        )
        staging_paths = [
            files.get_partition_path(self._incoming, BATCH, batch_id)
            for batch_id in started_batch_ids
        ]
        return self.exists() and not (
            staging_paths and self._scan(staging_paths, self._incoming).inputFiles()
        )

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self.spark, self._folder(batch_id))

    def read_partitioned(self) -> DataFrame:
        df = super().read_partitioned()
        ingestion_expr = f"timestamp_micros({_ARRIVAL_PARTITION_COLUMN}) AS {ARRIVAL}"
        return df.selectExpr(
            *(
                ingestion_expr if column == ARRIVAL else quoted(column)
                for column in df.columns
            )
        )

    def arrival_of(self, batch_id: int) -> datetime | None:
        """Return a batch's ingestion timestamp, or ``None`` if the batch does not exist."""
        timestamps = files.partition_values(
            self.spark, self._folder(batch_id), _ARRIVAL_PARTITION_COLUMN
        )
        return from_micros(max(timestamps)) if timestamps else None

    def write_batch(self, df: DataFrame, batch_id: int, ingested_at: datetime) -> None:
        """Write a batch with its ingestion timestamp. If an earlier attempt started publishing, its data is kept."""
        if not self.has_batch(batch_id):
            batch_df = self._declared(
                add_ingestion_timestamp(df, ingested_at)
            ).selectExpr(
                "*", f"{to_micros(ingested_at)}L AS {_ARRIVAL_PARTITION_COLUMN}"
            )
            write(
                batch_df,
                files.get_partition_path(self._incoming, BATCH, batch_id),
                "overwrite",
                _ARRIVAL_PARTITION_COLUMN,
            )
        self.finish_batch(batch_id)

    def finish_batch(self, batch_id: int) -> None:
        """Publish any remaining staged files of a fully written batch."""
        staging_path = files.get_partition_path(self._incoming, BATCH, batch_id)
        if files.exists(self.spark, staging_path):
            files.move_into(self.spark, staging_path, self._folder(batch_id))

    @property
    def _incoming(self) -> str:
        return f"{self.path}/_incoming"

    def _folder(self, batch_id: int) -> str:
        return files.get_partition_path(self.path, BATCH, batch_id)
