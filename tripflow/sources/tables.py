"""Tables stored as directories of plain Parquet files, using Spark's built-in reader and writer.

Each table supports one writer at a time and can be read by any tool that supports partitioned Parquet.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.expressions import is_in, quoted
from tripflow.functions.times import week_of_month, year_month
from tripflow.session import overriding
from tripflow.sources import files

Schema = Mapping[str, str]

MONTH = "year_month"
WEEK = "week_of_month"
BATCH = "batch_id"

# Maximum concurrent file writers per task. Beyond this, the task sorts its remaining rows, which may spill.
_OPEN_FILES = 16


class IncompleteTableError(ValueError):
    """Raised when a required table is missing or only partially written."""

    def __init__(self, path: str) -> None:
        super().__init__(
            f"{path} is missing or not completely loaded; run the job that writes it first."
        )


def schema_to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def write(
    rows: DataFrame,
    path: str,
    mode: str,
    *partition_by: str,
    keep_other_partitions: bool = False,
) -> None:
    """Write ``rows`` as Parquet using the given Spark save mode.

    ``keep_other_partitions`` enables dynamic partition overwrite, which replaces only the partitions
    present in ``rows``, and only after all tasks have succeeded.
    """
    options = {
        # Spark's default codec can't compress hex IDs, which make up about half of a stored trip.
        "compression": "zstd",
        "partitionOverwriteMode": "dynamic" if keep_other_partitions else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    if mode == "append":
        # Without a unique attempt ID, appends share a staging directory and would commit a crashed append's files.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbelow(2**31))
    with (
        # Spark's default timestamp encoding has no statistics, which prevents data skipping on timestamp filters.
        overriding(
            rows.sparkSession,
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        ),
        overriding(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_OPEN_FILES),
        ),
    ):
        rows.write.options(**options).parquet(path, mode, list(partition_by) or None)


def get_distinct_months(rows: DataFrame, day: str) -> list[int]:
    """Return the sorted distinct months (e.g. 202501) of a date or wall-clock timestamp expression."""
    return sorted(
        row[0] for row in rows.selectExpr(year_month(day)).distinct().collect()
    )


def with_week(rows: DataFrame, day: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"{year_month(day)} AS {MONTH}", f"{week_of_month(day)} AS {WEEK}"
    )


def clustered_by_week(rows: DataFrame, day: str) -> DataFrame:
    """Add month and week columns and rebalance, so a write partitioned by either gives few, evenly sized files.

    Otherwise every task would write a small file for every week. Spark splits large weeks across
    tasks according to their size, so a skewed week doesn't become a bottleneck.
    """
    return with_week(rows, day).hint("rebalance", MONTH, WEEK)


@dataclass(frozen=True)
class DeclaredTable:
    """A table with a declared schema and one directory level per column in ``partitions``."""

    spark: SparkSession
    path: str
    schema: Schema

    partitions: ClassVar[Schema] = {}

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the table has been written, even if empty, and has no unfinished write."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the current contents, which are empty before the first write. Intended for the table's writer."""
        return self._declared(self.read_partitioned())

    def read_complete(self) -> DataFrame:
        """Read the table, raising if it is incomplete so that downstream jobs don't silently use partial data."""
        if not self.is_complete():
            raise IncompleteTableError(self.path)
        return self.read()

    def read_partitioned(self) -> DataFrame:
        """Like ``read``, but include the partition columns so that filters on them can prune partitions."""
        return self._scan([self.path] if self.exists() else [], self.path)

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*map(quoted, self.schema))

    def _scan(self, folders: Collection[str], base_path: str) -> DataFrame:
        schema = {**self.schema, **self.partitions}
        if not folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema_to_ddl(schema))
            .option("basePath", base_path)
            .parquet(*map(files.escape_glob, folders))
        )


class Table(DeclaredTable):
    """A table stored in a single directory, optionally partitioned by some of its own columns."""

    def replace(self, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite the table. ``rows`` must not be read from this table."""
        write(self._declared(rows), self.path, "overwrite", *partition_by)

    def append(self, rows: DataFrame) -> None:
        write(self._declared(rows), self.path, "append")


def overwrite_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored rows."""
    table = Table(rows.sparkSession, path, dict(rows.dtypes))
    table.replace(rows, *partition_by)
    return table.read()


@dataclass(frozen=True)
class BatchTable(DeclaredTable):
    """An append-only streaming sink, partitioned by batch ID and optionally by the month of ``event_time``.

    A replayed batch overwrites its own partition, so every row is stored exactly once.
    """

    event_time: str | None = None

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        batch_path = files.get_partition_path(self.path, BATCH, batch_id)
        projected_df = self._declared(rows)
        if self.event_time is None:
            write(projected_df, batch_path, "overwrite")
        else:
            write(
                clustered_by_week(projected_df, self.event_time).drop(WEEK),
                batch_path,
                "overwrite",
                MONTH,
            )

    def read(
        self, months: Collection[int] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions by ``months`` and ``before_batch`` if given."""
        partition_schema = {BATCH: "bigint"} | (
            {MONTH: "int"} if self.event_time else {}
        )
        rows = Table(self.spark, self.path, {**self.schema, **partition_schema}).read()
        if months is not None:
            rows = rows.filter(is_in(MONTH, months))
        if before_batch is not None:
            rows = rows.filter(f"{BATCH} < {before_batch}")
        return rows.drop(*partition_schema)


@dataclass(frozen=True)
class EvolvingTable:
    """An append-only table with schema evolution: its schema is the union of all appended columns."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows, merging schemas by column name. Columns missing from a file are null."""
        return self.spark.read.option("mergeSchema", True).parquet(
            files.escape_glob(self.path)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows as new files. Column type changes are rejected because readers couldn't merge the schemas."""
        if files.exists(self.spark, self.path):
            stored_types = {name.lower(): dtype for name, dtype in self.read().dtypes}
            conflicting_columns = [
                name
                for name, dtype in rows.dtypes
                if stored_types.get(name.lower(), dtype) != dtype
            ]
            if conflicting_columns:
                raise ValueError(
                    f"{self.path} already holds {', '.join(conflicting_columns)} with another type."
                )
        write(rows, self.path, "append")
