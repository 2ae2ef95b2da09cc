"""Keyed tables partitioned by month and week and maintained with upserts."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import product
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.expressions import is_in, named_columns
from tripflow.functions.times import WEEKS_PER_MONTH, from_micros, to_micros
from tripflow.operators.incremental import high_water_mark
from tripflow.operators.sieve import split_by_bitmap_filter
from tripflow.session import cached, map_concurrently, side_session
from tripflow.sources import files
from tripflow.sources.tables import (
    MONTH,
    WEEK,
    DeclaredTable,
    IncompleteTableError,
    Schema,
    clustered_by_week,
    schema_to_ddl,
    overwrite_table,
    with_week,
    write,
)

logger = logging.getLogger(__name__)

# A partition key: the month (e.g. 202501) and the week number within that month.
Week = tuple[int, int]

# Shuffle before writing if the output files would otherwise average fewer rows than this.
MIN_FILE_ROWS = 10_000

_AGGREGATES_FROM_FOOTERS = (
    ("spark.sql.sources.useV1SourceList", ""),
    ("spark.sql.parquet.aggregatePushdown", "true"),
)


class _TableMetadata(NamedTuple):
    """Sidecar metadata for a built table: the weeks a pending commit replaces and the pinned high-water mark, if any."""

    replacing: list[Week] | None = None
    held_micros: int | None = None


def get_distinct_weeks(df: DataFrame) -> set[Week]:
    """Return the distinct weeks in ``df``, which must have both partition columns."""
    return set(map(tuple, df.select(MONTH, WEEK).distinct().collect()))


def get_week_sizes(spark: SparkSession, folders: Mapping[Week, str]) -> dict[Week, int]:
    """Return the size in bytes of each existing week partition, without opening any files."""
    return {
        week: files.folder_size_bytes(spark, folder)
        for week, folder in folders.items()
        if files.exists(spark, folder)
    }


def get_clustered_weeks(df: DataFrame) -> set[Week]:
    """Return the weeks whose rows are clustered well enough to be written without a shuffle."""
    task_counts_df = (
        df.selectExpr(MONTH, WEEK, "spark_partition_id() AS task")
        .groupBy(MONTH, WEEK, "task")
        .count()
    )
    return get_distinct_weeks(
        task_counts_df.groupBy(MONTH, WEEK)
        .agg(*named_columns(size="avg(count)"))
        .filter(f"size >= {MIN_FILE_ROWS}")
    )


def week_filter_expr(weeks: Collection[Week]) -> str:
    return is_in(
        f"{MONTH} * 10 + {WEEK}", sorted(month * 10 + week for month, week in weeks)
    )


@dataclass(frozen=True)
class MonthlyTable(DeclaredTable):
    """A table with one row per ``key``, partitioned by the month and week of ``event_time``.

    The key must determine the event date. This lets an upsert compare keys only in the partitions its batch
    touches, and rewrite a partition only to replace a row in it. Other partitions are only appended to.

    Each change is first fully written to a staging directory inside the table and recorded in the metadata.
    If the commit is interrupted, the table is considered incomplete and the next writer finishes the commit first.
    """

    key: tuple[str, ...]
    event_time: str

    partitions: ClassVar[Schema] = {MONTH: "int", WEEK: "int"}

    def months(self) -> list[int]:
        """List the months that have a partition directory."""
        return files.partition_values(self.spark, self.path, MONTH)

    def read_months(self, months: Collection[int]) -> DataFrame:
        """Read the given months, including the partition columns, without listing files in other months."""
        folders = [
            files.get_partition_path(self.path, MONTH, month)
            for month in self.months()
            if month in months
        ]
        return self._scan(folders, self.path)

    def read_weeks(self, weeks: Collection[Week]) -> DataFrame:
        return self.read_months({month for month, _ in weeks}).filter(
            week_filter_expr(weeks)
        )

    def is_built(self) -> bool:
        """Return whether the metadata records a completed initial load."""
        return self._read_note() is not None

    def is_complete(self) -> bool:
        metadata = self._read_note()
        return metadata is not None and metadata.replacing is None

    def mark(self, timestamp_column: str) -> datetime | None:
        """Return the high-water mark: the maximum of ``timestamp_column``, capped at the pinned mark if there is one."""
        latest = high_water_mark(
            self.latest_in_footers(timestamp_column), timestamp_column
        )
        held_mark = self.held_mark()
        return min(latest, held_mark) if latest and held_mark else latest

    def latest_in_footers(self, timestamp_column: str) -> DataFrame:
        """Return one row with the maximum of ``timestamp_column``, using only Parquet footer statistics.

        Spark uses these statistics only for numeric columns, and looks them up by column position.
        """
        reader = side_session(self.spark, *_AGGREGATES_FROM_FOOTERS).read.schema(
            schema_to_ddl({**self.schema, timestamp_column: "bigint"})
        )
        micros_df = reader.parquet(
            files.escape_glob(self.path), recursiveFileLookup=True
        )
        return micros_df.selectExpr(
            f"timestamp_micros(max({timestamp_column})) AS {timestamp_column}"
        )

    def totals_in_footers(self, timestamp_column: str) -> DataFrame:
        """Return ``latest_in_footers`` plus ``row_count`` for a complete table. Both are null if it is empty."""
        if not self.is_complete():
            raise IncompleteTableError(self.path)
        reader = side_session(self.spark, *_AGGREGATES_FROM_FOOTERS).read.schema(
            schema_to_ddl({**self.schema, timestamp_column: "bigint"})
        )
        micros_df = reader.parquet(
            files.escape_glob(self.path), recursiveFileLookup=True
        )
        return micros_df.selectExpr(
            "count(*) AS row_count",
            f"timestamp_micros(max({timestamp_column})) AS {timestamp_column}",
        )

    def held_mark(self) -> datetime | None:
        """Return the high-water mark pinned by the last write, if it processed only some of the later rows."""
        micros = (self._read_note() or _TableMetadata()).held_micros
        return None if micros is None else from_micros(micros)

    def replace(
        self, df: DataFrame, is_scan: bool = False, held_mark: datetime | None = None
    ) -> None:
        """Overwrite the table. Set ``is_scan`` to skip the shuffle if ``df`` is a scan already clustered by week."""
        if self.is_built():
            files.write_note(self.spark, self._note, "")
        write(self._arranged(df, is_scan), self.path, "overwrite", *self.partitions)
        self._write_note(None, held_mark)

    def upsert(
        self,
        batch_df: DataFrame,
        is_scan: bool = False,
        held_mark: datetime | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Replace rows with matching keys and insert the rest. ``batch_df`` must have one row per key.

        ``withdrawn`` holds the keys and event times of the existing rows to delete. It defaults to those of the
        batch and, if given, must include them. The batch is evaluated once: its keys are read back from staging.
        """
        self.recover()
        if not self.exists():
            self.replace(batch_df, is_scan, held_mark)
            return
        with self._staged(self._arranged(batch_df, is_scan)) as staged_df:
            if withdrawn is None:
                keys_df, weeks = staged_df, self._weeks_below(self._staged_new)
            else:
                keys_df = with_week(withdrawn, self.event_time)
                weeks = get_distinct_weeks(keys_df)
            if not weeks:
                self._write_note(None, held_mark)
                return
            with cached(
                self._stored_among(keys_df.select(*self.key, MONTH, WEEK), weeks)
            ) as matched_df:
                if weeks_to_replace := get_distinct_weeks(matched_df):
                    candidates_df, unaffected_df = self._sift(
                        self.read_weeks(weeks_to_replace), matched_df
                    )
                    retained_df = unaffected_df.unionByName(
                        candidates_df.join(matched_df, list(self.key), "left_anti")
                    )
                    write(
                        retained_df,
                        self._staged_survivors,
                        "overwrite",
                        *self.partitions,
                    )
            self._change(weeks_to_replace, held_mark)

    def replace_months(
        self,
        df: DataFrame,
        months: Collection[int],
        held_mark: datetime | None = None,
        is_scan: bool = False,
    ) -> None:
        """Overwrite the given months, including those with no rows in ``df``. ``df`` may be read from this table."""
        self.recover()
        with self._staged(self._arranged(df, is_scan)):
            self._change(set(product(months, range(WEEKS_PER_MONTH))), held_mark)

    def recover(self) -> None:
        """Finish any pending or interrupted commit. Writers must call this before reading the table."""
        metadata = self._read_note()
        if metadata is not None and metadata.replacing is not None:
            weeks_to_replace = set(map(tuple, metadata.replacing))
            if not files.exists(
                self.spark, overwrite_marker := f"{self._staging}/_overwritten"
            ):
                self._overwrite(weeks_to_replace)
                files.write_note(self.spark, overwrite_marker, "")
            self._move_in(weeks_to_replace)
            self._write_note(None, self.held_mark())

    def _stored_among(self, keys_df: DataFrame, weeks: set[Week]) -> DataFrame:
        """Return the given keys that exist in the table. In each shared week, the smaller side prefilters the larger."""
        stored_sizes = get_week_sizes(
            self.spark, {week: self._folder(self.path, week) for week in weeks}
        )
        staged_sizes = get_week_sizes(
            self.spark,
            {week: self._folder(self._staged_new, week) for week in stored_sizes},
        )
        stored_df = self.read_weeks(stored_sizes).select(*keys_df.columns)
        keys_df = keys_df.filter(week_filter_expr(stored_sizes))
        batch_is_smaller = week_filter_expr(
            [
                week
                for week, size in stored_sizes.items()
                if staged_sizes.get(week, 0) <= size
            ]
        )
        filter_keys_df = keys_df.filter(batch_is_smaller).union(
            stored_df.filter(f"NOT ({batch_is_smaller})")
        )
        (stored_candidates_df, _), (batch_candidates_df, _) = self._sift(
            stored_df, filter_keys_df
        ), self._sift(keys_df, filter_keys_df)
        return stored_candidates_df.select(*self.key).join(
            batch_candidates_df, list(self.key)
        )

    def _sift(
        self, df: DataFrame, filter_keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return split_by_bitmap_filter(
            df,
            filter_keys_df,
            ", ".join(
                f"CAST({column} AS {self.schema[column]})" for column in self.key
            ),
        )

    def _arranged(self, df: DataFrame, is_scan: bool) -> DataFrame:
        return (with_week if is_scan else clustered_by_week)(
            self._declared(df), self.event_time
        )

    @contextmanager
    def _staged(self, new_df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``new_df`` and yield the staged rows. If the block fails, the staged files are kept for ``recover``."""
        yield overwrite_table(
            new_df.selectExpr("*", "'new' AS origin"),
            self._staging,
            "origin",
            *self.partitions,
        )
        file_system, staging_path = files.resolve_hadoop_path(self.spark, self._staging)
        file_system.delete(staging_path, True)

    def _change(self, weeks_to_replace: set[Week], held_mark: datetime | None) -> None:
        """Commit the staged rows. Existing rows in ``weeks_to_replace`` are retained only if they were also staged."""
        logger.info("Rewriting %d weeks of %s", len(weeks_to_replace), self.path)
        self._write_note(weeks_to_replace, held_mark)
        self.recover()

    def _overwrite(self, weeks_to_replace: set[Week]) -> None:
        """Overwrite the given weeks with a copy of their staged new rows. Idempotent until staged files are moved."""
        new_path = self._staged_new
        weeks_with_new_rows = self._weeks_below(new_path) & weeks_to_replace
        if weeks_with_new_rows:
            df = self._scan(
                [self._folder(new_path, week) for week in weeks_with_new_rows], new_path
            )
            write(
                df, self.path, "overwrite", *self.partitions, keep_other_partitions=True
            )
        for folder in (
            self._folder(self.path, week)
            for week in weeks_to_replace - weeks_with_new_rows
        ):
            if files.exists(self.spark, folder):
                write(self._declared(self.read_months([])), folder, "overwrite")

    def _move_in(self, weeks_to_replace: set[Week]) -> None:
        """Move the remaining staged files into the table, so retained rows are written only once. Idempotent."""
        new_path = self._staged_new
        retained_path = self._staged_survivors

        def move_partition(root: str, week: Week) -> None:
            files.move_into(
                self.spark, self._folder(root, week), self._folder(self.path, week)
            )

        map_concurrently(
            self.spark,
            partial(move_partition, retained_path),
            self._weeks_below(retained_path),
        )
        map_concurrently(
            self.spark,
            partial(move_partition, new_path),
            self._weeks_below(new_path) - weeks_to_replace,
        )

    def _weeks_below(self, root: str) -> set[Week]:
        return {
            (month, week)
            for month in files.partition_values(self.spark, root, MONTH)
            for week in files.partition_values(
                self.spark, files.get_partition_path(root, MONTH, month), WEEK
            )
        }

    def _folder(self, root: str, week: Week) -> str:
        return files.get_partition_path(
            files.get_partition_path(root, MONTH, week[0]), WEEK, week[1]
        )

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging/rows"

    @property
    def _staged_new(self) -> str:
        return f"{self._staging}/origin=new"

    @property
    def _staged_survivors(self) -> str:
        return f"{self._staging}/origin=stored"

    @property
    def _note(self) -> str:
        return f"{self.path}/_note"

    def _read_note(self) -> _TableMetadata | None:
        """Read the table metadata. An empty or partially written file counts as missing and triggers a full reload."""
        fields = files.read_json_file(self.spark, self._note)
        return None if fields is None else _TableMetadata(**fields)

    def _write_note(
        self, weeks_to_replace: set[Week] | None, held_mark: datetime | None
    ) -> None:
        metadata = _TableMetadata(
            None if weeks_to_replace is None else sorted(weeks_to_replace),
            held_mark and to_micros(held_mark),
        )
        if metadata != self._read_note():
            files.write_note(self.spark, self._note, json.dumps(metadata._asdict()))
