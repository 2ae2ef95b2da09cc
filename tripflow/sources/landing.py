"""Land deliveries from the inbox in the raw folders.

A delivery is an inbox entry whose name ends in ``.parquet``: either a single file or a folder of part
files, as Spark writes for large datasets. Landing copies its rows to ``<raw folder>/source_file=<name>/``.
The inbox itself is never modified.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FEEDS, Feed
from tripflow.functions.expressions import literal, named_columns
from tripflow.operators.dedup import keep_latest
from tripflow.session import map_concurrently, new_scratch_path
from tripflow.sources import files
from tripflow.sources.layouts import read_grouped_by_schema
from tripflow.sources.tables import Table, schema_to_ddl, create_empty_df, write

logger = logging.getLogger(__name__)

PARQUET_SUFFIX = ".parquet"
RAW_ROOT = "raw_data"
MISC_FOLDER = f"{RAW_ROOT}/misc/"
SOURCE_FILE = "source_file"

_FILE_PATH_EXPR = "_metadata.file_path AS _path"
_LISTING_SCHEMA = {"file_name": "string", "delivered_at": "timestamp", "size": "bigint"}
_LANDING_LOG_PATH = f"{RAW_ROOT}/landed_files"
_LANDING_LOG_SCHEMA = _LISTING_SCHEMA | {"landed_at": "timestamp"}
# Substrings that identify Spark and Parquet errors caused by a delivery's contents.
_UNREADABLE_FILE_ERRORS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE",
    "PARQUET_TYPE_",
    "CANNOT_MERGE",
    "COLUMN_ALREADY_EXISTS",
    "is not a Parquet file",
)


class LandingResult(NamedTuple):
    """The names of landed deliveries and of unreadable deliveries that belong to a feed."""

    landed: list[str]
    unreadable: list[str]


def raw_folder(feed: Feed) -> str:
    """Return a feed's raw folder, relative to the warehouse root."""
    return f"{RAW_ROOT}/{feed.name}_trip/"


def target_folder_expr(file_name: str) -> str:
    """Return a SQL expression that routes a file to a raw folder by longest case-insensitive feed name prefix."""
    longest_first = sorted(FEEDS, key=lambda feed: -len(feed.name))
    when_clauses = " ".join(
        f"WHEN startswith(lower({file_name}), '{feed.name}') THEN '{raw_folder(feed)}'"
        for feed in longest_first
    )
    return f"CASE {when_clauses} ELSE '{MISC_FOLDER}' END"


def route(deliveries: DataFrame) -> DataFrame:
    """Return the raw folder, delivery count and latest ``delivered_at`` for each accepted ``file_name``."""
    return (
        deliveries.filter(
            f"endswith(file_name, '{PARQUET_SUFFIX}') AND NOT contains(file_name, '/')"
        )
        .groupBy("file_name")
        .agg(
            *named_columns(
                target_dir=target_folder_expr("file_name"),
                deliveries="count(*)",
                delivered_at="max(delivered_at)",
            )
        )
    )


def list_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Return the name, modification time and size of each delivery. A missing inbox is treated as empty."""
    listings = [create_empty_df(spark, _LISTING_SCHEMA)]
    paths = []
    for name in (
        name for name in files.list_names(spark, inbox) if name.endswith(PARQUET_SUFFIX)
    ):
        if status := _get_hidden_file_status(spark, inbox, name):
            select_list = f"{literal(name)}, timestamp_millis({status.getModificationTime()}), {status.getLen()}L"
            listings.append(spark.sql(f"SELECT {select_list}"))
        else:
            paths.append(files.escape_glob(f"{inbox}/{name}"))
    if paths:
        listings.append(
            spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
            .selectExpr("modificationTime", "length", _FILE_PATH_EXPR)
            .groupBy(*named_columns(file_name=_delivery_name_expr(spark, inbox)))
            .agg(
                *named_columns(delivered_at="max(modificationTime)", size="sum(length)")
            )
        )
    return reduce(DataFrame.union, listings)


def land(spark: SparkSession, inbox: str, root: str) -> LandingResult:
    """Land the deliveries that are new or have changed since they were last landed.

    A redelivery overwrites all rows previously landed under its name. The new part files have new names, so
    ingestion picks them up. Each raw folder updates the landing log as soon as it finishes, so a failure elsewhere
    does not cause its deliveries to land twice. An unreadable delivery does not block the others, and is reported
    until it is replaced.
    """
    files.make_folder(spark, log_path := f"{root}/{_LANDING_LOG_PATH}")
    log_df = spark.read.schema(schema_to_ddl(_LANDING_LOG_SCHEMA)).parquet(
        files.escape_glob(log_path), recursiveFileLookup=True
    )
    landed_df = keep_latest(log_df, ["file_name"], "landed_at")
    changed_df = list_inbox(spark, inbox).join(
        landed_df, list(_LISTING_SCHEMA), "left_anti"
    )
    due = changed_df.selectExpr(
        "*", f"{target_folder_expr('file_name')} AS target_dir"
    ).toArrow()

    indices_by_folder = defaultdict(list)
    for index, folder in enumerate(due["target_dir"].to_pylist()):
        indices_by_folder[folder].append(index)
    results = map_concurrently(
        spark,
        partial(_land_in_folder, spark, inbox, root),
        map(due.take, indices_by_folder.values()),
    )
    landed_names = sorted(name for result in results for name in result.landed)
    logger.info("Landed %d files from %s", len(landed_names), inbox)
    return LandingResult(
        landed_names, sorted(name for result in results for name in result.unreadable)
    )


def describe_raw_files(spark: SparkSession, root: str, pickup_column: str) -> DataFrame:
    """Return the folder, row count and ``pickup_column`` range of each non-empty landed file."""
    folder_dfs = [
        Table(
            spark,
            f"{root}/{folder}",
            {pickup_column: "timestamp", SOURCE_FILE: "string"},
        )
        .read()
        .selectExpr(
            f"{SOURCE_FILE} AS file_name",
            f"{literal(folder)} AS target_dir",
            pickup_column,
        )
        for folder in (*map(raw_folder, FEEDS), MISC_FOLDER)
    ]
    return (
        reduce(DataFrame.unionByName, folder_dfs)
        .groupBy("file_name", "target_dir")
        .agg(
            *named_columns(
                row_count="count(*)",
                first_pickup=f"min({pickup_column})",
                last_pickup=f"max({pickup_column})",
            )
        )
    )


def _land_in_folder(
    spark: SparkSession, inbox: str, root: str, due: pa.Table
) -> LandingResult:
    """Land the pending deliveries for one raw folder and record them in the landing log.

    An unreadable delivery that matches no feed only triggers a one-time warning.
    """
    names = due["file_name"].to_pylist()
    folder = due["target_dir"][0].as_py()
    # Copy deliveries that match no feed individually, so that each keeps its own schema.
    groups = [[name] for name in names] if folder == MISC_FOLDER else [names]
    failed = {
        name
        for group in groups
        for name in _copy_readable_files(spark, inbox, group, f"{root}/{folder}")
    }
    unreadable = set() if folder == MISC_FOLDER else failed
    processed_df = spark.createDataFrame(
        due.filter([name not in unreadable for name in names])
    )
    landing_log = Table(
        spark,
        f"{root}/{folder.replace(RAW_ROOT, _LANDING_LOG_PATH)}",
        _LANDING_LOG_SCHEMA,
    )
    landing_log.append(processed_df.selectExpr("*", "current_timestamp() AS landed_at"))
    return LandingResult(
        [name for name in names if name not in failed], list(unreadable)
    )


def _copy_readable_files(
    spark: SparkSession, inbox: str, names: Sequence[str], folder: str
) -> list[str]:
    """Copy deliveries, bisecting the list on read errors, and return the names of the unreadable ones."""
    try:
        _copy_files(spark, inbox, names, folder)
        return []
    except (Py4JJavaError, PySparkException) as error:
        if not (
            reason := next(
                (reason for reason in _UNREADABLE_FILE_ERRORS if reason in str(error)),
                None,
            )
        ):
            raise
    if len(names) == 1:
        logger.warning(
            "%s/%s can't be read as Parquet (%s) and stays in the inbox only.",
            inbox,
            names[0],
            reason,
        )
        return list(names)
    halves = names[: len(names) // 2], names[len(names) // 2 :]
    return [
        name
        for half in halves
        for name in _copy_readable_files(spark, inbox, half, folder)
    ]


def _copy_files(
    spark: SparkSession, inbox: str, names: Sequence[str], folder: str
) -> None:
    """Copy deliveries into one raw folder, using one distributed write per schema regardless of file count."""
    if len(names) == 1 and _get_hidden_file_status(spark, inbox, names[0]):
        staging_inbox = new_scratch_path(spark, "inbox")
        files.copy(
            spark,
            f"{inbox}/{names[0]}",
            f"{staging_inbox}/{names[0]}/part{PARQUET_SUFFIX}",
        )
        inbox = staging_inbox
    source_dfs = read_grouped_by_schema(
        spark, [f"{inbox}/{delivery}" for delivery in names], recursiveFileLookup="true"
    )
    partition_paths = [
        files.get_partition_path(folder, SOURCE_FILE, name) for name in names
    ]
    previous_part_files = {
        path: files.list_names(spark, path) for path in partition_paths
    }
    for df in source_dfs:
        with_path_df = df.drop(SOURCE_FILE).selectExpr("*", _FILE_PATH_EXPR)
        output_df = with_path_df.selectExpr(
            "* EXCEPT (_path)", f"{_delivery_name_expr(spark, inbox)} AS {SOURCE_FILE}"
        )
        write(output_df, folder, "overwrite", SOURCE_FILE, keep_other_partitions=True)
    # Dynamic partition overwrite skips partitions with no new rows, but an empty delivery must clear its partition.
    # Every write generates new part file names, so an unchanged listing means the partition received no rows.
    for path, part_files in previous_part_files.items():
        if files.list_names(spark, path) == part_files:
            write(source_dfs[0].drop(SOURCE_FILE).limit(0), path, "overwrite")


def _get_hidden_file_status(spark: SparkSession, inbox: str, name: str):
    """Return the Hadoop ``FileStatus`` if the delivery is a file that Spark treats as hidden, otherwise ``None``.

    Deliveries that match a feed name are never hidden.
    """
    if not files.is_hidden(name):
        return None
    fs, hadoop_path = files.resolve_hadoop_path(spark, f"{inbox}/{name}")
    status = fs.getFileStatus(hadoop_path)
    return status if status.isFile() else None


def _delivery_name_expr(spark: SparkSession, inbox: str) -> str:
    """Return a SQL expression that extracts the top-level inbox entry name from ``_path``."""
    depth = files.qualify_path(spark, inbox).rstrip("/").count("/") + 2
    return files.decoded(
        f"substring_index(substring_index(_path, '/', {depth}), '/', -1)"
    )
