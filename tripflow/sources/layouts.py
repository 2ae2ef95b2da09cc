"""Read Parquet files with differing schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tripflow.functions.expressions import quoted
from tripflow.session import map_concurrently, side_session
from tripflow.sources import files

_NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


class _FileSchema(NamedTuple):
    """A file's Spark schema and the names of its nanosecond timestamp columns, which are read as longs."""

    schema: StructType
    nanosecond_times: tuple[str, ...] = ()


def read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> list[DataFrame]:
    """Return one DataFrame per group of schema-compatible files, preserving their columns and types.

    A single scan fails if two files have conflicting types for a column. Files that only add or omit
    columns share a group, and missing columns are read as null.
    Nanosecond timestamps are returned as structs with an ``epoch_nanos`` field.
    """
    paths_by_schema: dict[_FileSchema, list[str]] = defaultdict(list)
    try:
        groups = [
            (_FileSchema(schema), group_paths)
            for schema, group_paths in _group_by_compatible_schema(
                spark, sorted(paths), options
            )
        ]
    except (AnalysisException, Py4JJavaError) as error:
        if "TIMESTAMP(NANOS" not in str(error):
            raise
        spark = side_session(spark, (_NANOS_AS_LONG_CONF, "true"))
        groups = list(_group_by_nanosecond_columns(spark, sorted(paths), options))
    for file_schema, group_paths in groups:
        paths_by_schema[file_schema] += group_paths

    def read_group(file_schema: _FileSchema, group_paths: list[str]) -> DataFrame:
        df = (
            spark.read.options(**options)
            .schema(file_schema.schema)
            .parquet(*map(files.escape_glob, group_paths))
        )
        struct_template = "IF({0} IS NULL, NULL, named_struct('epoch_nanos', {0}))"
        return df.withColumns(
            {
                name: expr(struct_template.format(quoted(name)))
                for name in file_schema.nanosecond_times
            }
        )

    return [
        read_group(file_schema, group_paths)
        for file_schema, group_paths in paths_by_schema.items()
    ]


def _group_by_compatible_schema(
    spark: SparkSession, paths: list[str], options: dict[str, str]
) -> Iterator[tuple[StructType, list[str]]]:
    """Merge the file schemas on the executors, recursively bisecting the paths on a merge conflict.

    Without schema drift this takes one Spark job. Schemas change over time and file names sort
    chronologically, so drift adds only a few more.
    """
    if not paths:
        return
    try:
        yield spark.read.options(**options, mergeSchema=True).parquet(
            *map(files.escape_glob, paths)
        ).schema, paths
    except Py4JJavaError as error:
        if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
            raise
        middle = len(paths) // 2
        yield from _group_by_compatible_schema(spark, paths[:middle], options)
        yield from _group_by_compatible_schema(spark, paths[middle:], options)


def _group_by_nanosecond_columns(
    spark: SparkSession, paths: list[str], options: dict[str, str]
) -> Iterator[tuple[_FileSchema, list[str]]]:
    """Group files by their nanosecond timestamp columns, then by compatible schema.

    With ``nanosAsLong``, Spark can't distinguish these columns from other longs, so check the Parquet footers.
    """
    nanos_columns_per_file = map_concurrently(
        spark, lambda path: _get_nanosecond_columns(spark, path), paths
    )
    for nanos_columns, group in groupby(
        sorted(zip(nanos_columns_per_file, paths)), key=lambda pair: pair[0]
    ):
        for schema, group_paths in _group_by_compatible_schema(
            spark, [path for _, path in group], options
        ):
            yield _FileSchema(schema, nanos_columns), group_paths


def _get_nanosecond_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the nanosecond timestamp columns of a file, or of the first part file in a directory."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if file_system.getFileStatus(hadoop_path).isDirectory():
        part_files = [
            name for name in files.list_names(spark, path) if not files.is_hidden(name)
        ]
        return (
            _get_nanosecond_columns(spark, f"{path}/{part_files[0]}")
            if part_files
            else ()
        )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    fields = (
        reader.readFooter(file_system.getConf(), hadoop_path)
        .getFileMetaData()
        .getSchema()
        .getFields()
    )
    return tuple(
        field.getName()
        for field in fields
        if "TIMESTAMP(NANOS" in str(field.getLogicalTypeAnnotation())
    )
