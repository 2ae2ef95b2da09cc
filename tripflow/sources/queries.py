"""Predefined queries on file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.files import escape_glob
from tripflow.sources.landing import route


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target raw directory for each Parquet file in the ``inbox_files`` delivery log."""
    reader = spark.read.schema("file_name string, delivered_at timestamp")
    return route(reader.parquet(escape_glob(f"{data_dir}/inbox_files.parquet")))
