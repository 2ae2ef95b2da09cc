"""Shared pytest fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward import EDGE_CASE_ROWS
from tests.comparison import connect_duckdb
from tripflow.plans.warehouse import Warehouse

# Limit the JIT to C1, which is much faster than C2 for the many tiny jobs these tests run.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripflow-tests")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a bronze export of about 40,000 trips."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """Write a copy of the sample export with the edge-case rows appended and return its path."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer from them that there are no NaN values.
        pq.write_table(
            combined, output_dir / f"{table_name}.parquet", write_statistics=False
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_db(awkward_dir):
    return connect_duckdb(awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
