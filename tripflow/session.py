"""Spark session utilities: configuration, shared scratch space and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so have Spark fall back to smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most tasks write a single month or file, so concurrent writers let them skip the sort by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Each Arrow batch sent to Python has several copies in memory outside the JVM heap.
    _ARROW_BATCH_BYTES: "4m",
}

MAX_CONCURRENT_ACTIONS = 12

_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_overrides_lock = threading.Lock()
_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "tripflow", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@cache
def side_session(spark: SparkSession, *settings: tuple[str, str]) -> SparkSession:
    """Return a session that isolates ``settings`` from the caller's session and inherits its file system config."""
    session = spark.newSession()
    inherited = [
        (key, value)
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    ]
    for key, value in (*inherited, *settings):
        session.conf.set(key, value)
    return session


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, the last to exit restores the original value."""
    with _overrides_lock:
        original, ref_count = _overrides.get((spark, setting)) or (
            spark.conf.get(setting, None),
            0,
        )
        _overrides[spark, setting] = (original, ref_count + 1)
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            _, ref_count = _overrides.pop((spark, setting))
            if ref_count > 1:
                _overrides[spark, setting] = (original, ref_count - 1)
            elif original is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original)


def get_scratch_root(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder, and is left as it was.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tripflow-')}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{get_scratch_root(spark)}/tripflow-{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared scratch space and read it back, so it survives executor loss.

    Unlike a checkpoint, a table gives the planner accurate size statistics and supports column pruning.
    Upstream shuffle files are cleaned up immediately, so a job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    with (
        overriding(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        overriding(spark, _ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS[_ARROW_BATCH_BYTES]),
    ):
        rows.write.parquet(path)
    materialised_df = spark.read.schema(rows.schema).parquet(files.escape_glob(path))
    _materialised_paths[materialised_df] = path
    return materialised_df


def drop_materialised(df: DataFrame) -> None:
    """Delete the table backing ``df``. Call only once nothing reads it any more.

    This is a no-op for DataFrames that were not returned by ``materialise``.
    """
    if path := _materialised_paths.pop(df, None):
        fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Spark recomputes cached partitions if an executor is lost."""
    # Without this, even a small cached result keeps all shuffle partitions, and every read runs a task for each.
    with overriding(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so one table's straggler tasks don't leave the cluster idle.

    Every item is processed even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], None]]
) -> None:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    map_concurrently(spark, lambda action: action(), actions)
