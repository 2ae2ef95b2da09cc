"""Helpers for running Python functions in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.session import new_scratch_path
from tripflow.sources import files

Columns = Mapping[str, Any]

SLICE_BYTES = 1 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = files.qualify_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``. It yields output batches as mappings of column name to values."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of rows holding about 1 MB of ``text``. Individual texts are never split."""

    def map_slices(batch: pa.RecordBatch) -> Iterator[Columns]:
        return map(
            func, slice_by_size(batch, pc.binary_length(batch["text"]).to_numpy())
        )

    return map_batches(df, map_slices, schema)


def annotate_texts(
    df: DataFrame, func: Callable[[list[bytes]], Columns], added_schema: str
) -> DataFrame:
    """Replace the binary ``text`` column with the ``added_schema`` columns that ``func`` computes for each text."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def annotate(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in passthrough_cols} | dict(
            func(get_texts(batch))
        )

    return map_texts(
        df,
        annotate,
        ", ".join(
            filter(None, [passthrough_schema.toNullable().toDDL(), added_schema])
        ),
    )


def text_score_column(
    spark: SparkSession, func: Callable[[list[bytes]], np.ndarray], text: Column
) -> Column:
    """Return a column expression that scores each binary ``text`` with ``func``, using an Arrow UDF."""
    ship_package(spark)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_by_size(
            pa.record_batch({"text": texts}), pc.binary_length(texts).to_numpy()
        )
        return pa.array(
            np.concatenate([[], *(func(get_texts(batch)) for batch in batches)])
        )

    return score(text)


def map_tiles(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group (tile). The caller must bound the size of the groups.

    Tiles are compute-heavy for their size, so the partition count is fixed to stop Spark from coalescing them.
    """
    spark = df.sparkSession
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    tiles = df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)
    return tiles.applyInArrow(
        lambda tile: pa.Table.from_pydict(func(tile), arrow_schema), schema
    )


def get_texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].to_pylist()


def decode_utf8(content: bytes) -> str:
    """Decode UTF-8, replacing malformed bytes (which Spark strings may contain) with U+FFFD."""
    return content.decode(errors="replace")


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a ``ListArray`` with one list per input array. Requires at least one array, all of the same dtype."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all lists and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def slice_by_size(
    batch: pa.RecordBatch, row_bytes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` into slices whose ``row_bytes`` total about ``SLICE_BYTES``, excluding each slice's first row."""
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // SLICE_BYTES, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
