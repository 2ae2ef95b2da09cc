"""Group billions of small records by a hash ``key`` without creating a Spark row per record.

Each batch of documents emits one row per key bucket, with the records packed as bytes. Spark groups these rows, and
the bucket count scales with the corpus. Counts are pre-aggregated before the shuffle so hot keys do not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripflow.llm.corpus import DOCUMENT_KEY
from tripflow.llm.workers import Columns

BUCKET_SCHEMA = "bucket bigint, records binary"

POSITION_DTYPE = np.dtype([("key", "<i8"), ("place", "<i4")])
COUNT_DTYPE = np.dtype([("key", "<i8"), ("first_id", "<i8"), ("uses", "<i8")])
MATCH_DTYPE = np.dtype([*COUNT_DTYPE.descr, ("place", "<i4")])

_TEXT_BYTES_PER_BUCKET = 4 << 20


def bucket_count(texts: DataFrame) -> int:
    """Choose a bucket count for these binary texts so that each bucket's records fit in a task's memory."""
    total_bytes = texts.selectExpr("sum(length(text))").first()[0] or 0
    return max(
        total_bytes // _TEXT_BYTES_PER_BUCKET,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def as_records(
    kind: np.dtype, key: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array of dtype ``kind`` with one record per ``key``. Omitted fields default to zero."""
    records = np.zeros(len(key), kind)
    for name, values in (fields | {"key": key}).items():
        records[name] = values
    return records


def pack_records(records: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Serialize consecutive slices of ``records`` with the given ``sizes``, one binary value per slice."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack_records(
    column: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into its concatenated records and the record count per row."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) // kind.itemsize
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), kind), sizes


def group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``records`` sorted by key, with the start offset and size of each key's group."""
    sorted_records = records.take(np.argsort(records["key"]))
    return sorted_records, *_find_runs(sorted_records["key"])


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hash keys into equal-width buckets, preserving key order."""
    return ((keys >> 32) + 2**31) * n_buckets >> 32


def bucket_rows(records: np.ndarray, buckets: np.ndarray) -> Columns:
    order = np.argsort(buckets, kind="stable")
    starts, sizes = _find_runs(buckets[order])
    return {
        "bucket": buckets[order[starts]],
        "records": pack_records(records.take(order), sizes),
    }


def bucket_counts_by_key(tallies: np.ndarray, n_buckets: int) -> Columns:
    """Aggregate ``COUNT_DTYPE`` records by key and pack them into bucket rows for ``lookup_counts``."""
    totals = _aggregate_counts(tallies)
    return bucket_rows(totals, assign_buckets(totals["key"], n_buckets))


def lookup_counts(
    documents: DataFrame, tallies: DataFrame, n_buckets: int
) -> DataFrame:
    """Join each document's ``records`` to the per-key totals in ``tallies``, dropping unmatched records.

    Input records are ``POSITION_DTYPE`` and output records are ``MATCH_DTYPE``. Documents are hash-partitioned
    into ``n_buckets`` blocks, and each block requests each distinct key once.
    """
    block_expr = f"pmod(xxhash64({', '.join(DOCUMENT_KEY)}), {n_buckets}) AS block"
    request_blocks, merge_blocks = (
        documents.selectExpr("*", block_expr).groupBy("block") for _ in range(2)
    )
    requests = request_blocks.applyInArrow(
        lambda rows: _build_lookup_requests(rows, n_buckets),
        f"{BUCKET_SCHEMA}, block bigint",
    )
    responses = (
        requests.groupBy("bucket")
        .cogroup(tallies.groupBy("bucket"))
        .applyInArrow(_resolve_lookup_requests, BUCKET_SCHEMA)
    )
    return merge_blocks.cogroup(responses.groupBy("bucket")).applyInArrow(
        _merge_lookup_responses, documents.schema
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return starts, np.diff(starts, append=len(values))


def _aggregate_counts(tallies: np.ndarray) -> np.ndarray:
    """Return the minimum ``first_id`` and the sum of ``uses`` per key, sorted by key."""
    tallies, starts, _ = group_by_key(tallies)
    first_ids = np.minimum.reduceat(tallies["first_id"], starts)
    counts = np.add.reduceat(tallies["uses"], starts)
    return as_records(
        COUNT_DTYPE, tallies["key"][starts], first_id=first_ids, uses=counts
    )


def _search_counts(
    keys: np.ndarray, tallies: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` present in ``tallies``, and the totals for those keys."""
    totals = _aggregate_counts(unpack_records(tallies["records"], COUNT_DTYPE)[0])
    indices = (
        pc.index_in(pa.array(keys), pa.array(totals["key"])).fill_null(-1).to_numpy()
    )
    return indices >= 0, totals.take(indices[indices >= 0])


def _build_lookup_requests(documents: pa.Table, n_buckets: int) -> pa.Table:
    keys = np.sort(unpack_records(documents["records"], POSITION_DTYPE)[0]["key"])
    keys = keys[_find_runs(keys)[0]]
    rows = bucket_rows(keys, assign_buckets(keys, n_buckets))
    return pa.table(
        rows | {"block": np.full(len(rows["bucket"]), documents["block"][0].as_py())}
    )


def _resolve_lookup_requests(questions: pa.Table, tallies: pa.Table) -> pa.Table:
    keys, sizes = unpack_records(questions["records"], POSITION_DTYPE["key"])
    is_found, totals = _search_counts(keys, tallies)
    return pa.table(
        bucket_rows(totals, np.repeat(questions["block"].to_numpy(), sizes)[is_found])
    )


def _merge_lookup_responses(documents: pa.Table, answers: pa.Table) -> pa.Table:
    records, sizes = unpack_records(documents["records"], POSITION_DTYPE)
    is_found, totals = _search_counts(records["key"], answers)
    matches = as_records(
        MATCH_DTYPE,
        place=records["place"][is_found],
        **{name: totals[name] for name in COUNT_DTYPE.names},
    )
    sizes = np.bincount(
        np.repeat(np.arange(len(sizes)), sizes)[is_found], minlength=len(sizes)
    )
    return documents.drop_columns(["block", "records"]).append_column(
        "records", [pack_records(matches, sizes)]
    )
