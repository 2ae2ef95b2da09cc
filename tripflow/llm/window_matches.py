"""Match compact windows to the earliest document with the same signature.

Windows are computed once and bucketed by signature. When a signature is a hot key within a batch of documents, only
two representatives go to its bucket: one each for the earliest and latest document. The hot-key windows are salted
across buckets and matched by a join, which Spark can split on skew. This avoids collecting every document that
contains a frequent passage into one group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_columns
from tripflow.llm.buckets import (
    as_records,
    assign_buckets,
    bucket_rows,
    group_by_key,
    unpack_records,
)
from tripflow.llm.shingles import combine_hashes
from tripflow.llm.workers import Columns
from tripflow.session import materialise, drop_materialised

# A candidate covers the passages that start in one segment of this many words, which bounds row size for long documents.
SEGMENT_WORDS = 1024

# The key is the window's signature.
WINDOW_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("role", "i1"),
        ("first", "<i4"),
        ("last", "<i4"),
        ("anchor", "<i4"),
    ]
)

_SINGLE, _CROWDED, _DELEGATE = range(3)
_MIN_HOT_KEY_SIZE = 5


def windows_to_rows(windows: np.ndarray, n_buckets: int) -> Columns:
    """Convert a batch's ``WINDOW_DTYPE`` records to bucketed rows for ``match_with_earliest``."""
    windows, _, sizes = group_by_key(windows)
    is_hot_key = np.repeat(sizes >= _MIN_HOT_KEY_SIZE, sizes)
    windows["role"] = np.where(is_hot_key, _CROWDED, _SINGLE)
    records = np.concatenate(
        [windows, *_select_representatives(*group_by_key(windows.compress(is_hot_key)))]
    )
    hashes = records["key"].copy()
    hot_idx = np.flatnonzero(is_hot_key)
    hashes[hot_idx] = combine_hashes(
        [records["doc_id"][hot_idx].view(np.uint64), hot_idx.view(np.uint64)]
    ).view(np.int64)
    return bucket_rows(records, assign_buckets(hashes, n_buckets))


def match_with_earliest(windows: DataFrame) -> DataFrame:
    """Return the windows whose signature occurs in multiple documents, aligned to the earliest one by ``shift``."""
    schema = "role tinyint, signature bigint, doc_id bigint, source_id bigint, shift int, first int, last int"
    bucket_matches = materialise(
        merge_aligned(
            windows.groupBy("bucket").applyInArrow(_match_bucket, schema),
            "role",
            "signature",
        )
    )
    sources = bucket_matches.filter(f"role = {_DELEGATE}").selectExpr(
        "signature", "source_id", "shift AS source_anchor"
    )
    hot_windows = (
        bucket_matches.filter(f"role = {_CROWDED}")
        .drop("source_id")
        .join(sources, "signature")
    )
    hot_matches = hot_windows.selectExpr(
        "doc_id", "source_id", "source_anchor + shift AS shift", "first", "last"
    )
    matches = materialise(
        merge_aligned(
            bucket_matches.filter(f"role = {_SINGLE}")
            .select(*hot_matches.columns)
            .union(hot_matches)
        )
    )
    drop_materialised(bucket_matches)
    return matches


def merge_aligned(matches: DataFrame, *keys: str) -> DataFrame:
    """Merge a segment's matches with the same source, shift and additional ``keys`` into one range of start positions."""
    grouped = matches.groupBy(
        "doc_id",
        "source_id",
        "shift",
        *keys,
        *named_columns(segment=f"first DIV {SEGMENT_WORDS}"),
    )
    return grouped.agg(*named_columns(first="min(first)", last="max(last)")).drop(
        "segment"
    )


def _select_representatives(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature's earliest document, with its last anchor, and its latest document."""
    keys = windows["key"][starts]
    doc_ids = windows["doc_id"].copy()
    earliest_ids = np.minimum.reduceat(doc_ids, starts)
    anchors = np.maximum.reduceat(
        np.where(doc_ids == np.repeat(earliest_ids, sizes), windows["anchor"], 0),
        starts,
    )
    earliest = as_records(
        WINDOW_DTYPE, keys, role=_DELEGATE, doc_id=earliest_ids, anchor=anchors
    )
    return earliest, as_records(
        WINDOW_DTYPE, keys, role=_DELEGATE, doc_id=np.maximum.reduceat(doc_ids, starts)
    )


def _match_bucket(bucket: pa.Table) -> pa.Table:
    """Return full matches for a bucket's regular windows and partial matches for its hot keys.

    A hot-key window holds the document side of a match and a representative holds the source side.
    The missing side is zero-filled.
    """
    records, _ = unpack_records(bucket["records"], WINDOW_DTYPE)
    hot_windows = records.compress(records["role"] == _CROWDED)
    windows, _, sizes = group_by_key(records.compress(records["role"] != _CROWDED))
    windows, starts, sizes = group_by_key(windows.compress(np.repeat(sizes > 1, sizes)))
    earliest, latest = _select_representatives(windows, starts, sizes)
    is_shared = earliest["doc_id"] < latest["doc_id"]
    targets = np.concatenate(
        [windows.compress(np.repeat(is_shared, sizes)), hot_windows]
    )
    sources = np.concatenate(
        [earliest.repeat(sizes * is_shared), np.zeros_like(hot_windows)]
    )
    is_window = targets["role"] != _DELEGATE
    match_columns = {
        "signature": targets["key"] * (targets["role"] != _SINGLE),
        "doc_id": targets["doc_id"] * is_window,
        "source_id": sources["doc_id"],
        "shift": sources["anchor"] - targets["anchor"] * is_window,
    }
    return pa.table(
        {
            "role": targets["role"],
            **match_columns,
            "first": targets["first"],
            "last": targets["last"],
        }
    )
