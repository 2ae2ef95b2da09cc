"""Tests that shuffling records in buckets gives the same results as a plain group-by."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from tests.rows import values
from tripflow.llm.buckets import (
    MATCH_DTYPE,
    POSITION_DTYPE,
    COUNT_DTYPE,
    as_records,
    lookup_counts,
    bucket_counts_by_key,
    unpack_records,
)
from tripflow.llm.window_matches import (
    SEGMENT_WORDS,
    WINDOW_DTYPE,
    match_with_earliest,
    windows_to_rows,
)

KEYS = np.append(
    [-(2**63), 2**63 - 1, 0], np.random.default_rng(0).integers(-(2**63), 2**63, 400)
)
BUCKETS = 16


def batches_to_df(spark, batches):
    return spark.createDataFrame(pa.concat_tables(map(pa.table, batches)))


def test_windows_match_earliest_document_for_rare_and_hot_keys(spark):
    rng = np.random.default_rng(1)
    keys = KEYS[rng.zipf(1.3, 900) % 400]
    first = rng.integers(0, 3000, 900)
    doc_ids = np.where(keys == KEYS[3], 7, rng.integers(-5, 30, 900))
    windows = as_records(
        WINDOW_DTYPE,
        keys,
        doc_id=doc_ids,
        first=first,
        last=first + 9,
        anchor=first + 20,
    )
    batches = [windows_to_rows(part, BUCKETS) for part in np.split(windows, 3)]

    starts_by_match = defaultdict(list)
    for window in windows:
        key_group = windows[keys == window["key"]]
        if (source_id := key_group["doc_id"].min()) < key_group["doc_id"].max():
            shift = (
                key_group["anchor"][key_group["doc_id"] == source_id].max()
                - window["anchor"]
            )
            starts_by_match[
                window["doc_id"], source_id, shift, window["first"] // SEGMENT_WORDS
            ].append(window["first"])
    actual = values(
        match_with_earliest(batches_to_df(spark, batches)),
        "doc_id",
        "source_id",
        "shift",
        "first",
        "last",
    )
    assert sorted(actual) == sorted(
        (*match[:3], min(starts), max(starts) + 9)
        for match, starts in starts_by_match.items()
    )


def test_hot_key_does_not_skew_buckets():
    keys = np.repeat(KEYS[5], 1000 * BUCKETS)
    windows = windows_to_rows(
        as_records(WINDOW_DTYPE, keys, doc_id=np.arange(len(keys))), BUCKETS
    )
    assert unpack_records(windows["records"], WINDOW_DTYPE)[1].max() < 1200
    counts = bucket_counts_by_key(as_records(COUNT_DTYPE, keys, uses=1), BUCKETS)
    assert unpack_records(counts["records"], COUNT_DTYPE)[0].tolist() == [
        (KEYS[5], 0, len(keys))
    ]


def test_lookup_counts_returns_key_totals_for_each_document(spark):
    batches = [
        bucket_counts_by_key(
            as_records(COUNT_DTYPE, KEYS[[0, 1, 1, n]], first_id=n, uses=1), BUCKETS
        )
        for n in (3, 2)
    ]
    totals = {0: (2, 2), 1: (2, 4), 2: (2, 1), 3: (3, 1)}
    lookups = [[1, 9, 1, 0], [], [8, 9], [3, 2], list(range(400))]
    records = [
        as_records(
            POSITION_DTYPE, KEYS[indices], place=np.arange(len(indices))
        ).tobytes()
        for indices in lookups
    ]
    documents = batches_to_df(
        spark,
        [
            {
                "doc_id": [1] * len(lookups),
                "text_key": range(len(lookups)),
                "records": records,
            }
        ],
    )

    actual = (
        lookup_counts(documents, batches_to_df(spark, batches), BUCKETS)
        .orderBy("text_key")
        .collect()
    )
    assert [np.frombuffer(row.records, MATCH_DTYPE).tolist() for row in actual] == [
        [(KEYS[n], *totals[n], pos) for pos, n in enumerate(indices) if n in totals]
        for indices in lookups
    ]
