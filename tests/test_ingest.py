"""Tests for raw-to-bronze ingestion: exactly-once loading, ingestion timestamps and rescued data."""

import json
import os
import re
import time
from collections import Counter
from datetime import datetime, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows
from tests.rows import (
    FIRST,
    SECOND,
    data_files,
    make_df,
    make_trip,
    utc,
    values,
    write_file,
)
from tripflow.feeds import FEEDS, FHV, GREEN, YELLOW
from tripflow.operators.rescue import rescue_columns
from tripflow.registry import all_queries
from tripflow.sources.bronze import BronzeTable
from tripflow.sources.landing import land
from tripflow.streaming.ingest import ingest, ingest_feeds, read_raw_files
from tripflow.streaming.queries import ingest_rescue_drift

CONVERSIONS = {
    ("string", "bigint"): [
        (" +07 ", 7),
        ("-3", -3),
        *((text, None) for text in ("", "card", "1.0", "1\n", "\t1", "٣", "9" * 20)),
    ],
    ("string", "int"): [("2147483647", 2147483647), ("2147483648", None)],
    ("bigint", "int"): [(-(2**31), -(2**31)), (2**31, None)],
    ("double", "bigint"): [
        (2.0, 2),
        (-0.0, 0),
        (-(2.0**63), -(2**63)),
        *((x, None) for x in (1.5, nan, inf, 2.0**63)),
    ],
    ("bigint", "double"): [(3, 3.0), (2**53 + 1, None), (2**63 - 1, None)],
    ("boolean", "bigint"): [(True, None)],
    ("int", "string"): [(1, None)],
    ("timestamp_ntz", "timestamp"): [
        (datetime(2025, 3, 9, 2, 30, 0, 1), utc("2025-03-09 02:30:00.000001"))
    ],
}


@pytest.mark.parametrize(("found", "declared"), CONVERSIONS)
def test_values_are_cast_only_when_lossless(spark, found, declared):
    cases = [*CONVERSIONS[found, declared], (None, None)]
    df = make_df(
        spark,
        {"number": "int", "VALUE": found},
        [(i, value) for i, (value, _) in enumerate(cases)],
    )
    conformed_df = rescue_columns(df, {"number": "int", "value": declared})
    assert values(conformed_df, "number", "value", "rescued_fields") == [
        (i, expected, "value" if expected is None and value is not None else None)
        for i, (value, expected) in enumerate(cases)
    ]


def test_undeclared_columns_are_rescued_intact(spark):
    long_text = 'a "quote", a \\ and a\nbreak ü' * 1000
    df = make_df(spark, {"it's a.b`c": "string", "Extra": "double"}, [(long_text, 1.5)])
    [(missing_id, rescued_fields, rescued_data)] = values(
        rescue_columns(df, {"id": "int"}), "id", "rescued_fields", "_rescued_data"
    )
    assert (missing_id, rescued_fields, json.loads(rescued_data)) == (
        None,
        "Extra,it's a.b`c",
        {"Extra": 1.5, "it's a.b`c": long_text},
    )


def test_files_are_ingested_once_across_restarts_regardless_of_age(warehouse):
    raw_dir = Path(warehouse.raw_path(FHV))
    bronze = warehouse.bronze(FHV)
    write_file(raw_dir / "a 1.parquet", FHV.raw_schema, make_trip(FHV), make_trip(FHV))
    ingest_feeds(warehouse)
    ingest_feeds(warehouse)
    write_file(raw_dir / "b.parquet", FHV.raw_schema, make_trip(FHV))
    os.utime(raw_dir / "b.parquet", (time.time() - 400 * 86400,) * 2)
    ingest_feeds(warehouse)

    loaded = values(bronze.read(), "ingestion_at", "source_file")
    assert [name for _, name in loaded] == ["a 1.parquet", "a 1.parquet", "b.parquet"]
    assert loaded[0][0] == loaded[1][0] < loaded[2][0]


def test_ingestion_timestamps_increase_when_clock_moves_backwards(warehouse):
    raw_dir = Path(warehouse.raw_path(FHV))
    bronze = warehouse.bronze(FHV)
    future_ts = utc("2999-01-01")
    write_file(raw_dir / "a.parquet", FHV.raw_schema, make_trip(FHV))
    ingest(str(raw_dir), bronze, at=future_ts)
    write_file(raw_dir / "b.parquet", FHV.raw_schema, make_trip(FHV))
    ingest(str(raw_dir), bronze, at=FIRST)
    [(_, first_ts), (_, second_ts)] = values(
        bronze.read(), "source_file", "ingestion_at"
    )
    assert future_ts == first_ts < second_ts


def test_batch_replay_is_idempotent(spark, tmp_path, warehouse):
    write_file(tmp_path / "a.parquet", FHV.raw_schema, make_trip(FHV))
    bronze = warehouse.bronze(FHV)
    batch_df = read_raw_files(
        spark, [str(tmp_path / "a.parquet")], bronze.delivered_schema
    )
    bronze.write_batch(batch_df, 0, FIRST)
    written_files = data_files(bronze.path)
    bronze.write_batch(batch_df, 0, SECOND)
    assert (
        values(bronze.read_complete(), "ingestion_at") == [FIRST]
        and data_files(bronze.path) == written_files
    )


def test_partially_published_batch_leaves_bronze_incomplete_until_retry(
    spark, warehouse, monkeypatch
):
    write_file(
        Path(warehouse.raw_path(FHV)) / "a.parquet", FHV.raw_schema, make_trip(FHV)
    )

    def crash_during_move(_, source, target):
        Path(target).mkdir()
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("tripflow.sources.files.move_into", crash_during_move)
        ingest_feeds(warehouse)
    assert not warehouse.bronze(FHV).is_complete()
    ingest_feeds(warehouse)
    assert warehouse.bronze(FHV).read_complete().count() == 1


@pytest.mark.parametrize("through_inbox", [False, True])
def test_nanosecond_timestamps_are_converted_or_rescued(
    spark, tmp_path, warehouse, through_inbox
):
    input_dir = tmp_path / "inbox" if through_inbox else Path(warehouse.raw_path(FHV))
    write_file(
        input_dir / "fhv_usual.parquet", FHV.raw_schema, make_trip(FHV, sr_flag=0)
    )
    write_file(
        input_dir / "fhv_numbers.parquet",
        {"sr_flag": "bigint", "pickup_datetime": "bigint"},
        (4, 7000),
    )
    nanosecond_data = {
        "sr_flag": [1, 2, 3],
        "Pickup_Datetime": pa.array([-1000, 1001, None], pa.timestamp("ns", "UTC")),
        "seen.at": pa.array([None, None, 5], pa.timestamp("ns")),
    }
    pq.write_table(pa.table(nanosecond_data), input_dir / "fhv_nanos.parquet")
    if through_inbox:
        land(spark, str(input_dir), warehouse.root)
    ingest_feeds(warehouse)
    assert values(
        warehouse.bronze(FHV).read(), "sr_flag", "pickup_datetime", "_rescued_data"
    ) == [
        (0, utc("2025-01-15 08:00"), None),
        (1, utc("1969-12-31 23:59:59.999999"), None),
        (2, None, '{"pickup_datetime":{"epoch_nanos":1001}}'),
        (3, None, '{"seen.at":{"epoch_nanos":5}}'),
        (4, None, '{"pickup_datetime":7000}'),
    ]


def test_failed_batch_recovers_after_its_file_is_redelivered(
    spark, tmp_path, warehouse, monkeypatch
):
    write_file(
        tmp_path / "inbox/fhv.parquet", FHV.raw_schema, make_trip(FHV, sr_flag=1)
    )
    land(spark, str(tmp_path / "inbox"), warehouse.root)
    original_write_batch = BronzeTable.write_batch

    def write_and_crash(*args):
        original_write_batch(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BronzeTable, "write_batch", write_and_crash)
        ingest_feeds(warehouse)
    write_file(
        tmp_path / "inbox/fhv.parquet", FHV.raw_schema, make_trip(FHV, sr_flag=2)
    )
    land(spark, str(tmp_path / "inbox"), warehouse.root)
    ingest_feeds(warehouse)
    assert [
        flag
        for _, flag in values(warehouse.bronze(FHV).read(), "ingestion_at", "sr_flag")
    ] == [1, 2]


def test_failing_feed_raises_without_blocking_other_feeds(warehouse):
    write_file(
        Path(warehouse.raw_path(FHV)) / "a.parquet", FHV.raw_schema, make_trip(FHV)
    )
    corrupt_path = Path(warehouse.raw_path(GREEN)) / "a.parquet"
    corrupt_path.parent.mkdir()
    # Simulate a corrupt file with non-Parquet content.
    corrupt_path.write_text("this is not Parquet at all")
    with pytest.raises(StreamingQueryException):
        ingest_feeds(warehouse)
    assert warehouse.bronze(FHV).read().count() == 1

    write_file(corrupt_path, GREEN.raw_schema, make_trip(GREEN))
    ingest_feeds(warehouse)
    assert [warehouse.bronze(feed).read().count() for feed in (GREEN, FHV)] == [1, 1]


@pytest.mark.parametrize("feed", FEEDS, ids=str)
def test_ingest_preserves_source_values(spark, awkward_dir, awkward_db, feed):
    started_at = datetime.now(timezone.utc)
    ingested_df = all_queries()[f"ingest_{feed.name}"](spark, awkward_dir)
    expected = awkward_db.sql(
        f"SELECT * EXCLUDE (source_file, ingestion_at) FROM {feed.name}_trips"
    )
    assert_same_rows(ingested_df.drop("ingestion_at"), expected)
    [ingested_at] = values(
        ingested_df.select("ingestion_at").distinct(), "ingestion_at"
    )
    assert started_at < ingested_at < datetime.now(timezone.utc)


def fit_by_hand(row: dict) -> tuple[dict, dict]:
    """Conform a yellow row to the declared schema in plain Python and return it with its rescued values."""
    conformed = {
        column: row.get(column) for column in (*YELLOW.raw_schema, "source_file")
    }
    rescued = {
        column: value
        for column, value in row.items()
        if column not in YELLOW.bronze_schema
    }
    for column, data_type in YELLOW.raw_schema.items():
        value, limit = conformed[column], {"int": 2**31, "bigint": 2**63}.get(data_type)
        if limit and value is not None:
            is_integer = (
                re.fullmatch(" *[+-]?[0-9]+ *", value)
                if isinstance(value, str)
                else value % 1 == 0
            )
            conformed[column] = (
                int(value) if is_integer and -limit <= int(value) < limit else None
            )
            rescued[column] = value if conformed[column] is None else None
    return conformed, {
        column: value for column, value in sorted(rescued.items()) if value is not None
    }


def test_schema_drift_rescue_matches_reference_implementation(spark, sample_dir):
    tables = [
        pq.read_table(f"{sample_dir}/yellow_{name}.parquet")
        for name in ("trips", "drifted")
    ]
    source_rows = [row for table in tables for row in table.to_pylist()]
    expected = Counter(
        (*conformed.values(), ",".join(rescued) or None, tuple(rescued.items()))
        for conformed, rescued in map(fit_by_hand, source_rows)
    )
    actual = Counter()
    for row in ingest_rescue_drift(spark, sample_dir).toArrow().to_pylist():
        rescued = json.loads(row.pop("_rescued_data") or "{}")
        actual[(*row.values(), tuple(rescued.items()))] += 1
    assert actual == expected
