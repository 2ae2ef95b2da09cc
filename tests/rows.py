"""Builders for small synthetic test inputs. Trips start from valid defaults and apply only the given overrides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow.feeds import FHV, FHVHV, GREEN, YELLOW, Feed
from tripflow.sources.tables import schema_to_ddl

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


FIRST = utc("2025-02-01")
SECOND = utc("2025-03-15")
THIRD = utc("2025-04-15")

_ZONE_DEFAULTS = {"pulocationid": 10, "dolocationid": 20}
_METERED_DEFAULTS = {
    **_ZONE_DEFAULTS,
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "payment_type": 1,
    "fare_amount": 10.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "improvement_surcharge": 1.0,
    "total_amount": 13.5,
}
_DEFAULTS_BY_FEED = {
    YELLOW: _METERED_DEFAULTS,
    GREEN: {**_METERED_DEFAULTS, "trip_type": 1},
    FHV: {
        **_ZONE_DEFAULTS,
        "dispatching_base_num": "B01000",
        "affiliated_base_number": "B01000",
    },
    FHVHV: {
        **_ZONE_DEFAULTS,
        "hvfhs_license_num": "HV0003",
        "dispatching_base_num": "B01000",
        "trip_miles": 2.5,
        "trip_time": 600,
        "base_passenger_fare": 20.0,
        "driver_pay": 15.0,
        "tips": 1.0,
    },
}


def make_trip(
    feed: Feed,
    at: str | None = "2025-01-15 08:00:00",
    seconds: float = 600,
    **overrides,
) -> dict:
    """Build a bronze trip row with UTC pickup time ``at`` and duration ``seconds``."""
    unknown_columns = overrides.keys() - feed.bronze_schema.keys()
    assert not unknown_columns, f"{feed} has no column {unknown_columns}"
    timestamps = (
        {}
        if at is None
        else {feed.pickup: utc(at), feed.dropoff: utc(at) + timedelta(seconds=seconds)}
    )
    ingestion_metadata = {
        "source_file": f"{feed.name}_test.parquet",
        "ingestion_at": FIRST,
    }
    return (
        dict.fromkeys(feed.bronze_schema)
        | _DEFAULTS_BY_FEED[feed]
        | timestamps
        | ingestion_metadata
        | overrides
    )


def arrow(schema: Mapping[str, str], rows: Sequence[dict | tuple]) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), schema_to_ddl(schema))


def bronze(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return make_df(spark, feed.bronze_schema, rows)


def write_file(path: Path, schema: Mapping[str, str], *rows: dict | tuple) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(schema, rows), path)


def values(df: DataFrame, *expressions: str) -> list:
    """Collect sorted values for one SQL expression, or tuples for several, with nulls last and timestamps in UTC."""
    columns = [
        column.to_pylist() for column in df.selectExpr(*expressions).toArrow().columns
    ]
    sorted_rows = sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )
    return sorted_rows if len(expressions) > 1 else [row[0] for row in sorted_rows]


def data_files(directory: str | Path) -> set[Path]:
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}
