"""Test that streaming results match batch results regardless of row order, restarts and batch replays."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.failures import crashing_mid_swap
from tests.rows import make_trip, values, write_file
from tripflow.feeds import FHV, FHVHV, GREEN, YELLOW
from tripflow.registry import all_queries
from tripflow.sources.bronze import BronzeTable
from tripflow.sources.tables import IncompleteTableError
from tripflow.streaming import sql
from tripflow.streaming.base_sessions import track_base_sessions
from tripflow.streaming.demand import track_zone_demand
from tripflow.streaming.ingest import ingest
from tripflow.streaming.monitor import monitor_quality
from tripflow.streaming.runner import BronzeFiles
from tripflow.streaming.trips import maintain_trips

STREAMS = {
    "stream_silver_fhvhv": FHVHV,
    "stream_yellow_daily": YELLOW,
    "stream_zone_demand": FHVHV,
    "stream_base_sessions": FHV,
    "stream_dedup_fhv": FHV,
    "stream_quality_monitor": GREEN,
}


@pytest.fixture(scope="module")
def after_restart(spark, awkward_dir, tmp_path_factory):
    """Split each stream's feed randomly into two files, run after each file, and return the final results as futures.

    The first batch's commit record is deleted between runs to simulate a crash, so the second run replays that batch.
    """

    def run_with_restart(name: str, data_dir: Path):
        table_name = f"{STREAMS[name].name}_trips.parquet"
        trips = pq.read_table(f"{awkward_dir}/{table_name}")
        first_indices, second_indices = np.array_split(
            np.random.default_rng(3).permutation(trips.num_rows), 2
        )
        shutil.copy(f"{awkward_dir}/zone_lookups.parquet", data_dir)
        (data_dir / table_name).mkdir()

        pq.write_table(
            trips.take(first_indices), data_dir / table_name / "first.parquet"
        )
        all_queries()[name](spark, str(data_dir), str(data_dir / "job"))
        for commit_file in list((data_dir / "job/checkpoint/commits").iterdir()):
            commit_file.unlink()
        pq.write_table(
            trips.take(second_indices), data_dir / table_name / "second.parquet"
        )
        return all_queries()[name](spark, str(data_dir), str(data_dir / "job"))

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_reordering_restart_and_replay(
    after_restart, awkward_db, name
):
    assert_same_rows(
        after_restart[name].result(), awkward_db.sql(getattr(sql, name.upper()))
    )


def test_monitor_routes_each_row_to_accepted_or_quarantined(spark, tmp_path):
    write_file(
        tmp_path / "bronze/1.parquet",
        GREEN.bronze_schema,
        make_trip(GREEN),
        make_trip(GREEN, seconds=0),
    )
    write_file(
        tmp_path / "bronze/2.parquet",
        GREEN.bronze_schema,
        make_trip(GREEN),
        make_trip(GREEN, total_amount=-1.0),
    )
    source = BronzeFiles(spark, str(tmp_path / "bronze"), GREEN, files_per_batch=1)
    result = monitor_quality(source, str(tmp_path / "job"))
    assert values(result.accepted, "row_quality_flag") == [
        "suspicious_negative_total",
        "valid",
        "valid",
    ]
    assert values(result.quarantined, "row_quality_flag") == [
        "invalid_pickup_and_drop_time"
    ]
    assert values(result.label_counts, "share") == [0.25, 0.25, 0.5]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (maintain_trips, "tips", [1.0, 2.0]),
        (track_zone_demand, "pickups", [2, 2, 2, 2]),
    ],
)
def test_week_partition_is_recovered_after_mid_swap_crash(
    spark, tmp_path, job, column, expected
):
    source = BronzeFiles(spark, str(tmp_path / "bronze"), FHVHV)
    job_dir = str(tmp_path / "job")
    initial_trips = [
        make_trip(FHVHV, tolls=0.0, tips=2.0),
        make_trip(FHVHV, "2025-01-20"),
    ]
    write_file(tmp_path / "bronze/1.parquet", FHVHV.bronze_schema, *initial_trips)
    job(source, job_dir)
    write_file(
        tmp_path / "bronze/2.parquet",
        FHVHV.bronze_schema,
        make_trip(FHVHV, tolls=None, tips=0.5),
        initial_trips[1],
    )
    with crashing_mid_swap():
        job(source, job_dir)
    assert values(job(source, job_dir), column) == expected


def label_counts(source, folder):
    return monitor_quality(source, folder).label_counts


@pytest.mark.parametrize(
    ("feed", "job", "count"),
    [
        (GREEN, label_counts, "row_count"),
        (FHVHV, track_zone_demand, "pickups"),
        (FHV, track_base_sessions, "records"),
    ],
    ids=["monitor", "demand", "sessions"],
)
def test_ingest_batch_replayed_between_runs_is_counted_once(
    spark, tmp_path, monkeypatch, feed, job, count
):
    bronze = BronzeTable.of_feed(spark, str(tmp_path / "bronze"), feed)
    write_batch = BronzeTable.write_batch
    source = BronzeFiles(spark, bronze.path, feed)
    job_dir = str(tmp_path / "job")
    write_file(tmp_path / "raw/1.parquet", feed.raw_schema, make_trip(feed))

    def write_and_crash(*args):
        write_batch(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(BronzeTable, "write_batch", write_and_crash)
        ingest(str(tmp_path / "raw"), bronze)
    counts_before_replay = values(job(source, job_dir), count)
    ingest(str(tmp_path / "raw"), bronze)
    assert values(job(source, job_dir), count) == counts_before_replay and set(
        counts_before_replay
    ) == {1}


def test_stream_rejects_missing_table(spark, tmp_path):
    with pytest.raises(IncompleteTableError):
        all_queries()["stream_dedup_fhv"](spark, str(tmp_path / "mistyped"))


def test_zone_demand_uses_rocksdb_state_store(spark, tmp_path):
    write_file(tmp_path / "bronze/1.parquet", FHVHV.bronze_schema, make_trip(FHVHV))
    track_zone_demand(
        BronzeFiles(spark, str(tmp_path / "bronze"), FHVHV), str(tmp_path / "job")
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
