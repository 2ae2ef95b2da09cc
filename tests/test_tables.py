"""Test table storage and the Spark session helpers it depends on."""

import time
from contextlib import ExitStack
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.rows import data_files, make_df, values, write_file
from tripflow.session import (
    materialise,
    drop_materialised,
    map_concurrently,
    overriding,
    get_scratch_root,
)
from tripflow.sources import files
from tripflow.sources.monthly import MonthlyTable
from tripflow.sources.tables import (
    BatchTable,
    EvolvingTable,
    IncompleteTableError,
    Table,
)

NUMBER_SCHEMA = {"number": "int"}
DATED_SCHEMA = {"id": "int", "day": "timestamp_ntz", "text": "string"}


def test_table_reads_as_empty_until_written_and_can_be_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a [table]"), NUMBER_SCHEMA)
    assert (table.read().dtypes, table.read().count()) == ([("number", "int")], 0)
    table.append(make_df(spark, NUMBER_SCHEMA, [(1,)]))
    table.replace(make_df(spark, NUMBER_SCHEMA, [(2,)]))
    assert values(table.read(), "number") == [2]


def test_append_does_not_commit_stale_files_from_failed_append(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), NUMBER_SCHEMA)
    write_file(
        tmp_path / "table/_temporary/0/task_20250101_0000_m_000000/part-stale.parquet",
        NUMBER_SCHEMA,
        (1,),
    )
    table.append(make_df(spark, NUMBER_SCHEMA, [(1,)]))
    assert values(table.read(), "number") == [1]


@pytest.fixture
def january(spark, tmp_path) -> MonthlyTable:
    """Return a table seeded with one "old" row for each day of January 2025."""
    table = MonthlyTable(
        spark, str(tmp_path / "a [table]"), DATED_SCHEMA, ("id",), "day"
    )
    table.upsert(
        make_df(
            spark,
            DATED_SCHEMA,
            [(day, datetime(2025, 1, day), "old") for day in range(1, 32)],
        )
    )
    return table


def test_upsert_appends_new_keys_and_rewrites_only_matched_partitions(spark, january):
    old_files = data_files(january.path)
    january.upsert(
        make_df(
            spark, DATED_SCHEMA, [(41, datetime(2025, 1, 1), "new"), (42, None, "new")]
        )
    )
    assert old_files < data_files(january.path)

    updates_df = make_df(
        spark,
        DATED_SCHEMA,
        [(9, datetime(2025, 1, 9), "new"), (43, datetime(2025, 1, 31), "new")],
    )
    january.upsert(updates_df)
    assert [path.parent.name for path in old_files - data_files(january.path)] == [
        "week_of_month=1"
    ]
    assert len(old_files & data_files(january.path)) == 3
    january.upsert(updates_df)
    assert values(january.read_complete(), "id") == [*range(1, 32), 41, 42, 43]
    assert values(january.read_complete().filter("text = 'new'"), "id") == [
        9,
        41,
        42,
        43,
    ]


def test_next_write_completes_append_interrupted_between_partitions(
    spark, january, monkeypatch
):
    move_into = files.move_into

    def move_only_one_partition(spark, source, target):
        if "week_of_month=1" not in source:
            raise OSError("simulated crash")
        move_into(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(files, "move_into", move_only_one_partition)
        january.upsert(
            make_df(
                spark,
                DATED_SCHEMA,
                [(40 + day, datetime(2025, 1, day), "new") for day in (1, 11, 21)],
            )
        )
    assert january.read().count() == 32
    with pytest.raises(IncompleteTableError):
        january.read_complete()

    january.upsert(make_df(spark, DATED_SCHEMA, []))
    assert values(january.read_complete(), "id") == [*range(1, 32), 41, 51, 61]


def test_recovery_restores_unchanged_rows_after_interrupted_upsert(
    spark, january, monkeypatch
):
    move_into = files.move_into

    def fail_on_one_partition(spark, source, target):
        if "week_of_month=1" in source:
            raise OSError("simulated crash")
        move_into(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(files, "move_into", fail_on_one_partition)
        january.upsert(
            make_df(
                spark,
                DATED_SCHEMA,
                [(day, datetime(2025, 1, day), "new") for day in (1, 11)],
            )
        )
    assert january.read().count() == 24
    january.recover()
    assert values(january.read_complete(), "id", "text = 'new'") == [
        (day, day in (1, 11)) for day in range(1, 32)
    ]


def test_upsert_deletes_withdrawn_rows_even_if_partition_becomes_empty(spark, january):
    january.upsert(
        make_df(spark, DATED_SCHEMA, []),
        withdrawn=materialise(january.read().filter("id < 10")),
    )
    assert values(january.read_complete(), "id") == list(range(10, 32))


def test_upsert_never_matches_null_keys_and_keeps_duplicates_within_batch(
    spark, january
):
    day = datetime(2025, 1, 9)
    for text in ("first", "second"):
        january.upsert(
            make_df(
                spark,
                DATED_SCHEMA,
                [(None, day, text), (9, day, text), (9, day, None), (50, None, text)],
            )
        )
    assert values(
        january.read_complete().filter("text IS DISTINCT FROM 'old' OR id = 9"),
        "id",
        "text",
    ) == [
        (9, "second"),
        (9, None),
        (50, "second"),
        (None, "first"),
        (None, "second"),
    ]


def test_rows_from_upsert_interrupted_before_swap_are_never_visible(
    spark, january, monkeypatch
):
    def crash(*_):
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(files, "write_note", crash)
        january.upsert(
            make_df(spark, DATED_SCHEMA, [(9, datetime(2025, 1, 9), "lost")])
        )
    assert values(january.read_complete(), "text") == ["old"] * 31

    january.upsert(make_df(spark, DATED_SCHEMA, [(41, datetime(2025, 2, 1), "new")]))
    assert values(january.read_complete(), "text") == ["new", *["old"] * 31]


def test_write_batch_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), NUMBER_SCHEMA)
    for batch_id in (0, 1, 1):
        table.write_batch(make_df(spark, NUMBER_SCHEMA, [(batch_id,)]), batch_id)
    assert values(table.read(), "number") == [0, 1]
    assert values(table.read(before_batch=1), "number") == [0]


def test_schema_evolution_adds_columns_without_rewriting_files(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path / "table"))
    table.append(make_df(spark, {"a": "int", "b": "int"}, [(1, 2)]))
    old_files = data_files(table.path)
    table.append(make_df(spark, {"c": "int", "a": "int"}, [(4, 3)]))
    table.append(make_df(spark, {"d": "string"}, []))
    with pytest.raises(ValueError, match="holds B with another type"):
        table.append(make_df(spark, {"B": "string"}, [("two",)]))

    assert values(table.read(), "a", "b", "c", "d") == [
        (1, 2, None, None),
        (3, None, 4, None),
    ]
    assert old_files < data_files(table.path)


def test_overlapping_overrides_restore_config_after_last_exit(spark):
    config_key = "spark.sql.parquet.compression.codec"
    original_config = spark.conf.getAll
    with ExitStack() as first_override:
        first_override.enter_context(overriding(spark, config_key, "gzip"))
        with overriding(spark, config_key, "gzip"):
            first_override.close()
            assert spark.conf.get(config_key) == "gzip"
    assert spark.conf.getAll == original_config


def test_materialise_writes_to_checkpoint_dir(spark):
    materialised_df = materialise(make_df(spark, NUMBER_SCHEMA, [(1,)]))
    assert values(materialised_df, "number") == [1]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_drop_materialised_only_deletes_dataframes_materialised_by_current_run(spark):
    materialised_df = materialise(make_df(spark, NUMBER_SCHEMA, [(1,)]))
    path = materialised_df.inputFiles()[0]
    drop_materialised(spark.read.parquet(path))
    assert files.exists(spark, path)
    drop_materialised(materialised_df)
    assert not files.exists(spark, path)


def session_without_shared_folder(master: str) -> SimpleNamespace:
    """Return a stub session with no checkpoint directory, whose config supports `get` but not `set`."""
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session_without_shared_folder(master))


def test_local_mode_reuses_scratch_dir_without_modifying_session():
    assert (
        len(
            {
                get_scratch_root(session_without_shared_folder("local[2]"))
                for _ in range(2)
            }
        )
        == 1
    )


def test_map_concurrently_finishes_all_tasks_before_raising(spark):
    results = []

    def run_task(divisor):
        time.sleep(divisor / 10)
        results.append(2 // divisor)

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, run_task, [0, 1, 2])
    assert sorted(results) == [1, 2]
