"""Tests for landing inbox files in the raw directories."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import data_files, make_trip, values, write_file
from tests.stages import count_input_rows
from tripflow.feeds import FHV, FHVHV, GREEN, YELLOW
from tripflow.sources.landing import describe_raw_files, land
from tripflow.streaming.ingest import ingest_feeds

SPECIAL_CHARS_FILENAME = "Fhv [1]{a,b}* 100%+ü='x'.parquet"


def test_missing_inbox_lands_no_files(spark, tmp_path):
    assert land(spark, str(tmp_path / "nowhere"), str(tmp_path / "warehouse")) == (
        [],
        [],
    )


def test_files_are_routed_by_name_and_name_is_preserved_in_bronze(
    spark, tmp_path, warehouse
):
    inbox = tmp_path / "in box"
    write_file(inbox / "FHVHV_a.parquet", FHVHV.raw_schema, make_trip(FHVHV))
    for name in (
        SPECIAL_CHARS_FILENAME,
        "fhv_parts.parquet/1.parquet",
        "fhv_parts.parquet/2.parquet",
    ):
        write_file(inbox / name, FHV.raw_schema, make_trip(FHV), make_trip(FHV))
    for name in (
        "fhv.PARQUET",
        "fhv.parquet.tmp",
        "old/fhv.parquet",
        "notes 12:30.txt",
    ):
        write_file(inbox / name, FHV.raw_schema, make_trip(FHV))
    write_file(inbox / "weather.parquet", {"rain": "double"}, (0.5,))
    write_file(inbox / " fhv.parquet", {"rain": "string"}, ("some",))
    (inbox / "minutes.parquet").write_text("made-up text that is not Parquet at all")

    land(spark, str(inbox), warehouse.root)
    assert values(
        describe_raw_files(spark, warehouse.root, FHV.pickup),
        "target_dir",
        "file_name",
        "row_count",
    ) == [
        ("raw_data/fhv_trip/", SPECIAL_CHARS_FILENAME, 2),
        ("raw_data/fhv_trip/", "fhv_parts.parquet", 4),
        ("raw_data/fhvhv_trip/", "FHVHV_a.parquet", 1),
        ("raw_data/misc/", " fhv.parquet", 1),
        ("raw_data/misc/", "weather.parquet", 1),
    ]
    ingest_feeds(warehouse)
    assert (
        values(warehouse.bronze(FHV).read(), "source_file")
        == [SPECIAL_CHARS_FILENAME] * 2 + ["fhv_parts.parquet"] * 4
    )


def test_redelivered_file_overwrites_only_its_own_rows(spark, tmp_path, warehouse):
    inbox = tmp_path / "inbox"
    for name in ("fhv_kept.parquet", "fhv_corrected.parquet", SPECIAL_CHARS_FILENAME):
        write_file(
            inbox / name, FHV.raw_schema, make_trip(FHV), make_trip(FHV, sr_flag=1)
        )
    land(spark, str(inbox), warehouse.root)
    landed_files = data_files(warehouse.raw_path(FHV))

    assert land(spark, str(inbox), warehouse.root).landed == []
    assert data_files(warehouse.raw_path(FHV)) == landed_files

    write_file(inbox / "fhv_corrected.parquet", FHV.raw_schema, make_trip(FHV))
    write_file(inbox / SPECIAL_CHARS_FILENAME, FHV.raw_schema)
    assert land(spark, str(inbox), warehouse.root).landed == [
        SPECIAL_CHARS_FILENAME,
        "fhv_corrected.parquet",
    ]
    raw_files_df = describe_raw_files(spark, warehouse.root, FHV.pickup)
    assert values(raw_files_df, "file_name", "row_count") == [
        ("fhv_corrected.parquet", 1),
        ("fhv_kept.parquet", 2),
    ]
    assert [path.parent.name for path in landed_files & data_files(warehouse.root)] == [
        "source_file=fhv_kept.parquet"
    ]


def test_landing_reads_each_input_row_once(spark, tmp_path, warehouse):
    rows = [make_trip(FHV)] * 1000
    write_file(tmp_path / "inbox/fhv.parquet", FHV.raw_schema, *rows)
    assert count_input_rows(
        spark, lambda: land(spark, str(tmp_path / "inbox"), warehouse.root)
    ) < 1.1 * len(rows)
    assert values(
        describe_raw_files(spark, warehouse.root, FHV.pickup), "row_count"
    ) == [len(rows)]


def test_landing_distinguishes_empty_files_from_all_null_rows(
    spark, tmp_path, warehouse
):
    null_row = dict.fromkeys(FHV.raw_schema)
    for i, rows in enumerate(
        ([], [null_row, null_row], [null_row], [], [], [make_trip(FHV), make_trip(FHV)])
    ):
        write_file(
            tmp_path / f"inbox{i}" / SPECIAL_CHARS_FILENAME, FHV.raw_schema, *rows
        )
        assert land(spark, str(tmp_path / f"inbox{i}"), warehouse.root).landed == [
            SPECIAL_CHARS_FILENAME
        ]
        assert [
            pq.read_metadata(path).num_rows
            for path in data_files(warehouse.raw_path(FHV))
        ] == [len(rows)]


def test_landing_preserves_per_file_schema(spark, tmp_path, warehouse):
    write_file(tmp_path / "inbox/yellow_1.parquet", {"payment_type": "bigint"}, (1,))
    write_file(
        tmp_path / "inbox/yellow_2.parquet", {"payment_type": "string"}, ("card",)
    )
    land(spark, str(tmp_path / "inbox"), warehouse.root)
    landed_rows = [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(data_files(warehouse.raw_path(YELLOW)))
    ]
    assert landed_rows == [[{"payment_type": 1}], [{"payment_type": "card"}]]


def test_corrupt_file_is_reported_and_valid_files_land_exactly_once(
    spark, tmp_path, warehouse
):
    inbox = tmp_path / "inbox"
    write_file(inbox / "fhv.parquet", FHV.raw_schema, make_trip(FHV))
    pq.write_table(
        pa.table({GREEN.pickup: pa.array([0], pa.timestamp("ns"))}),
        inbox / "green_good.parquet",
    )
    (inbox / "green_bad.parquet").write_text(
        "made-up text that stands for a corrupt file"
    )
    for expected_landed in (["fhv.parquet", "green_good.parquet"], []):
        assert land(spark, str(inbox), warehouse.root) == (
            expected_landed,
            ["green_bad.parquet"],
        )
        ingest_feeds(warehouse)
        assert [warehouse.bronze(feed).read().count() for feed in (FHV, GREEN)] == [
            1,
            1,
        ]

    write_file(inbox / "green_bad.parquet", GREEN.raw_schema, make_trip(GREEN))
    assert land(spark, str(inbox), warehouse.root) == (["green_bad.parquet"], [])


def test_single_files_with_dot_or_underscore_prefix_are_landed(
    spark, tmp_path, warehouse
):
    for name in ("_x.parquet", ".parquet"):
        write_file(tmp_path / "inbox" / name, FHV.raw_schema, make_trip(FHV))
    assert land(spark, str(tmp_path / "inbox"), warehouse.root).landed == [
        ".parquet",
        "_x.parquet",
    ]
    assert land(spark, str(tmp_path / "inbox"), warehouse.root).landed == []
    raw_files_df = describe_raw_files(spark, warehouse.root, FHV.pickup)
    assert values(raw_files_df, "file_name", "row_count") == [
        (".parquet", 1),
        ("_x.parquet", 1),
    ]
