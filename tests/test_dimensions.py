"""Tests for lookup files, SCD Type 2 history and dimensions."""

import pytest

from tests.comparison import assert_same_rows
from tests.rows import FIRST, SECOND, THIRD, make_df, utc, values
from tripflow.feeds.lookups import PAYMENT_TYPES, VENDORS
from tripflow.operators.history import build_change_log, versions
from tripflow.plans.dimensions import (
    Snapshot,
    load_lookup,
    publish_dimension,
    apply_snapshots,
)
from tripflow.sources.lookup_files import read_lookup

VENDOR_SNAPSHOTS = {
    FIRST: [(1, "One"), (2, "Two"), (6, "Six")],
    SECOND: [(1, "ONE"), (6, "Six"), (7, None)],
    THIRD: [(1, "ONE"), (2, "Two"), (6, None), (7, None)],
}


def record_vendor_snapshot(warehouse, snapshot_at, rows):
    apply_snapshots(
        warehouse,
        VENDORS,
        Snapshot(make_df(warehouse.spark, VENDORS.schema, rows), snapshot_at),
    )


def read_vendor_dimension(warehouse):
    publish_dimension(warehouse, VENDORS)
    return warehouse.dimension(VENDORS).read()


def test_history_tracks_updates_deletes_and_reinserts(spark, warehouse):
    for snapshot_at, rows in VENDOR_SNAPSHOTS.items():
        record_vendor_snapshot(warehouse, snapshot_at, rows)
    dimension_df = read_vendor_dimension(warehouse)
    assert values(
        dimension_df, "vendorid", "valid_from", "valid_to", "vendor_name"
    ) == [
        (1, FIRST, SECOND, "One"),
        (1, SECOND, None, "ONE"),
        (2, FIRST, SECOND, "Two"),
        (2, THIRD, None, "Two"),
        (6, FIRST, THIRD, "Six"),
        (6, THIRD, None, None),
        (7, SECOND, None, None),
    ]

    snapshot_rows = [
        (*row, None, None, snapshot_at)
        for snapshot_at, rows in VENDOR_SNAPSHOTS.items()
        for row in rows
    ]
    snapshots_df = make_df(spark, VENDORS.schema | {"at": "timestamp"}, snapshot_rows)
    change_log_df = build_change_log(
        snapshots_df, VENDORS.code, VENDORS.texts, "at", list(VENDOR_SNAPSHOTS)
    )
    assert_same_rows(versions(change_log_df, VENDORS.code, VENDORS.texts), dimension_df)


def test_duplicate_and_stale_snapshots_are_ignored_and_empty_snapshot_closes_all_versions(
    warehouse,
):
    record_vendor_snapshot(warehouse, SECOND, [(1, "One")])
    record_vendor_snapshot(warehouse, SECOND, [(1, "One")])
    record_vendor_snapshot(warehouse, FIRST, [(2, "Two")])
    record_vendor_snapshot(warehouse, utc("2025-05-01"), [])
    assert values(
        read_vendor_dimension(warehouse), "vendorid", "valid_from", "valid_to"
    ) == [(1, SECOND, utc("2025-05-01"))]


@pytest.mark.parametrize("rows", [[(1, "One"), (1, "Uno")], [(None, "None")]])
def test_lookup_with_duplicate_or_null_keys_is_rejected(spark, warehouse, rows):
    with pytest.raises(ValueError, match="vendorid"):
        load_lookup(warehouse, VENDORS, make_df(spark, VENDORS.schema, rows))
    assert not warehouse.lookup(VENDORS).exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_lookup_preserves_special_characters(spark, tmp_path, line_end):
    header = "Payment_Type_Id,payment_type_name,description"
    lines = [header, '1," a, ""b""\nc ",N/A', "2,,#back\\slash ", '"3","",café …']
    (tmp_path / "payment_types.csv").write_bytes(line_end.join(lines).encode())
    assert values(
        read_lookup(spark, str(tmp_path), PAYMENT_TYPES), *PAYMENT_TYPES.schema
    ) == [
        (1, ' a, "b"\nc ', "N/A"),
        (2, None, "#back\\slash "),
        (3, None, "café …"),
    ]


# Both files are deliberately malformed for this test.
@pytest.mark.parametrize(
    "text",
    [
        "payment_type_id,description,payment_type_name\n1,a,b",
        "payment_type_id,payment_type_name,description\nx,a,b",
    ],
)
def test_read_lookup_fails_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "payment_types.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_lookup(spark, str(tmp_path), PAYMENT_TYPES).collect()
