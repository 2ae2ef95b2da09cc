"""End-to-end CLI tests, from inbox and lookup files to reports on the published warehouse."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows
from tests.rows import data_files, make_trip, values, write_file
from tests.test_plan_shapes import explain_plan
from tripflow.cli import EXIT_CHECKS_FAILED, EXIT_FILES_UNREADABLE, main
from tripflow.feeds import YELLOW
from tripflow.feeds.lookups import LOOKUPS, ZONES
from tripflow.registry import all_queries
from tripflow.sources.tables import IncompleteTableError


def write_lookups(lookup_dir: Path, zone_name: str) -> None:
    lookup_dir.mkdir(exist_ok=True)
    for lookup in LOOKUPS:
        row = (
            ["10", "Centre", zone_name, "Core"]
            if lookup is ZONES
            else ["1", *lookup.texts]
        )
        (lookup_dir / f"{lookup.name}.csv").write_text(
            f"{','.join(lookup.schema)}\n{','.join(row)}\n"
        )


def test_pipeline_processes_two_months_end_to_end(spark, tmp_path, warehouse, capsys):
    inbox = tmp_path / "inbox"
    lookup_dir = tmp_path / "lookups"
    warehouse_args = ["--warehouse", warehouse.root]
    run_args = [
        "run",
        *warehouse_args,
        "--inbox",
        str(inbox),
        "--lookups",
        str(lookup_dir),
    ]

    write_lookups(lookup_dir, "Old Market")
    write_file(
        inbox / "yellow_01.parquet",
        YELLOW.raw_schema,
        make_trip(YELLOW),
        make_trip(YELLOW),
        make_trip(YELLOW, seconds=0),
    )
    assert main(run_args) == 0

    write_lookups(lookup_dir, "New Market")
    drifted_schema = YELLOW.raw_schema | {"payment_type": "string"}
    write_file(
        inbox / "yellow_02.parquet",
        drifted_schema,
        make_trip(YELLOW, "2025-02-15", vendorid=9, payment_type="card"),
    )
    assert main(["land", *warehouse_args, "--inbox", str(inbox)]) == 0
    assert main(["ingest", *warehouse_args]) == 0
    assert main(["status", *warehouse_args]) == 0
    [backlog] = [
        line.split("|")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|yellow")
    ]
    assert [cell.strip() for cell in backlog[3:6]] == ["1", "1", "1"]
    assert (
        main(["refresh", *warehouse_args, "--lookups", str(lookup_dir)])
        == EXIT_CHECKS_FAILED
    )
    assert "vendorid" in capsys.readouterr().out

    published_files = data_files(warehouse.fact(YELLOW).path)
    assert main(run_args) == EXIT_CHECKS_FAILED
    assert data_files(warehouse.fact(YELLOW).path) == published_files
    assert warehouse.bronze(YELLOW).read().count() == 4
    zones_df = warehouse.dimension(ZONES).read()
    assert values(zones_df, "valid_to IS NULL", "zone") == [
        (False, "Old Market"),
        (True, "New Market"),
    ]

    assert (
        main(
            [
                "query",
                "star_yellow",
                "--data",
                warehouse.root,
                "--out",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert (
        pq.read_table(tmp_path / "result")["pickup_zone"].to_pylist()
        == ["New Market"] * 2
    )
    assert (
        main(
            ["stream", "yellow_daily", *warehouse_args, "--out", str(tmp_path / "live")]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "live")), warehouse.daily_summary().read()
    )
    assert (
        main(["sql", "SELECT max(_rescued_data) FROM bronze_yellow", *warehouse_args])
        == 0
    )
    assert '{"payment_type":"card"}' in capsys.readouterr().out


def test_stages_run_individually_and_published_tables_stay_current(
    spark, tmp_path, warehouse
):
    inbox = tmp_path / "inbox"
    lookup_dir = tmp_path / "lookups"
    warehouse_args = ["--warehouse", warehouse.root]
    publish_args = ["publish", *warehouse_args, "--prefix", "staged_"]
    write_lookups(lookup_dir, "Old Market")

    def land_and_ingest(file_name: str, *rows: dict) -> None:
        write_file(inbox / file_name, YELLOW.raw_schema, *rows)
        assert (
            main(["land", *warehouse_args, "--inbox", str(inbox)])
            == main(["ingest", *warehouse_args])
            == 0
        )

    def run_stage(stage: str, *options: str) -> int:
        return main(["refresh", *warehouse_args, "--stage", stage, *options])

    land_and_ingest("yellow_01.parquet", make_trip(YELLOW))
    assert run_stage("silver", "--feeds", "yellow") == 0
    assert {
        path.relative_to(warehouse.root).parts[0] for path in data_files(warehouse.root)
    } == {
        "raw_data",
        "bronze",
        "silver",
    }
    for downstream_stage in ("histories", "gold", "checks"):
        with pytest.raises(IncompleteTableError):
            run_stage(downstream_stage)
    with pytest.raises(IncompleteTableError):
        main(publish_args)

    assert run_stage("lookups", "--lookups", str(lookup_dir)) == 0
    assert [
        run_stage(stage) for stage in ("histories", "silver", "gold", "checks")
    ] == [0] * 4
    assert main(publish_args) == main(publish_args) == 0
    assert values(spark.table("staged_gold.fact_yellow"), "tip_amount") == [2.0]
    assert spark.table("staged_silver.silver_green").isEmpty()

    land_and_ingest(
        "yellow_02.parquet",
        make_trip(YELLOW, tip_amount=3.0),
        make_trip(YELLOW, "2025-02-15", tip_amount=4.0),
    )
    assert (
        run_stage("silver", "--feeds", "yellow")
        == run_stage("gold", "--feeds", "yellow")
        == 0
    )
    assert values(spark.table("staged_gold.fact_yellow"), "tip_amount") == [3.0, 4.0]
    february_df = spark.newSession().sql(
        "SELECT tip_amount FROM staged_gold.fact_yellow WHERE year_month = 202502"
    )
    assert re.search(
        r"PartitionFilters: .*year_month.* = 202502", explain_plan(february_df)
    )
    assert values(february_df, "tip_amount") == [4.0]


@pytest.mark.parametrize(
    "command",
    [
        ["check", "--warehouse"],
        ["query", "all_trips", "--data"],
        ["sql", "TABLE fact_yellow", "--warehouse"],
    ],
    ids=lambda command: command[0],
)
def test_commands_fail_on_tables_never_refreshed(spark, warehouse, command):
    Path(warehouse.bronze(YELLOW).path).mkdir(parents=True)
    with pytest.raises(Exception, match="_yellow is missing or not completely loaded"):
        main([*command, warehouse.root])


def test_unreadable_file_returns_dedicated_exit_code(
    spark, tmp_path, warehouse, capsys
):
    (tmp_path / "yellow.parquet").write_text(
        "made-up text that stands for a corrupt file"
    )
    assert (
        main(["land", "--warehouse", warehouse.root, "--inbox", str(tmp_path)])
        == EXIT_FILES_UNREADABLE
    )
    assert "yellow.parquet" in capsys.readouterr().out


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "options",
    [["--feed", "blue", "--month", "2025-01"], ["--feed", "fhv", "--month", "January"]],
)
def test_invalid_options_are_rejected(tmp_path, options):
    with pytest.raises(SystemExit) as exc_info:
        main(["backfill", "--warehouse", str(tmp_path), *options])
    assert exc_info.value.code == 2
