"""Test the physical plan properties that determine how the jobs scale."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.rows import FIRST, SECOND, bronze, data_files, make_df, make_trip
from tripflow.feeds import FEEDS, FHV, YELLOW
from tripflow.functions.expressions import named_columns
from tripflow.operators.groups import with_group_aggregates
from tripflow.plans.catalog import BronzeExport
from tripflow.plans.gold import DAILY_GROUP, summarise_groups
from tripflow.plans.silver import get_pending_rows, update_silver
from tripflow.registry import all_queries
from tripflow.session import materialise, overriding
from tripflow.sources.tables import write


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting at the first scan."""
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize("feed", FEEDS, ids=str)
def test_cleaning_partially_deduplicates_before_single_shuffle(spark, sample_dir, feed):
    trips_df = BronzeExport(spark, sample_dir).trips(feed)
    operators = get_plan_operators(trips_df)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] in (
        "WindowGroupLimit",
        "HashAggregate",
    )
    assert not re.search("Python|Arrow|source_file", explain_plan(trips_df))


@pytest.mark.parametrize(
    ("name", "joins"),
    [("star_yellow", 5), ("star_for_hire", 4), ("star_as_of_pickup", 2)],
)
def test_small_dimensions_are_auto_broadcast(spark, sample_dir, name, joins):
    operators = get_plan_operators(all_queries()[name](spark, sample_dir))
    assert [op for op in operators if "Join" in op or "Cartesian" in op] == [
        "BroadcastHashJoin"
    ] * joins


def test_refresh_prunes_old_bronze_partitions_and_silver_row_groups(spark, warehouse):
    bronze_table = warehouse.bronze(FHV)
    silver = warehouse.silver(FHV)
    batch_df = make_df(spark, bronze_table.schema, [make_trip(FHV)]).drop(
        "ingestion_at"
    )
    bronze_table.write_batch(batch_df, 0, FIRST)
    update_silver(bronze_table.read(), FHV, silver)
    bronze_table.write_batch(batch_df, 1, SECOND)

    pending_df = get_pending_rows(bronze_table.read(), silver)
    assert re.search(
        r"PartitionFilters: .*arrival_micros.* > ", explain_plan(pending_df)
    )
    assert "GreaterThan(ingestion_at" in explain_plan(
        get_pending_rows(silver.read(), silver)
    )
    assert "PushedAggregation: [MAX(ingestion_at)]" in explain_plan(
        silver.latest_in_footers("ingestion_at")
    )


def test_upsert_shuffles_existing_rows_at_most_once(spark, warehouse, monkeypatch):
    silver = warehouse.silver(YELLOW)
    shuffle_counts = []
    update_silver(
        bronze(spark, YELLOW, make_trip(YELLOW), make_trip(YELLOW, vendorid=2)),
        YELLOW,
        silver,
    )
    batch_df = materialise(silver.read().filter("vendorid = 2"))

    def count_full_row_shuffles_and_write(df, *args, **kwargs):
        shuffle_counts.append(
            len(
                re.findall(
                    r"^\(\d+\) Exchange\nInput .*tip_amount",
                    explain_plan(df),
                    re.MULTILINE,
                )
            )
        )
        write(df, *args, **kwargs)

    monkeypatch.setattr(
        "tripflow.sources.monthly.write", count_full_row_shuffles_and_write
    )
    for broadcast_threshold in ("10m", "-1"):
        with overriding(
            spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
        ):
            silver.upsert(batch_df, is_scan=True)
    assert shuffle_counts == [0, 0, 1, 0]


def test_summary_filters_unchanged_groups_before_aggregating(spark, sample_dir):
    trips_df = materialise(BronzeExport(spark, sample_dir).trips(YELLOW))
    operators = get_plan_operators(
        summarise_groups(
            trips_df,
            materialise(trips_df.select(*named_columns(**DAILY_GROUP)).limit(3)),
        )
    )
    assert operators.index("BroadcastHashJoin") < operators.index("HashAggregate")


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 100 = 0, id, NULL) AS key"
    )
    result_df = with_group_aggregates(skewed_df, ["key"], size="count(*)")
    assert Counter(row.size for row in result_df.collect()) == {1: 300, 29_700: 29_700}
    assert "SortMergeJoin(skew=true)" in explain_plan(result_df)


def test_audit_sample_uses_broadcast_join(spark, sample_dir):
    operators = get_plan_operators(all_queries()["audit_sample"](spark, sample_dir))
    assert [op for op in operators if "Join" in op] == ["BroadcastHashJoin"]


def test_reports_prune_unused_id_columns(spark, sample_dir):
    assert "md5" not in explain_plan(
        all_queries()["weekly_demand_profile"](spark, sample_dir)
    )


def test_ingestion_timestamps_have_parquet_statistics(spark, warehouse):
    update_silver(
        bronze(spark, YELLOW, make_trip(YELLOW)), YELLOW, warehouse.silver(YELLOW)
    )
    [data_file] = data_files(warehouse.root)
    column_index = list(YELLOW.silver_schema).index("ingestion_at")
    assert (
        pq.read_metadata(data_file).row_group(0).column(column_index).statistics.max
        == FIRST
    )
