"""Rebuild, backfill and retraction jobs for fixes that a refresh, which never deletes, can't make. Rerun a job if it fails."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, DELIVERY_COLUMNS, YELLOW, Feed
from tripflow.functions.expressions import literal
from tripflow.functions.times import month_number
from tripflow.operators.groups import join_by_group
from tripflow.plans.gold import recompute_groups, build_daily_summary
from tripflow.plans.names import refresh_catalog_tables
from tripflow.plans.refresh import refresh_feed, refresh_gold, exclude_retracted
from tripflow.plans.silver import clean, clean_and_write
from tripflow.plans.warehouse import Warehouse
from tripflow.session import materialise
from tripflow.sources.tables import IncompleteTableError

_MIN_ARRIVAL_TIME = datetime.min.replace(tzinfo=timezone.utc)


class Delivery(NamedTuple):
    """A batch of bronze rows, identified by source file and arrival time."""

    source_file: str
    arrived_at: datetime


def rebuild_feed(warehouse: Warehouse, feed: Feed, bronze: DataFrame) -> None:
    """Rebuild a feed's silver and gold tables from all of bronze, for example after a rule change."""
    silver = warehouse.silver(feed)
    silver.replace(clean(exclude_retracted(warehouse, feed, bronze), feed))
    warehouse.fact(feed).replace(silver.read(), is_scan=True)
    if feed is YELLOW:
        warehouse.daily_summary().replace(build_daily_summary(silver.read()))
    refresh_catalog_tables(warehouse)


def backfill(warehouse: Warehouse, feed: Feed, bronze: DataFrame, month: date) -> None:
    """Rebuild one pickup month of silver from all of bronze, leaving other months unchanged.

    Existing gold tables are updated too, because their watermarks can't detect deleted rows. The month may include
    rows that no refresh has processed yet, so all watermarks stay pinned until the next refresh.
    """
    silver = warehouse.silver(feed)
    fact = warehouse.fact(feed)
    summary = warehouse.daily_summary()
    if not silver.is_built():
        raise IncompleteTableError(silver.path)
    silver.recover()
    has_gold = fact.is_built() or (feed is YELLOW and summary.is_built())
    if has_gold:
        refresh_gold(warehouse, feed)

    watermark = silver.mark(ARRIVAL) or feed.earliest_arrival or _MIN_ARRIVAL_TIME
    months = [month_number(month)]
    start = datetime(month.year, month.month, 1)
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    month_df = bronze.filter(
        f"{feed.pickup} >= {literal(start)} AND {feed.pickup} < {literal(end)}"
    )
    replace_month = partial(silver.replace_months, months=months, held_mark=watermark)
    clean_and_write(exclude_retracted(warehouse, feed, month_df), feed, replace_month)
    if has_gold:
        fact.replace_months(silver.read_months(months), months, watermark)
        if feed is YELLOW:
            summary.replace_months(
                build_daily_summary(silver.read_months(months)), months, watermark
            )
    refresh_catalog_tables(warehouse)


def retract(
    warehouse: Warehouse, feed: Feed, bronze: DataFrame, delivery: Delivery
) -> None:
    """Roll back a delivery in silver and gold, and exclude it from all future loads.

    The feed is refreshed first. The affected trips are then deduplicated again from their remaining bronze records.
    Trips with no remaining record are deleted, as are summary groups left without trips.
    """
    delivery_filter = f"source_file = {literal(delivery.source_file)} AND {ARRIVAL} = {literal(delivery.arrived_at)}"
    delivery_df = bronze.filter(delivery_filter)
    if delivery_df.isEmpty():
        raise ValueError(
            f"No {feed.name} rows arrived in {delivery.source_file} at {delivery.arrived_at}."
        )
    retractions = warehouse.retractions(feed)
    retractions.append(
        delivery_df.select(*DELIVERY_COLUMNS).subtract(retractions.read())
    )
    refresh_feed(warehouse, feed, bronze)

    keys_df = materialise(delivery_df.selectExpr(*feed.key).distinct())
    affected_df = keys_df.selectExpr(
        *(
            f"{feed.silver_value(column)} AS {column}"
            for column in (feed.id_column, *feed.key)
        )
    )
    remaining_df = join_by_group(
        exclude_retracted(warehouse, feed, bronze), keys_df, feed.key, "left_semi"
    )
    restored_df = materialise(clean(remaining_df, feed))
    for table in (warehouse.silver(feed), warehouse.fact(feed)):
        table.upsert(restored_df, withdrawn=affected_df)
    if feed is YELLOW:
        recompute_groups(affected_df, warehouse.silver(feed), warehouse.daily_summary())
    refresh_catalog_tables(warehouse)
