"""Bronze-to-silver transformations: deduplicate and label trips, drop invalid rows and assign trip ids."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from tripflow.feeds import ARRIVAL, Feed
from tripflow.functions.times import utc_day
from tripflow.operators.dedup import keep_latest
from tripflow.operators.incremental import is_after_watermark
from tripflow.operators.labels import label
from tripflow.operators.sieve import sift_copies
from tripflow.sources.monthly import MonthlyTable, week_filter_expr, get_clustered_weeks
from tripflow.sources.tables import clustered_by_week, with_week


def deduplicate(bronze: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Return the latest record for each trip, with the raw columns, any ``extra_columns`` and the ingestion timestamp."""
    return keep_latest(
        bronze.selectExpr(*feed.raw_schema, *extra_columns, ARRIVAL),
        feed.sort_key,
        ARRIVAL,
    )


def deduplicate_and_label(
    bronze: DataFrame, feed: Feed, *extra_columns: str
) -> DataFrame:
    """Return the latest record for each trip with its labels, including invalid records.

    Deduplication runs before validation, so an invalid resent record supersedes a valid one in the same batch.
    """
    return label(deduplicate(bronze, feed, *extra_columns), feed.labellings)


def filter_valid(labelled_trips: DataFrame, feed: Feed) -> DataFrame:
    """Drop rows with a rejection label. Refunds and suspicious rows are kept."""
    return labelled_trips.filter(f"NOT {feed.is_rejected}")


def conform(labelled_trips: DataFrame, feed: Feed, *extra_exprs: str) -> DataFrame:
    """Project labelled trips onto the silver schema, followed by any ``extra_exprs``."""
    return labelled_trips.selectExpr(
        *(f"{feed.silver_value(column)} AS {column}" for column in feed.silver_schema),
        *extra_exprs,
    )


def clean(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Transform bronze rows into silver rows with a single shuffle."""
    return conform(filter_valid(deduplicate_and_label(bronze, feed), feed), feed)


def clean_and_write(
    bronze: DataFrame, feed: Feed, write_fn: Callable[..., None]
) -> None:
    """Write the same rows as ``clean`` with minimal shuffling, using ``write_fn``, a monthly table's write method.

    A trip with no duplicates in an already clustered week is cleaned and written by the task that reads it.
    All other rows are shuffled twice: once to deduplicate and once to reduce the number of output files.
    """
    bronze_with_week = with_week(bronze, utc_day(feed.pickup))
    if not (clustered_weeks := get_clustered_weeks(bronze_with_week)):
        write_fn(clean(bronze, feed))
        return
    with sift_copies(
        bronze_with_week.filter(week_filter_expr(clustered_weeks)), feed.key
    ) as (duplicate_candidates, unique_trips):
        unshuffled_trips = conform(
            filter_valid(label(unique_trips, feed.labellings), feed), feed
        )
        shuffled_trips = clean(
            duplicate_candidates.union(
                bronze_with_week.filter(f"NOT ({week_filter_expr(clustered_weeks)})")
            ),
            feed,
        )
        write_fn(
            unshuffled_trips.union(
                clustered_by_week(shuffled_trips, feed.pickup).select(
                    *unshuffled_trips.columns
                )
            ),
            is_scan=True,
        )


def get_pending_rows(
    source: DataFrame,
    target: MonthlyTable,
    watermark_column: str = ARRIVAL,
    floor: datetime | None = None,
) -> DataFrame:
    """Return the source rows not yet loaded into ``target``, regardless of event time.

    These were ingested after the target's watermark, or after ``floor`` if the target is empty. Any interrupted
    write is recovered first, since a partial write would yield a watermark that is too high.
    """
    if not target.is_built():
        return source
    target.recover()
    return source.filter(
        is_after_watermark(ARRIVAL, target.mark(watermark_column) or floor)
    )


def update_silver(bronze: DataFrame, feed: Feed, silver: MonthlyTable) -> None:
    """Clean the newly ingested bronze rows and upsert them into silver by trip id."""
    clean_and_write(
        get_pending_rows(bronze, silver, floor=feed.earliest_arrival),
        feed,
        silver.upsert,
    )
