"""Reports on for-hire vehicle dispatch bases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import literal, named_columns
from tripflow.functions.times import day_of, month_of
from tripflow.operators.graphs import connected_components
from tripflow.operators.groups import with_group_aggregates
from tripflow.session import materialise

_BASE_NUMBER_PATTERN = r"\A *[Bb][0-9]+ *\z"


def monthly_activity(trips: DataFrame) -> DataFrame:
    """Aggregate trips per base and month, with counts by dispatch type and the share that report both zones."""
    is_cross_base = "dispatch_type_flag = 'cross_base_dispatch'"
    # A day-of-month bitmask avoids a second distinct count, which would triple the row count.
    active_days_mask = f"bit_or(shiftleft(1L, dayofmonth({day_of('pickup_datetime')})))"
    return trips.groupBy(
        "dispatching_base_num", *named_columns(pickup_month=month_of("pickup_datetime"))
    ).agg(
        *named_columns(
            trips="count(*)",
            self_trips="count_if(dispatch_type_flag = 'self_dispatched')",
            cross_base_trips=f"count_if({is_cross_base})",
            independent_trips="count_if(dispatch_type_flag = 'non_affiliated_or_independent')",
            partner_bases=f"count(DISTINCT CASE WHEN {is_cross_base} THEN affiliated_base_number END)",
            active_days=f"bigint(coalesce(bit_count({active_days_mask}), 0))",
            zones_reported_share="count_if(location_flag = 'Complete_pu_do_zone') / count(*)",
        )
    )


def find_base_networks(trips: DataFrame) -> DataFrame:
    """Assign each base to a network: its connected component in the cross-base dispatch graph.

    Base numbers are trimmed and uppercased; free text is ignored. The network ID is its smallest base number.
    """

    def normalise_base(column: str) -> str:
        return f"CASE WHEN {column} RLIKE {literal(_BASE_NUMBER_PATTERN)} THEN upper(trim({column})) END"

    raw_pair_counts = trips.groupBy(
        "dispatching_base_num", "affiliated_base_number"
    ).count()
    edges = materialise(
        raw_pair_counts.select(
            *named_columns(
                source=normalise_base("dispatching_base_num"),
                target=normalise_base("affiliated_base_number"),
            ),
            "count",
        )
    )
    members = (
        edges.selectExpr("stack(2, source, count, target, 0L) AS (node, dispatched)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*named_columns(dispatched_trips="sum(dispatched)"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS base_number",
            "coalesce(component, node) AS network_id",
            "dispatched_trips",
        )
    )
    aggregates = {"network_size": "count(*)", "network_trips": "sum(dispatched_trips)"}
    return with_group_aggregates(members, ["network_id"], **aggregates).selectExpr(
        "base_number", "network_id", "network_size", "dispatched_trips", "network_trips"
    )
