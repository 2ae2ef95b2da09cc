"""Anomaly detection for metered trips that pass rule-based validation but are outliers in their peer group."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.feeds import Feed
from tripflow.functions.expressions import is_finite
from tripflow.functions.times import elapsed_seconds_ntz
from tripflow.operators.groups import join_by_group
from tripflow.operators.ranking import MEDIAN, exact_quantiles
from tripflow.plans.across_feeds import union_across_feeds
from tripflow.session import materialise


class Signal(NamedTuple):
    """A positive trip metric and the columns that define its nested peer groups, from coarsest to finest."""

    measure: str
    peers: tuple[str, ...]


_MILES = "(trip_distance + 0.5D)"
# Longer trips are faster: doubling the distance adds about 75% to the duration.
_PACE = f"(duration_seconds + 60) / pow({_MILES}, 0.8D)"
# Normalise the fare by mile equivalents: the flag drop and five minutes each cost about as much as one mile.
_PRICE = "(abs(fare_amount) + 1) / (1 + trip_distance + duration_seconds / 300)"

# Peer groups never depend on a trip's reported length or fare, or outliers would form their own baseline.
SIGNALS = {
    "distance_for_route": Signal(_MILES, ("feed", "pulocationid", "dolocationid")),
    "duration_for_hour": Signal(_PACE, ("feed", "hour")),
    "fare_for_tariff": Signal(_PRICE, ("feed", "ratecodeid")),
}

_QUARTILES = {"lower": Fraction(1, 4), "middle": MEDIAN, "upper": Fraction(3, 4)}
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349
# Metrics are compared in log percent (100 times their logarithm). The spread is floored at this value
# so that a few cents' deviation from a flat fare doesn't look extreme.
_MIN_SPREAD_PERCENT = 10
# Shrinkage prior: a group's baseline has the same weight as its parent's when a trip has this many peers in it.
_PRIOR_TRIPS = 4


def score_trips(
    trips_by_feed: Mapping[Feed, DataFrame], threshold: float = 5.0
) -> DataFrame:
    """Return every metered trip with a signed score per signal, its ``anomaly_score`` and its ``main_signal``.

    Each score is a robust z-score around the peer group's median, so fraudulent trips in a group don't mask
    each other. It is null only when the trip's metric is missing. ``anomaly_score`` is the largest absolute
    score, or null if all scores are null, and ``flagged`` indicates whether it reaches ``threshold``.
    """

    def select_trip_columns(df: DataFrame, feed: Feed) -> DataFrame:
        return df.selectExpr(
            f"{feed.id_column} AS trip_id",
            "vendorid",
            f"{feed.pickup} AS pickup_datetime",
            "pulocationid",
            "dolocationid",
            "ratecodeid",
            "trip_distance",
            f"{elapsed_seconds_ntz(feed.pickup, feed.dropoff)} AS duration_seconds",
            "fare_amount",
        )

    trips = scored = materialise(
        union_across_feeds(trips_by_feed, select_trip_columns)
    ).selectExpr("*", "hour(pickup_datetime) AS hour")
    for name, signal in SIGNALS.items():
        log_percent = f"CASE WHEN {is_finite(signal.measure)} THEN rint(100 * ln({signal.measure})) END"
        metrics = trips.selectExpr(*signal.peers, f"{log_percent} AS percent").filter(
            "percent IS NOT NULL"
        )
        scored = join_by_group(
            scored, _compute_peer_baselines(metrics, signal.peers), signal.peers, "left"
        ).selectExpr(
            *scored.columns,
            f"({log_percent} - middle) / greatest(spread, {_MIN_SPREAD_PERCENT}) AS {name}",
        )

    abs_scores = ", ".join(f"abs({name})" for name in SIGNALS)
    main_signal_cases = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in SIGNALS)
    return (
        scored.drop("hour")
        .selectExpr("*", f"greatest({abs_scores}) AS anomaly_score")
        .selectExpr(
            "*",
            f"CASE anomaly_score {main_signal_cases} END AS main_signal",
            f"coalesce(anomaly_score >= {threshold}D, false) AS flagged",
        )
    )


def _compute_peer_baselines(
    metrics: DataFrame, peer_cols: tuple[str, ...]
) -> DataFrame:
    """Estimate the ``middle`` (median) and ``spread`` of ``percent`` for every finest-level peer group, however small.

    Each group's estimates are shrunk towards its parent group's baseline, more strongly for smaller groups.
    """
    rollup_keys = [
        f"IF(depth > {index}, {column}, NULL) AS {column}"
        for index, column in enumerate(peer_cols)
    ]
    exploded = metrics.selectExpr(
        "*", f"explode(sequence(1, {len(peer_cols)})) AS depth"
    )
    quartiles = materialise(
        exact_quantiles(
            exploded.selectExpr("depth", *rollup_keys, "percent"),
            ["depth", *peer_cols],
            "percent",
            _QUARTILES,
        )
    )

    def get_raw_baselines(depth: int) -> DataFrame:
        stats = (
            "double(middle) AS middle",
            f"(upper - lower) / {_IQR_PER_SIGMA}D AS spread",
            "group_size",
        )
        return quartiles.filter(f"depth = {depth}").selectExpr(
            *peer_cols[:depth], *stats
        )

    # A trip doesn't count as its own peer, so a single-trip group gets zero weight.
    weight = f"(group_size - 1) / (group_size - 1 + {_PRIOR_TRIPS})"
    shrunk_stats = [
        f"wider.{stat} + {weight} * ({stat} - wider.{stat}) AS {stat}"
        for stat in ("middle", "spread")
    ]
    baselines = get_raw_baselines(1)
    for depth in range(1, len(peer_cols)):
        parents = baselines.selectExpr(
            *peer_cols[:depth], "struct(middle, spread) AS wider"
        )
        baselines = join_by_group(
            get_raw_baselines(depth + 1), parents, peer_cols[:depth]
        ).selectExpr(*peer_cols[: depth + 1], *shrunk_stats)
    return materialise(baselines)
