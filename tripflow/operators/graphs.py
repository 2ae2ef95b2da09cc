"""Graph algorithms implemented as iterative joins and aggregations over an edge table (``source``, ``target``).

Neighbours are never collected into adjacency lists, so a high-degree node is just a skewed join key,
which Spark splits. The latest state is materialised to the shared scratch directory between passes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripflow.functions.expressions import named_columns
from tripflow.operators.groups import with_group_aggregates
from tripflow.session import materialise, drop_materialised

_STEPS_PER_PASS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest node in its ``component``, omitting that smallest node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so a chain of n nodes takes about log n passes rather than n.
    """

    def apply_star_steps(links: DataFrame) -> DataFrame:
        bidirectional = links.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        large_star = (
            with_group_aggregates(bidirectional, ["node"], lowest="min(neighbour)")
            .filter("neighbour > node")
            .selectExpr("neighbour AS high", "least(node, lowest) AS low")
        )
        small_star = with_group_aggregates(large_star, ["high"], lowest="min(low)")
        return small_star.selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        ).distinct()

    def is_star_forest(links: DataFrame) -> bool:
        endpoints = links.selectExpr(
            "stack(2, high, true, low, false) AS (node, is_high)"
        )
        return (
            endpoints.groupBy("node")
            .agg(*named_columns(tangled="any(is_high) AND count(*) > 1"))
            .filter("tangled")
            .isEmpty()
        )

    endpoints = ("greatest(source, target) AS high", "least(source, target) AS low")
    canonical_edges = edges.filter("source != target").selectExpr(*endpoints)
    links = materialise(canonical_edges.distinct())
    while not is_star_forest(links):
        links, previous = materialise(apply_star_steps(links)), links
        drop_materialised(previous)
    return links.selectExpr("high AS node", "low AS component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, summing to 1. ``edges`` must be distinct with positive ``weight``.

    A node distributes its score in proportion to its edge weights, or uniformly if it is a dangling node.
    All uniformly distributed score goes through a virtual hub node with a null ID. Each iteration is thus
    a single join and sum, and scales the error by at most ``damping``. Iteration stops when the total
    absolute change in scores is below ``tolerance``.
    """
    nodes = materialise(
        edges.selectExpr(
            "stack(2, source, double(weight), target, 0D) AS (node, outflow)"
        )
        .groupBy("node")
        .agg(*named_columns(outflow="sum(outflow)"))
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.selectExpr("node", "0D AS score")
    edge_transitions = edges.join(nodes, expr("source = node")).selectExpr(
        "source",
        "target",
        f"{damping}D * weight / outflow AS share",
        "false AS remembers",
    )
    to_hub = f"node, NULL, IF(outflow = 0, 1D, 1 - {damping}D), false"
    from_hub = f"NULL, node, {damping}D / {node_count}, false"
    # A self-loop carries each node's previous score forward for the convergence check.
    self_loop = "node, node, 0D, true"
    hub_self_loop = f"NULL, NULL, 1 - {damping}D, true"
    node_transitions = nodes.selectExpr(f"stack(3, {to_hub}, {from_hub}, {self_loop})")
    transitions = materialise(
        edge_transitions.union(node_transitions).union(
            edges.sparkSession.sql(f"SELECT {hub_self_loop}")
        )
    )

    def propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
        contributions = scores.join(transitions, expr("node <=> source")).groupBy(
            *named_columns(node="target")
        )
        return contributions.agg(
            *named_columns(
                score="sum(score * share)", previous="sum(IF(remembers, score, 0D))"
            )
        )

    initial_scores = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "share AS score"
    )
    scores = _repeat(
        propagate_scores,
        initial_scores,
        transitions,
        until=f"sum(abs(score - previous)) < {tolerance}D",
    ).filter("node IS NOT NULL")
    return scores.select(
        "node", (col("score") / scores.selectExpr("sum(score)").scalar()).alias("score")
    )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``origins``, with its minimum total ``cost`` and fewest ``legs`` at that cost.

    ``edges`` are directed and have a non-negative integer ``cost``. Each iteration extends the paths
    improved by the previous one (Bellman-Ford), until none improves. A zero-leg self-loop on each node
    carries its current best path forward.
    """
    nodes = edges.selectExpr("target AS node").union(origins.select("node")).distinct()
    transitions = materialise(
        edges.selectExpr(
            "source", "target", "bigint(cost) AS added_cost", "1 AS added_legs"
        ).union(nodes.selectExpr("node", "node", "0L", "0"))
    )

    def relax_edges(paths: DataFrame, transitions: DataFrame) -> DataFrame:
        path = "struct(cost + added_cost AS cost, legs + added_legs AS legs)"
        return (
            paths.join(
                transitions, expr("node = source AND (improved OR added_legs = 0)")
            )
            .groupBy(*named_columns(node="target"))
            .agg(
                *named_columns(
                    best=f"min({path})",
                    previous=f"min({path}) FILTER (WHERE added_legs = 0)",
                )
            )
            .selectExpr(
                "node",
                "best.cost",
                "best.legs",
                "best IS DISTINCT FROM previous AS improved",
            )
        )

    initial_paths = origins.selectExpr(
        "node", "0L AS cost", "0 AS legs", "true AS improved"
    )
    return _repeat(
        relax_edges, initial_paths, transitions, until="count_if(improved) = 0"
    ).drop("improved")


def _repeat(
    step: Callable[[DataFrame, DataFrame], DataFrame],
    state: DataFrame,
    transitions: DataFrame,
    until: str,
) -> DataFrame:
    """Apply ``step(state, transitions)`` until the aggregate condition holds. The state has at most one row per transition.

    Several steps run in each job to amortise its overhead. ``transitions`` is materialised, so Spark broadcasts it
    if it is small enough.
    """
    while True:
        previous = state
        for _ in range(_STEPS_PER_PASS):
            state = step(state, transitions)
        state = materialise(state)
        drop_materialised(previous)
        if state.selectExpr(until).first()[0]:
            return state
