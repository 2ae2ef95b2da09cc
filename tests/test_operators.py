"""Compare the generic operators with brute-force results on small random inputs with many ties."""

import heapq
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.rows import make_df, utc, values
from tripflow.operators.graphs import connected_components, page_rank, shortest_paths
from tripflow.operators.intervals import daily_peak_concurrency
from tripflow.operators.near_copies import (
    find_earlier_near_duplicates,
    split_cells_into_tiles,
)
from tripflow.operators.ranking import (
    MEDIAN,
    P90,
    exact_quantiles,
    hash_prefix,
    number_rows,
)
from tripflow.operators.sessions import merge_sessions
from tripflow.session import overriding

EPOCH = datetime(1970, 1, 1)


@pytest.fixture
def generator():
    return random.Random(7)


def group_members(rows):
    groups = defaultdict(list)
    for group, *rest in rows:
        groups[group].append(tuple(rest))
    return {group: sorted(members) for group, members in groups.items()}


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def graph_size(request, spark):
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", request.param):
        yield


def test_number_rows(spark, generator):
    rows = [
        (generator.choice([None, 1, 1, 1, 2]), value)
        for value in generator.sample(range(-500, 500), 400)
    ]
    df = make_df(spark, {"group": "int", "value": "int"}, rows)
    numbered_df = number_rows(
        df, ["group"], ["value"], ["floor(value / 50)"], limit="group_size / 2"
    )
    assert set(values(numbered_df, "group", "value", "position", "group_size")) == {
        (group, value, position, len(members))
        for group, members in group_members(rows).items()
        for position, (value,) in enumerate(members[: len(members) // 2], start=1)
    }


def test_hash_prefix_length_grows_with_row_count():
    assert [hash_prefix("id", row_count) for row_count in (0, 10**6, 10**12)] == [
        f"substr(id, 1, {n})" for n in (2, 4, 7)
    ]


def test_exact_quantiles(spark, generator):
    rows = [
        (size or None, generator.randrange(8))
        for size in range(31)
        for _ in range(size or 100)
    ]
    df = make_df(spark, {"group": "int", "value": "int"}, rows)
    result_df = exact_quantiles(
        df, ["group"], "value", {"p50": MEDIAN, "p90": P90}, total="sum(value)"
    )
    assert set(values(result_df, "group", "p50", "p90", "total")) == {
        (
            group,
            *(members[math.ceil(q * len(members)) - 1][0] for q in (MEDIAN, P90)),
            sum(map(sum, members)),
        )
        for group, members in group_members(rows).items()
    }


def test_daily_peak_concurrency(spark, generator):
    starts = [
        EPOCH + timedelta(minutes=20 * generator.randrange(-200, 200))
        for _ in range(500)
    ]
    durations = [timedelta(minutes=minutes) for minutes in (20, 60, 3000)]
    rows = [
        (generator.choice("ab"), start, start + generator.choice(durations))
        for start in starts
    ]
    df = make_df(
        spark,
        {"fleet": "string", "pickup": "timestamp_ntz", "dropoff": "timestamp_ntz"},
        rows,
    )

    concurrency = group_members(
        (
            (fleet, timestamp.date()),
            -sum(start <= timestamp < end for start, end in intervals),
            timestamp,
        )
        for fleet, intervals in group_members(rows).items()
        for timestamp, _ in intervals
    )
    actual = values(
        daily_peak_concurrency(df, ["fleet"], "pickup", "dropoff"),
        "fleet",
        "day",
        "starts",
        "peak",
        "peak_at",
    )
    assert actual == sorted(
        (*key, len(samples), -samples[0][0], samples[0][1])
        for key, samples in concurrency.items()
    )


def test_merge_sessions(spark, generator):
    midnight = utc("1970-01-01")
    gap = timedelta(seconds=60)
    starts = [
        midnight
        + timedelta(
            seconds=30 * generator.randrange(-600, 600),
            microseconds=generator.randrange(2),
        )
        for _ in range(400)
    ]
    durations = [timedelta(seconds=seconds) for seconds in (0, 0, 0, 300)]
    rows = [
        (generator.choice("ab"), start, start + generator.choice(durations), 1)
        for start in starts
    ]
    df = make_df(
        spark,
        {
            "base": "string",
            "since": "timestamp",
            "till": "timestamp",
            "events": "bigint",
        },
        rows,
    )

    expected = []
    for base, start, end, _ in sorted(rows):
        if expected and expected[-1][0] == base and start - expected[-1][2] <= gap:
            _, session_start, session_end, event_count = expected.pop()
            expected.append(
                (base, session_start, max(session_end, end), event_count + 1)
            )
        else:
            expected.append((base, start, end, 1))
    assert (
        values(
            merge_sessions(df, ["base"], "since", "till", ["events"], 60), *df.columns
        )
        == expected
    )


@pytest.mark.parametrize("block_size", [100_000, 40])
def test_find_earlier_near_duplicates(spark, generator, block_size):
    def random_timestamp(span):
        return EPOCH + timedelta(
            seconds=20 * generator.randrange(-span, span),
            microseconds=generator.randrange(2),
        )

    rows = [
        (generator.choice([None, 1]), random_timestamp(45), random_timestamp(12))
        for _ in range(900)
    ]
    rows += [
        (generator.randrange(2, 60), random_timestamp(45), random_timestamp(5))
        for _ in range(200)
    ] + [(1, EPOCH, EPOCH)] * 100
    rows = [(*row, f"{generator.getrandbits(128):032x}") for row in rows]
    df = make_df(
        spark,
        {
            "route": "int",
            "pickup": "timestamp_ntz",
            "dropoff": "timestamp_ntz",
            "key": "string",
        },
        rows,
    )

    expected, tolerance = [], timedelta(seconds=60)
    for members in group_members(rows).values():
        for i, (start, end, key) in enumerate(members):
            matches = [
                other
                for other in members[:i]
                if start - other[0] <= tolerance and abs(end - other[1]) <= tolerance
            ]
            if matches:
                expected.append(
                    (key, start, matches[0][2], matches[0][0], len(matches))
                )
    result_df = find_earlier_near_duplicates(
        df, ["route"], "pickup", "dropoff", "key", 60, block_size
    )
    assert values(
        result_df, "id", "start", "first_id", "first_start", "earlier_copies"
    ) == sorted(expected)


def test_tiles_only_pair_blocks_within_tolerance(spark):
    schema = {
        "cell": "string",
        "at_home": "boolean",
        "start": "timestamp_ntz",
        "end": "timestamp_ntz",
        "id": "string",
    }
    cells_df = make_df(
        spark,
        schema,
        [("a", True, EPOCH + timedelta(seconds=n), EPOCH, str(n)) for n in range(600)],
    )
    tiles = set(
        values(
            split_cells_into_tiles(cells_df, block_size=60, tolerance_seconds=60),
            "tile",
        )
    )
    assert tiles == {
        f"a/{block}/{paired_block}"
        for block in range(10)
        for paired_block in (max(block - 1, 0), block)
    }


def test_connected_components(spark, generator):
    shuffled_nodes = generator.sample(range(100, 140), 40)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (500, 500),
        (501, None),
    ]
    edges += [
        (generator.randrange(200, 400), generator.randrange(200, 400))
        for _ in range(120)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        if target is not None:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    result_df = connected_components(
        make_df(spark, {"source": "int", "target": "int"}, edges)
    )
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert dict(values(result_df, "node", "component")) == expected


def solve_page_rank(edges):
    """Compute reference PageRank scores by solving the linear system directly."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores))


def test_page_rank_with_dangling_nodes(spark, generator, graph_size):
    pairs = {(generator.randrange(25), generator.randrange(3, 30)) for _ in range(300)}
    edges = [
        (source, target, generator.randrange(1, 50)) for source, target in sorted(pairs)
    ]
    result_df = page_rank(
        make_df(
            spark, {"source": "bigint", "target": "bigint", "weight": "bigint"}, edges
        )
    )
    assert dict(values(result_df, "node", "score")) == pytest.approx(
        solve_page_rank(edges), rel=1e-8
    )


def test_shortest_paths(spark, generator, graph_size):
    pairs = {(generator.randrange(60), generator.randrange(60)) for _ in range(130)}
    pairs |= {(node, node + 1) for node in range(59, 70)}
    edges = [
        (source, target, generator.randrange(1, 4))
        for source, target in sorted(pairs | {(0, 1), (1, 59)})
    ]

    expected, frontier = {}, [(0, 0, 0)]
    while frontier:
        cost, hops, node = heapq.heappop(frontier)
        if node not in expected:
            expected[node] = (cost, hops)
            for source, target, edge_cost in edges:
                if source == node:
                    heapq.heappush(frontier, (cost + edge_cost, hops + 1, target))
    edges_df = make_df(spark, {"source": "int", "target": "int", "cost": "int"}, edges)
    result_df = shortest_paths(edges_df, make_df(spark, {"node": "int"}, [(0,)]))
    assert values(result_df, "node", "cost", "legs") == sorted(
        (node, *path) for node, path in expected.items()
    )
