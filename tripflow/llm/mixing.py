"""Sample a corpus to target mixture weights over a tree of domains, languages and sources, in pure Spark SQL.

The token budget is allocated top-down. A node's shortfall is redistributed to its siblings first, and only the
remainder is redistributed higher in the tree. Each leaf then samples its documents in seeded epochs until it
reaches its budget. Only counts and hashes are shuffled to build the sampling plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripflow.functions.expressions import literal, named_columns
from tripflow.llm.corpus import text_key
from tripflow.operators.groups import join_by_group
from tripflow.session import materialise

LEAF_COLUMNS = ("domain", "lang", "source")

# Replace each word with one character and take the length. Counting matches would hold every word as an object.
WORD_COUNT = r"length(regexp_replace('x ' || text, '\\S+\\s*', 'x')) - 1"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``weights`` are relative among siblings and keyed by path: ``("web",)``, ``("web", "en")`` or
    ``("web", "en", "forum")``. Use ``"*"`` in place of all ancestors as a wildcard. Weights default to 1, and nodes
    with weight 0 are never sampled. ``domains`` maps sources to domains; unmapped sources fall under ``"other"``.
    ``total_tokens`` defaults to the corpus token count. ``tokens`` is a SQL expression for a document's token count,
    such as a column name, and defaults to the word count.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0
    tokens: str = WORD_COUNT

    def __post_init__(self) -> None:
        if (
            self.max_epochs < 1
            or (self.total_tokens or 0) < 0
            or min(self.weights.values(), default=0) < 0
        ):
            raise ValueError(
                "A recipe needs at least one epoch, and no negative weight or budget."
            )

    def weight(self, path: Sequence[str]) -> str:
        """Return SQL for the weight of the node identified by the ``path`` columns. Exact paths override wildcards."""
        keys = sorted(
            (key for key in self.weights if len(key) == len(path)),
            key=lambda key: key.count("*"),
        )
        cases = (
            " AND ".join(
                f"{column} = {literal(name)}"
                for column, name in zip(path, key)
                if name != "*"
            )
            or "true"
            for key in keys
        )
        when_clauses = " ".join(
            f"WHEN {case} THEN {float(self.weights[key])}D"
            for case, key in zip(cases, keys)
        )
        return f"CASE {when_clauses} ELSE 1D END" if keys else "1D"

    @property
    def domain(self) -> str:
        pairs = ", ".join(
            f"{literal(source)}, {literal(domain)}"
            for source, domain in self.domains.items()
        )
        return (
            f"coalesce(try_element_at(map({pairs}), source), 'other')"
            if pairs
            else "'other'"
        )


def sample_mixture(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per sample: the leaf columns, zero-based ``epoch``, ``n_tokens`` and input row as ``document``.

    ``documents`` must also have ``lang`` and ``source``; null is treated as a distinct value. Each leaf contributes
    full epochs, then the shortest prefix of the next epoch's order that reaches its ``leaf_budget``. Documents are
    never split, and rows with the same id and text share a sort key and are sampled together. Documents without tokens
    are never sampled. If the budget exceeds the tree's total capacity, every leaf contributes ``max_epochs`` epochs.
    """
    keyed = documents.selectExpr(
        f"{recipe.domain} AS domain",
        "lang",
        "source",
        f"xxhash64(bigint(doc_id), {text_key()}) AS identity",
        f"bigint({recipe.tokens}) AS n_tokens",
        "struct(*) AS document",
    )
    sizes = materialise(keyed.drop("document")).filter("n_tokens > 0")
    totals = materialise(
        sizes.groupBy(*LEAF_COLUMNS).agg(
            *named_columns(documents="count(*)", tokens="sum(n_tokens)")
        )
    )
    budgets = materialise(
        allocate_budgets(totals, recipe).selectExpr(
            "*", "budget DIV tokens AS whole_epochs"
        )
    )

    sort_key = (
        f"shiftrightunsigned(xxhash64({recipe.seed}L, whole_epochs, identity), 1)"
    )
    plan = materialise(
        join_by_group(
            budgets, _find_epoch_cutoffs(sizes, budgets, sort_key), LEAF_COLUMNS, "left"
        )
    )
    n_copies = (
        f"IF(n_tokens > 0, int(whole_epochs) + IF({sort_key} <= last_place, 1, 0), 0)"
    )
    sampled = join_by_group(keyed, plan, LEAF_COLUMNS).selectExpr(
        "*", f"posexplode(array_repeat(0, {n_copies})) AS (epoch, _)"
    )
    return sampled.selectExpr(
        *LEAF_COLUMNS, "epoch", "n_tokens", "budget AS leaf_budget", "document"
    )


def allocate_budgets(leaf_totals: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` column to a DataFrame of ``tokens`` per leaf.

    A node's capacity is the token count of its leaves times ``max_epochs``. Budgets are split top-down within these
    capacities, so a shortfall is redistributed to the closest nodes in the tree that have spare capacity.
    """
    paths = [LEAF_COLUMNS[: depth + 1] for depth in range(len(LEAF_COLUMNS))]
    has_positive_weight = " AND ".join(f"{recipe.weight(path)} > 0" for path in paths)
    leaves = leaf_totals.filter(has_positive_weight)
    corpus_tokens = leaf_totals.selectExpr("sum(tokens)").scalar()
    total_budget = (
        corpus_tokens if recipe.total_tokens is None else lit(recipe.total_tokens)
    )

    def aggregate_nodes(path: Sequence[str]) -> DataFrame:
        aggs = named_columns(
            capacity=f"sum(tokens) * {recipe.max_epochs}",
            weight=f"max({recipe.weight(path)})",
        )
        return leaves.groupBy(*path).agg(*aggs)

    budgets = _split_parent_budget(
        aggregate_nodes(paths[0]).withColumn("budget", total_budget), paths[0]
    )
    for path in paths[1:]:
        budgets = _split_parent_budget(
            join_by_group(aggregate_nodes(path), budgets, path[:-1]), path
        )
    return join_by_group(leaves, budgets, LEAF_COLUMNS)


def _split_parent_budget(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Split the parent's ``budget`` by water-filling: each child gets ``weight`` times a common level, up to ``capacity``.

    Siblings saturate in order of capacity per weight. Each yields a candidate level that would exhaust the budget
    if only the preceding siblings were saturated, and the maximum is the actual level. Running totals are rounded
    instead of individual allocations so that no tokens are lost to rounding.
    """
    partition_by = f"PARTITION BY {', '.join([*path[:-1], 'budget'])}"
    asc_window = f"OVER ({partition_by} ORDER BY capacity / weight, {path[-1]} ROWS UNBOUNDED PRECEDING)"
    desc_window = f"OVER ({partition_by} ORDER BY capacity / weight DESC, {path[-1]} DESC ROWS UNBOUNDED PRECEDING)"
    return (
        nodes.selectExpr(
            "*",
            f"(budget - sum(capacity) {asc_window} + capacity) / sum(weight) {desc_window} AS level",
        )
        .selectExpr(
            "*",
            f"CAST(least(capacity, weight * max(level) OVER ({partition_by})) AS DECIMAL(27, 8)) AS part",
        )
        .selectExpr("*", f"sum(part) {asc_window} AS reached")
        .selectExpr(
            *path, "bigint(round(reached)) - bigint(round(reached - part)) AS budget"
        )
    )


def _find_epoch_cutoffs(
    sizes: DataFrame, budgets: DataFrame, sort_key: str
) -> DataFrame:
    """Return the last sampled sort key, ``last_place``, for each leaf whose final epoch is partial.

    A leaf's n documents are split by sort key into about sqrt(n) range buckets. Bucket totals locate the cutoff,
    and only the bucket containing it is sorted, so no task processes more than about sqrt(n) rows per leaf.
    """
    leaf_keys = ", ".join(LEAF_COLUMNS)
    bucket = f"{sort_key} DIV ({2**63 - 1} DIV ceil(sqrt(documents)))"
    bucketed = join_by_group(
        sizes, budgets.filter("budget % tokens > 0"), LEAF_COLUMNS
    ).selectExpr(
        *LEAF_COLUMNS,
        "n_tokens",
        "budget % tokens AS wanted",
        f"{sort_key} AS place",
        f"{bucket} AS stretch",
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        prior_sum = f"sum(tokens) OVER (PARTITION BY {leaf_keys} ORDER BY {order_col} ROWS UNBOUNDED PRECEDING) - tokens"
        totals = df.groupBy(*LEAF_COLUMNS, "wanted", order_col).agg(
            *named_columns(tokens="sum(n_tokens)")
        )
        remaining = totals.selectExpr(
            *LEAF_COLUMNS, order_col, "tokens", f"wanted - ({prior_sum}) AS wanted"
        )
        return remaining.filter("wanted BETWEEN 1 AND tokens").drop("tokens")

    cutoff_buckets = materialise(find_cutoff(bucketed, "stretch"))
    cutoff_bucket_rows = join_by_group(
        bucketed.drop("wanted"), cutoff_buckets, [*LEAF_COLUMNS, "stretch"]
    )
    return find_cutoff(cutoff_bucket_rows, "place").selectExpr(
        *LEAF_COLUMNS, "place AS last_place"
    )
