"""Tests for hierarchical token budget allocation and mixture sampling."""

import re
from collections import defaultdict
from dataclasses import replace

import pytest

from tests.llm.texts import make_corpus, make_edge_case_corpus, make_text
from tests.rows import make_df, values
from tests.test_plan_shapes import get_plan_operators, explain_plan
from tripflow.llm.mixing import Recipe, allocate_budgets, sample_mixture

SUPPLY = [
    ("web", "en", "blogs", 1000),
    ("web", "en", "forums", 50),
    ("web", "de", "blogs", 1000),
    ("books", "en", "novels", 100),
    ("books", None, "novels", 30),
    ("spam", "en", "ads", 9000),
]
WEIGHTS = {("web",): 3, ("spam",): 0, ("*", "en"): 2, ("books", "en"): 1}


@pytest.mark.parametrize(
    ("total", "epochs", "expected"),
    [
        (120, 1, [30, 30, 30, 15, 15]),
        (400, 1, [150, 50, 100, 70, 30]),
        (1030, 1, [550, 50, 300, 100, 30]),
        (1000, 2, [400, 100, 250, 190, 60]),
        (10**6, 1, [1000, 50, 1000, 100, 30]),
        (7, 1, [1, 2, 2, 1, 1]),
    ],
    ids=[
        "ample",
        "siblings make up",
        "ancestors make up",
        "two epochs",
        "all short",
        "rounding",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, total, epochs, expected
):
    supply_df = make_df(
        spark,
        {"domain": "string", "lang": "string", "source": "string", "tokens": "bigint"},
        SUPPLY,
    )
    budgets_df = allocate_budgets(
        supply_df, Recipe(WEIGHTS, total_tokens=total, max_epochs=epochs)
    )
    budgets = {
        row[:3]: row[3]
        for row in values(budgets_df, "domain", "lang", "source", "budget")
    }
    assert budgets == {leaf[:3]: budget for leaf, budget in zip(SUPPLY, expected)}


@pytest.fixture(scope="module")
def documents(spark):
    sources = ["hot"] * 7 + ["small", "it's rare", None]
    return make_corpus(
        spark,
        (
            (n, make_text(1 + n % 23, n), ("en", "de")[n % 7 == 0], sources[n % 10])
            for n in range(900)
        ),
    )


RECIPE = Recipe(
    {("web",): 1, ("other",): 2, ("*", "en"): 4}, {"hot": "web"}, max_epochs=3, seed=7
)


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(documents):
    sampled_df = sample_mixture(documents.repartition(5), RECIPE)
    sampled_rows = values(
        sampled_df, "lang", "source", "leaf_budget", "epoch", "document.doc_id"
    )
    budgets = {(lang, source): budget for lang, source, budget, *_ in sampled_rows}
    assert sum(budgets.values()) == sum(1 + n % 23 for n in range(900))

    sort_key = "shiftrightunsigned(xxhash64(7L, bigint(epoch), xxhash64(doc_id, xxhash64(text))), 1)"
    epochs_df = documents.selectExpr("*", "explode(sequence(0, 2)) AS epoch")
    tokens_used, expected = defaultdict(int), set()
    for epoch, _, lang, source, doc_id, text in values(
        epochs_df, "epoch", sort_key, "lang", "source", "doc_id", "text"
    ):
        if tokens_used[lang, source] < budgets[lang, source]:
            tokens_used[lang, source] += len(text.split())
            expected.add((epoch, doc_id))
    assert sorted(row[3:] for row in sampled_rows) == sorted(expected)
    assert {epoch for epoch, _ in expected} == {0, 1, 2}


def test_sampling_depends_on_seed_and_avoids_shuffles_and_python_udfs(documents):
    seed1_df, seed2_df = (
        sample_mixture(documents, replace(RECIPE, seed=seed)) for seed in (1, 2)
    )
    assert not re.search(
        "Python|Arrow|Pandas", explain_plan(seed1_df)
    ) and "Exchange" not in get_plan_operators(seed1_df)
    assert values(seed1_df, "document.doc_id") != values(seed2_df, "document.doc_id")


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    sampled_df = sample_mixture(documents, Recipe()).select("document.*")
    assert sampled_df.dtypes == documents.dtypes
    assert values(sampled_df, "doc_id") == [-8, 4, 5, 6, 6, 7, 7, None]


def test_handles_empty_input(spark):
    assert sample_mixture(make_corpus(spark, []), RECIPE).isEmpty()
