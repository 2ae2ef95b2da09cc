"""Test that every query with a reference SQL statement returns exactly the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import as_arrow, assert_same_rows
from tripflow.audits import sql as audits
from tripflow.plans import sql as plans
from tripflow.registry import all_queries
from tripflow.reports import sql as reports
from tripflow.sources import sql as sources
from tripflow.streaming import sql as streaming

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (sources, streaming, plans, audits, reports)
    for name in all_queries()
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Run the selected queries concurrently, since a single query on so little data leaves most cores idle."""

    def run_query(query):
        return as_arrow(query(spark, awkward_dir))

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, all_queries()[name]) for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, awkward_db, name):
    expected = as_arrow(awkward_db.sql(STATEMENTS[name]))
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)
