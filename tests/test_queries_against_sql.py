"""Compare every query that has reference SQL with the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from phrasemill.plans.catalog import all_queries
from tests.support import assert_matches_sql

# Planning and commits dominate runtime on small tables, so run several comparisons concurrently.
MAX_CONCURRENT_QUERIES = 5


def get_reference_sql(query):
    module = f"{query.__module__}_sql"
    return (
        getattr(import_module(module), query.__name__.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling_spark, tables, odd_tables, empty_tables):
    """Submit a comparison for each selected test and yield the futures. Edge-case data uses shuffle joins."""
    inputs = {
        "sample": (spark, tables),
        "odd": (shuffling_spark, odd_tables),
        "empty": (spark, empty_tables),
    }

    def compare(name, data):
        query, (session, folder) = QUERIES_WITH_SQL[name], inputs[data]
        assert_matches_sql(query(session, folder), get_reference_sql(query), folder)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.name].result()
