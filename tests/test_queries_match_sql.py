"""Tests that each query with an SQL equivalent returns the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closingbell.queries.names import get_equivalent_sql, get_named_queries
from tests.support import assert_matches_sql

STATED_IN_SQL = {
    name: query
    for name, query in get_named_queries().items()
    if get_equivalent_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables_dir):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(query):
        assert_matches_sql(
            query(spark, tables_dir), get_equivalent_sql(query), tables_dir
        )

    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, query)
            for name, query in STATED_IN_SQL.items()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
