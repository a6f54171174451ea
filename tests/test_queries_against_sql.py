"""Tests that each query with a SQL reference implementation returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbline.queries import get_catalogue, sql
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def results(request, run_query):
    """Run the selected queries concurrently, which also checks that they share no state."""
    selected = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, get_catalogue()[name]) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in get_catalogue() if sql.exists(name)])
def test_query_matches_reference_sql(name, results, data_dir):
    assert_same_rows(results[name].result(), run_reference_query(data_dir, name))
