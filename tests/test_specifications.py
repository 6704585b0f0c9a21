"""Tests that compare every exact query with its reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gateline.catalog import QUERIES_BY_SUBJECT, QUERIES
from tests.comparison import assert_results_equal, run_sql, get_reference_sql

APPROXIMATE_QUERIES = [*QUERIES_BY_SUBJECT["estimates"], *QUERIES_BY_SUBJECT["models"]]
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases, run concurrently since each leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), get_reference_sql(name))
    assert_results_equal(results[name, tables].result(), expected)
    if tables == "awkward_dir":
        assert expected.num_rows > 0, "The awkward tables do not exercise this query."


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0
