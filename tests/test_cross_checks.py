"""Tests that every query with cross-check SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    ROUNDED_MEANS,
    large_input_session,
    assert_same_rows,
    run_duckdb,
)
from wearwatch.queries.index import all_queries, cross_check_sql

SQL = cross_check_sql()


@pytest.fixture(scope="module")
def data_dirs(sample_dir, odd_dir, empty_dir):
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "odd_as_if_large": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected test cases concurrently, since each uses only one core."""

    def run_query(name, data):
        session = (
            large_input_session(spark)
            if data == "odd_as_if_large"
            else spark.newSession()
        )
        return all_queries()[name](session, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "odd_as_if_large", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, data_dirs, name, data):
    assert_same_rows(
        results[name, data].result(),
        run_duckdb(SQL[name], data_dirs[data]),
        ROUNDED_MEANS,
    )
