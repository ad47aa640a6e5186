"""Tests that every plan with a reference SQL statement returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from homefeed.plans import catalog, sql
from tests.compare import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since each uses little more than one core."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            catalog()[name](spark, data_dir), data_dir, sql.statement(name)
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
            for name, tables in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("name", sql.statement_names())
def test_plan_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
