"""Test that each report and job returns the same rows as its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plinth.catalog import JOBS, REPORTS
from plinth.statements import has_statement, load_statement
from tests.comparison import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in (JOBS | REPORTS).items() if has_statement(name)
}


@pytest.fixture(scope="module")
def inputs(spark, slicing_spark, data_root, messy_dir):
    """Pair the sample tables with the default session and the messy tables with the hot-key one."""
    return {
        "sample": (spark, str(data_root / "sf0.01")),
        "messy": (slicing_spark, messy_dir),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Run the selected cases concurrently, as each leaves most cores idle on small tables."""

    def run_query(name, tables):
        return QUERIES[name](*inputs[tables]).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, inputs, name, tables):
    expected = run_sql(inputs[tables][1], load_statement(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)
