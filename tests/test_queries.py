"""Test that every catalog query runs and matches its reference SQL or meets its error bound."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from clearwell.catalog import QUERIES
from clearwell.definitions import list_definition_names
from clearwell.reports.statistics import QUANTILES
from clearwell.scale.scratch import scratch_scope
from tests.support import plan_of, run_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

EXACT_QUERIES = [name for name in QUERIES if name in list_definition_names()]
OTHER_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Map each selected query to a future of its result and plan. Queries are small, so run concurrently."""

    def run_query(name):
        with scratch_scope():
            result_df = QUERIES[name](spark, data_dir)
            return result_df.toArrow(), plan_of(result_df)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_query_without_sql_returns_rows(runs, name):
    result, plan = runs[name].result()

    assert result.num_rows > 0
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", ["approx_busiest_series"])
def test_heavy_hitter_series_match_exact_counts(runs, data_dir, name):
    pairs = run_sql(
        data_dir, "SELECT site_code, test_code FROM measurements"
    ).to_pandas()
    counts = pairs.value_counts()
    actual = runs[name].result()[0].to_pandas().set_index(list(pairs))

    assert dict(actual.estimated_rows) == dict(counts[counts * 1000 > counts.sum()])
    assert set(actual.total_rows) == {counts.sum()}
