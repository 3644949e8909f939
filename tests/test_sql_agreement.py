"""Compare each Spark query with an independent reference SQL statement run on DuckDB.

Query planning dominates runtime on tables this small, so each class runs its queries concurrently.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.conftest import SMALL_THRESHOLDS
from tests.support import (
    CollectedResult,
    assert_matches_sql,
    saved_plans,
    session_settings,
)
from tidemark.plans.catalog import get_all_queries
from tidemark.plans.statements import build_statement, list_statement_names

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_statement_names()))
UNSCALABLE_PLAN_NODES = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


def submit_selected_queries(request, spark, data_dir):
    names = [
        i.callspec.params["name"] for i in request.session.items if i.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        n: pool.submit(lambda n: CollectedResult(QUERIES[n](spark, data_dir)), n)
        for n in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, sample_dir):
    with saved_plans() as plans:
        yield from submit_selected_queries(request, spark, sample_dir)
    assert not [plan for plan in plans if UNSCALABLE_PLAN_NODES.search(plan)]


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_dir):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, no_broadcast_conf
    ):
        for name, value in SMALL_THRESHOLDS.items():
            patch.setattr(name, value)
        yield from submit_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_dir):
    yield from submit_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestSampleTables:
    def test_matches_sql_with_scalable_plan(self, sample_results, sample_dir, name):
        result = sample_results[name].result()
        assert assert_matches_sql(result, sample_dir, build_statement(name)) > 0
        assert not UNSCALABLE_PLAN_NODES.findall(result.plan)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
class TestEdgeCasesOnLargeDataCodePaths:
    def test_matches_sql(self, odd_results, odd_dir, name):
        assert (
            assert_matches_sql(
                odd_results[name].result(), odd_dir, build_statement(name)
            )
            > 0
        )


@pytest.mark.parametrize("name", sorted(QUERIES))
class TestEmptyTables:
    def test_returns_no_rows(self, empty_results, name):
        assert empty_results[name].result() == []
