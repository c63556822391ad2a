"""Tests that every query expressible in SQL returns exactly the same result as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staytrail.cli import discover_queries
from staytrail.crosscheck import build_statement, find_statement_files
from tests.builders import write_folder
from tests.checks import assert_same_table, physical_plan, run_sql

QUERIES_WITH_REFERENCE_SQL = {
    name: query
    for name, query in discover_queries().items()
    if name in find_statement_files()
}


@pytest.fixture(scope="module", params=["awkward", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "empty":
        return write_folder(tmp_path_factory.mktemp("empty"), {})
    return request.getfixturevalue("awkward_folder")


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    """Map each query name to a future holding its physical plan and result.

    The queries run concurrently because they spend most of their time waiting on inputs this small.
    """

    def run_query(query):
        result_df = query(spark, folder)
        return physical_plan(result_df), result_df.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, query)
            for name, query in QUERIES_WITH_REFERENCE_SQL.items()
        }


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(outcomes, folder, name):
    plan, actual = outcomes[name].result()
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "EvalPython")
        if operator in plan
    ]
    assert_same_table(actual, run_sql(build_statement(name), folder))
