"""Tests comparing the registered queries with their reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from keymend.registry import all_queries
from tests.support import (
    assert_matches_sql,
    row_multiset,
    executed_plan,
    expected_sql,
    settings,
    write_extracts,
)

QUERIES = all_queries()
EXACT_QUERY_NAMES = [name for name, query in QUERIES.items() if expected_sql(query)]

UNWANTED_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython|InPandas")

# Force shuffle joins as on a cluster, and check that no query depends on UTC or ANSI mode errors.
ADVERSARIAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Denver",
    "spark.sql.ansi.enabled": "false",
}


def run_selected(request, spark, folder):
    """Run the queries whose tests use this fixture concurrently, since one query leaves most cores idle."""

    def run_query(name):
        result = QUERIES[name](spark, folder)
        return result.toArrow(), executed_plan(result)

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (t.callspec.params["name"] for t in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_folder):
    return run_selected(request, spark, sample_folder)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_folder):
    with settings(spark, ADVERSARIAL_SETTINGS):
        return run_selected(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    return run_selected(
        request, spark, write_extracts(tmp_path_factory.mktemp("empty"), {})
    )


def test_only_approximate_and_ml_queries_lack_reference_sql():
    assert set(QUERIES) - set(EXACT_QUERY_NAMES) == {
        "account_profile_approx",
        "address_overlap_approx",
        "group_reach_approx",
        "access_role_mining",
        "address_match_model",
        "crosswalk_suggestions",
        "group_recommendations",
        "journal_crosswalk_review",
        "ledger_miscoding_review",
    }


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_sql_on_sample_extracts(on_sample, sample_folder, name):
    rows, plan = on_sample[name].result()
    assert rows.num_rows > 0
    assert_matches_sql(rows, sample_folder, expected_sql(QUERIES[name]))
    assert not UNWANTED_OPERATORS.search(plan)


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_query_matches_sql_on_edge_case_extracts(on_odd, odd_folder, name):
    rows, plan = on_odd[name].result()
    assert_matches_sql(rows, odd_folder, expected_sql(QUERIES[name]))
    assert not UNWANTED_OPERATORS.search(plan)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_extracts(on_empty, name):
    rows, _ = on_empty[name].result()
    zero_overlap = [("address", 0, 0, 0), ("road", 0, 0, 0)]
    assert row_multiset(rows) == row_multiset(
        zero_overlap if name == "address_overlap_approx" else []
    )
