"""Tests for join, update and delete operators."""

import pytest
from pyspark.errors import PySparkException

from keymend.operators.joins import (
    broadcast_if_small,
    enrich,
    link,
    not_in,
    scalar_lookup,
    skew_join,
)
from tests.support import row_multiset, executed_plan, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join_with_mixed_key_types(table, how):
    left_df = table("k int, a string", [(1, "x"), (1, "y"), (2, "z"), (None, "n")])
    right_df = table("k bigint, b string", [(1, "p"), (1, "q"), (3, "r"), (None, "m")])
    assert row_multiset(skew_join(left_df, right_df, "k", how)) == row_multiset(
        left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize("max_rows, broadcast", [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, max_rows, broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = skew_join(
            spark.range(100), broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert row_multiset(joined_df) == row_multiset(spark.range(10))
        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    "listed, passing",
    [([2], [1]), ([2, None], []), ([], [1, 2, None]), ([3, 3], [1, 2])],
)
def test_not_in_follows_sql_null_semantics(table, listed, passing):
    df = table("k int", [(1,), (2,), (None,)])
    assert row_multiset(not_in(df, "k", table("k int", zip(listed)))) == row_multiset(
        zip(passing)
    )


def test_scalar_lookup_fails_only_on_multiple_matches(table):
    lookup_df = table("k int, v string", [(1, "one"), (2, "two"), (2, "too")])
    result_df = scalar_lookup(
        table("k int", [(1,), (3,)]), lookup_df, "k", "v", "found"
    )
    assert row_multiset(result_df) == row_multiset([(1, "one"), (3, None)])
    with pytest.raises(PySparkException, match="several rows match"):
        scalar_lookup(table("k int", [(2,)]), lookup_df, "k", "v", "found").collect()


def test_enrich_deduplicates_lookup_rows(table):
    lookup_df = table(
        "k int, v int, ignored int", [(1, 5, 0), (1, 5, 1), (2, 6, 0), (2, 7, 0)]
    )
    enriched_df = enrich(table("k int", [(1,), (2,), (3,)]), lookup_df, "k", "v")
    assert row_multiset(enriched_df) == row_multiset(
        [(1, 5), (2, 6), (2, 7), (3, None)]
    )


@pytest.mark.parametrize(
    "skip_blank, linked", [(False, [(1, 7), (3, 8)]), (True, [(1, 7)])]
)
def test_link_ignores_spaces_and_column_boundaries(table, skip_blank, linked):
    left_df = table(
        "id int, a string, b string",
        [(1, "12", "3 main"), (2, "123 Main", None), (3, "", " ")],
    )
    right_df = table("other int, c string", [(7, "1 23MAIN"), (8, ""), (9, None)])
    assert row_multiset(
        link(left_df, right_df, ["a", "b"], ["c"], skip_blank).select("id", "other")
    ) == row_multiset(linked)


@pytest.fixture
def target(table):
    return table("k int, v int", [(1, 0), (1, 0), (2, 0), (3, 0), (None, 0)])


@pytest.fixture
def source(table):
    return table(
        "k int, new int, at int", [(1, 4, 2), (1, 9, 1), (2, None, 1), (None, 7, 1)]
    )
