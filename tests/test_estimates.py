"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from keymend.plans.addresses.audit import estimate_overlap
from keymend.plans.addresses.expected_sql import WITH_KEYS
from keymend.plans.addresses.queries import address_overlap_approx
from keymend.plans.groups.expected_sql import GROUP_MEMBER_COUNTS
from keymend.plans.groups.queries import group_reach_approx
from keymend.plans.ledger.expected_sql import WITH_MAPPING
from keymend.plans.ledger.queries import account_profile_approx
from tests.support import assert_matches_sql, run_sql


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_profiles_are_close(spark, folder):
    exact_sql = f"""{WITH_MAPPING}
        SELECT result, count(*) AS lines, count(DISTINCT doc_id) AS documents,
            list(abs(amount) ORDER BY abs(amount)) FILTER (amount IS NOT NULL) AS sizes
        FROM moved WHERE result IS NOT NULL GROUP BY result"""
    expected_by_account = {
        row["result"]: row for row in run_sql(folder, exact_sql).to_pylist()
    }
    profiles = account_profile_approx(spark, folder).collect()
    assert sorted(row.account_index for row in profiles) == sorted(expected_by_account)
    for row in profiles:
        expected = expected_by_account[row.account_index]
        assert row.line_count == expected["lines"]
        assert row.documents == pytest.approx(expected["documents"], rel=0.05)
        for estimate, quantile in ((row.median_size, 0.5), (row.p99_size, 0.99)):
            assert_quantile_close(estimate, expected["sizes"], quantile)


def assert_quantile_close(estimate, sorted_values, quantile):
    if not sorted_values:
        assert estimate is None
        return
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.01 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_account_profiles(spark, folder):
    assert_profiles_are_close(spark, folder)


def test_account_profiles_with_high_volume_extreme_amounts_and_nulls(spark, extracts):
    max_amount = Decimal("99999999999999.99999")
    lines = [
        (n, n // 2, 1, max_amount - Decimal(n * 7919 % 60_000) / 10**5)
        for n in range(60_000)
    ]
    lines += [(-1, None, 2, None), (-2, 1, 3, -max_amount), (-3, 1, 4, 0)]
    assert_profiles_are_close(spark, extracts(ledger_lines=lines))


def test_group_reach(spark, folder):
    expected_by_group = {
        row["group_dn"]: row for row in run_sql(folder, GROUP_MEMBER_COUNTS).to_pylist()
    }
    estimates = group_reach_approx(spark, folder).collect()
    assert sorted(row.group_dn for row in estimates) == sorted(expected_by_group)
    for group_dn, direct_users, effective_users in estimates:
        assert direct_users == expected_by_group[group_dn]["direct_users"]
        assert effective_users == pytest.approx(
            expected_by_group[group_dn]["effective_users"], rel=0.05
        )


def test_overlap_is_exact_at_low_cardinality(spark, folder):
    exact_sql = f"""{WITH_KEYS}
        , sides AS (
            SELECT 'address' AS link, k, 1 AS side FROM civic UNION SELECT 'address', k, 2 FROM gis
            UNION SELECT 'road', k, 1 FROM road_list UNION SELECT 'road', road_key, 2 FROM gis)
        SELECT link, count(*) FILTER (side = 1) AS local_keys, count(*) FILTER (side = 2) AS gis_keys,
            count(*) - count(DISTINCT k) AS shared_keys
        FROM sides WHERE k <> '' GROUP BY link"""
    assert_matches_sql(address_overlap_approx(spark, folder), folder, exact_sql)


def test_overlap_is_within_tolerance_at_high_cardinality(spark, table):
    civic_df = spark.range(300_000).selectExpr(
        "string(id) AS part1", "'' AS part2", "'A' AS part3"
    )
    gis_df = spark.range(200_000, 400_000).selectExpr(
        "id || ' a' AS address", "'' AS road"
    )
    estimates_df = estimate_overlap(civic_df, gis_df, table("roads", [])).filter(
        "link = 'address'"
    )
    assert estimates_df.first()[1:] == pytest.approx(
        (300_000, 200_000, 100_000), rel=0.03
    )
