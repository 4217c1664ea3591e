"""Tests for query plans under data skew (one key with a third of the rows) and for scan pruning."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from keymend.operators import joins, reachability
from keymend.operators.joins import fan_out_join, skew_join
from keymend.plans.directory.queries import position_directory
from keymend.plans.groups import membership
from keymend.plans.groups.queries import (
    group_member_counts,
    membership_removal_impact,
    redundant_memberships,
)
from keymend.plans.ledger.correction import remap_headers
from keymend.plans.ledger.crosswalk import read_with_mapping
from keymend.plans.ledger.queries import account_balance_bridge, remap_collisions
from keymend.plans.ledger.undo import preview_changes
from keymend.plans.logins.queries import effective_server_access, login_script_legacy
from keymend.plans.recipes.changing import merged_lines
from keymend.sources import workspace
from tests.support import (
    assert_matches_sql,
    row_multiset,
    executed_plan,
    expected_sql,
    settings,
)

NUM_ROWS = 240_000

# Simulate a cluster at small scale: disable auto-broadcast and lower the skew threshold to 100 KB.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
}


@pytest.fixture
def skewed(spark):
    with settings(spark, SCALED_DOWN_SETTINGS):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(count["counts"].as_py() for count in partition_ids.value_counts()) / len(
        partition_ids
    )


def test_skew_join_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(counts_df, "key", "left")) > 0.33
    assert max_partition_fraction(skew_join(skewed, counts_df, "key", "left")) < 0.07


def test_high_fan_out_key_is_salted(skewed, monkeypatch):
    monkeypatch.setattr(joins, "PARTNERS_PER_SALT", 10)
    left_df = skewed.filter("id < 600").selectExpr("key", "id AS a")
    right_df = skewed.filter("id < 9000").selectExpr("key", "id AS b")
    unsalted_df = skew_join(left_df, right_df, "key")
    salted_df = fan_out_join(left_df, right_df, "key")
    assert row_multiset(salted_df) == row_multiset(unsalted_df)
    assert max_partition_fraction(unsalted_df) > 0.99
    assert max_partition_fraction(salted_df) < 0.07


def test_salted_rows_are_not_coalesced_into_one_partition(spark):
    df = spark.range(5000).selectExpr("0 * id AS key", "xxhash64(id) AS a")
    joined_df = fan_out_join(df, df.toDF("key", "b"), "key")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("a"), F.max("b"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 5000**2
    assert max(row[1] for row in partition_stats) < 5000**2 / 3


def test_preview_spreads_skewed_document_across_partitions(skewed, table):
    lines_df = skewed.selectExpr(
        "id AS line_id",
        "key AS doc_id",
        "id % 2 AS account_index",
        "decimal(id % 9) AS amount",
    )
    mapping_df = table("old_index bigint, new_index bigint", [(0, 5), (1, 5)])
    assert max_partition_fraction(preview_changes(lines_df, mapping_df)) < 0.07


def test_hub_users_are_not_cross_joined_with_ancestor_groups(spark, extracts):
    users, parents = ([f"{prefix}{n}" for n in range(30_000)] for prefix in "up")
    entries = [{"dn": dn, "object_class": ["user"]} for dn in users]
    entries += [{"dn": "hub", "object_class": ["group"], "members": users}]
    entries += [
        {"dn": dn, "object_class": ["group"], "members": ["hub", "u0"]}
        for dn in parents
    ]
    input_dir = extracts(directory_entries=entries)
    assert row_multiset(
        group_member_counts(spark, input_dir).select("effective_users")
    ) == {(30_000,): 30_001}
    assert row_multiset(redundant_memberships(spark, input_dir)) == row_multiset(
        ("u0", dn, "hub") for dn in parents
    )


def test_user_in_many_hubs_is_not_cross_joined_with_their_groups(spark, extracts):
    teams = [f"team{n}" for n in range(12_000)]
    memberships = (
        {"all": teams}
        | dict.fromkeys(teams, ["u"])
        | {f"p{n}": ["all"] for n in range(64)}
    )
    memberships["p0"] = ["all", "u"]
    entries = [
        {"dn": dn, "object_class": ["group"], "members": members}
        for dn, members in memberships.items()
    ]
    input_dir = extracts(
        directory_entries=[*entries, {"dn": "u", "object_class": ["user"]}]
    )
    assert row_multiset(redundant_memberships(spark, input_dir)) == row_multiset(
        [("u", "p0", "team0")]
    )


def make_group_entries(memberships):
    """Build directory entries from a group-to-members mapping. Non-group members become users."""
    users = {member for members in memberships.values() for member in members} - set(
        memberships
    )
    groups = [
        {"dn": dn, "cn": dn, "object_class": ["group"], "members": members}
        for dn, members in memberships.items()
    ]
    return groups + [{"dn": dn, "object_class": ["user"]} for dn in users]


def make_hub_memberships(size):
    """Build a group-to-members mapping for a hub with `size` child groups and `size` parent groups."""
    children = [f"in{n}" for n in range(size)]
    return (
        dict.fromkeys(children, [])
        | {"hub": children}
        | {f"out{n}": ["hub"] for n in range(size)}
    )


def test_large_closure_is_not_broadcast_despite_compression(spark, table):
    entries_df = table(
        "directory_entries", make_group_entries(make_hub_memberships(500))
    )
    large_df = spark.range(10**8).selectExpr(
        "string(id) AS src", "string(id) AS group_dn"
    )
    closure_df = reachability.transitive_closure(
        membership.get_nesting_edges(entries_df)
    )
    assert "Broadcast" not in executed_plan(large_df.join(closure_df, "src"))
    assert "Broadcast" not in executed_plan(
        large_df.join(membership.compute_reachability(entries_df), "group_dn")
    )


@pytest.mark.parametrize("other_edges", [0, joins.BROADCAST_ROWS])
def test_paths_through_hub_are_spread_across_partitions(spark, other_edges):
    spokes_df = spark.range(1, 3001, numPartitions=1).selectExpr(
        "md5(string(id)) AS inner", "string(id) AS outer"
    )
    hub_edges_df = spokes_df.selectExpr("inner AS src", "'hub' AS dst").union(
        spokes_df.selectExpr("'hub'", "outer")
    )
    other_edges_df = spark.range(other_edges).selectExpr(
        "md5('in' || id)", "md5('out' || id)"
    )
    graph = reachability.build_shortcuts(hub_edges_df.union(other_edges_df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        paths_df = reachability.extend_paths(graph.paths, graph)
        # Hash both endpoints so neither is pruned from the join; max() on strings would sort every pair.
        max_endpoint_hash = F.max(xxhash64("src", "dst"))
        partition_stats = (
            paths_df.groupBy(spark_partition_id())
            .agg(F.count("*"), max_endpoint_hash)
            .collect()
        )
    assert sum(row[1] for row in partition_stats) == 3000**2
    assert max(row[1] for row in partition_stats) < 3000**2 / 3


@pytest.fixture
def stored(monkeypatch):
    """Record the paths of intermediate tables written during the test."""
    paths = []
    original_new_folder = workspace.new_folder
    monkeypatch.setattr(
        workspace,
        "new_folder",
        lambda *args: paths.append(path := original_new_folder(*args)) or path,
    )
    return paths


def test_access_reviews_do_not_materialize_paths_through_hub(spark, extracts, stored):
    memberships = make_hub_memberships(3000) | {
        "in0": ["ann", "bo"],
        "out0": ["hub", "ann"],
        "x old": ["hub"],
        "top": ["x old", "bo"],
    }
    input_dir = extracts(directory_entries=make_group_entries(memberships))
    assert row_multiset(redundant_memberships(spark, input_dir)) == row_multiset(
        [("ann", "out0", "in0"), ("bo", "top", "in0")]
    )
    assert row_multiset(membership_removal_impact(spark, input_dir)) == row_multiset(
        [("ann", "top", 4)]
    )
    assert spark.read.schema("depth int").parquet(*stored).count() < 100_000


def test_member_counts_do_not_materialize_paths_through_hub(spark, extracts, stored):
    memberships = make_hub_memberships(3000) | {
        f"in{n}": [f"u{n}", "ann"] for n in range(3000)
    }
    counts_df = group_member_counts(
        spark, extracts(directory_entries=make_group_entries(memberships))
    )
    sizes_df = counts_df.select("direct_users", "effective_users", "nested_groups")
    assert row_multiset(sizes_df) == {
        (2, 2, 0): 3000,
        (0, 3001, 3000): 1,
        (0, 3001, 3001): 3000,
    }
    assert spark.read.schema("depth int").parquet(*stored).count() < 100_000


@pytest.mark.parametrize(
    "query", [redundant_memberships, membership_removal_impact, group_member_counts]
)
def test_reviews_of_cyclic_directory_match_sql_when_closure_exceeds_budget(
    spark, extracts, monkeypatch, query
):
    monkeypatch.setattr(reachability, "MIN_PATH_BUDGET", 0)
    monkeypatch.setattr(reachability, "PATHS_PER_EDGE", 2)
    rng = random.Random(1)
    group_dns = [f"g{n}{'' if n % 8 else ' old'}" for n in range(50)]
    memberships = {
        dn: [*rng.sample(group_dns, rng.randrange(4)), f"u{rng.randrange(30)}"]
        for dn in group_dns
    }
    input_dir = extracts(directory_entries=make_group_entries(memberships))
    result = query(spark, input_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, input_dir, expected_sql(query))


@pytest.mark.parametrize(
    "query",
    [
        group_member_counts,
        redundant_memberships,
        effective_server_access,
        position_directory,
    ],
)
def test_results_are_independent_of_hub_and_salting_thresholds(
    spark, odd_folder, monkeypatch, query
):
    monkeypatch.setattr(membership, "HUB_ANCESTORS", 6)
    monkeypatch.setattr(joins, "MAX_UNSALTED_PARTNERS", 1)
    monkeypatch.setattr(joins, "PARTNERS_PER_SALT", 1)
    assert_matches_sql(query(spark, odd_folder), odd_folder, expected_sql(query))


def test_position_directory_spreads_shared_login_across_partitions(spark, extracts):
    shared_attrs = {
        "object_class": ["user"],
        "object_category": "person",
        "account": "kiosk",
        "surname": "Doe",
    }
    shared_attrs |= {"title": "Clerk", "mail": "kiosk@example.org", "last_logon": "0"}
    users = [shared_attrs | {"dn": f"CN={n},DC=example,DC=org"} for n in range(600)]
    input_dir = extracts(directory_entries=users, positions=[("KIOSK",)] * 100)
    with settings(spark, SCALED_DOWN_SETTINGS):
        assert max_partition_fraction(position_directory(spark, input_dir)) < 0.1


def test_headers_are_remapped_in_one_scan_without_a_shuffle(spark, sample_folder):
    plan = executed_plan(
        remap_headers(*read_with_mapping(spark, sample_folder, "ledger_headers"))
    )
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


@pytest.mark.parametrize("query", [merged_lines, remap_collisions])
def test_document_queries_use_partial_aggregation_instead_of_windows(
    spark, sample_folder, query
):
    plan = executed_plan(query(spark, sample_folder))
    assert "partial_sum" in plan and "Window" not in plan


def test_scans_prune_columns_and_push_down_filters(spark, sample_folder):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        bridge_plan = executed_plan(account_balance_bridge(spark, sample_folder))
        legacy_plan = executed_plan(login_script_legacy(spark, sample_folder))
    assert (
        "ReadSchema: struct<account_index:bigint,amount:decimal(19,5)>" in bridge_plan
    )
    assert (
        "EqualTo(catalog_view,legacy)" in legacy_plan
        and "IsNull(remote_server_id)" in legacy_plan
    )
