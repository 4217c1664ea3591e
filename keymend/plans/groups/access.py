"""Access review queries over nested groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from keymend.concurrency import run_concurrently
from keymend.operators.chains import follow_chains
from keymend.operators.joins import fan_out_join, semi_join, skew_join
from keymend.operators.reachability import find_reachable_nodes, build_shortcuts
from keymend.plans.directory.positions import current_positions, login_key
from keymend.plans.groups.membership import (
    get_direct_memberships,
    groups,
    find_hubs,
    get_nesting_edges,
    compute_reachability_between,
    compute_reachability_to,
    get_user_memberships,
)
from keymend.sources.workspace import materialize


def find_redundant_memberships(entries: DataFrame) -> DataFrame:
    """Return direct memberships that the user also inherits through another direct group, ``via_dn``.

    Groups in the same cycle do not make each other redundant, so all returned memberships can be
    removed at once. The path search is limited to the groups of users with multiple memberships.
    """
    shortcuts, memberships = run_concurrently(
        entries.sparkSession,
        lambda: build_shortcuts(get_nesting_edges(entries)),
        lambda: materialize(get_user_memberships(entries)),
    )
    multi_group_users = memberships.groupBy("user_dn").count().filter("count > 1")
    candidate_groups = materialize(
        semi_join(memberships, multi_group_users, "user_dn")
        .select("group_dn")
        .distinct()
    )
    reach = compute_reachability_between(shortcuts, candidate_groups, candidate_groups)
    join_keys = ["via_dn", "group_dn"]
    nested_pairs = (
        reach.filter("depth > 1").select("group_dn", "reached_dn").toDF(*join_keys)
    )
    acyclic_pairs = nested_pairs.join(
        nested_pairs.toDF(*reversed(join_keys)), join_keys, "left_anti"
    )

    by_ancestors, by_user_groups = _split_by_fanout(memberships, reach)
    ancestor_matches = fan_out_join(by_ancestors, acyclic_pairs, "via_dn")
    user_group_matches = skew_join(
        fan_out_join(by_user_groups, memberships, "user_dn"),
        acyclic_pairs,
        join_keys,
        "left_semi",
    )
    return (
        ancestor_matches.unionByName(user_group_matches)
        .groupBy("user_dn", "group_dn")
        .agg(F.min("via_dn").alias("via_dn"))
        .join(memberships, ["user_dn", "group_dn"], "left_semi")
    )


def find_membership_paths(entries: DataFrame, target_filter: Column) -> DataFrame:
    """Return the shortest path from each user to each reachable group matching ``target_filter``.

    Ties are broken by name order. This fixes each group's next hop towards each target, so paths
    are built once per group rather than once per user.
    """
    paths = _find_shortest_paths(
        materialize(get_nesting_edges(entries)), groups(entries.filter(target_filter))
    )
    return (
        fan_out_join(get_user_memberships(entries), paths, "group_dn")
        .groupBy("user_dn", "reached_dn")
        .agg(F.min(struct("depth", "group_dn", "path")).alias("best"))
        .selectExpr("user_dn", "reached_dn AS group_dn", "best.depth", "best.path")
    )


def compute_removal_impact(entries: DataFrame, removal_filter: Column) -> DataFrame:
    """Return the memberships of other groups lost by deleting the groups matching ``removal_filter``.

    Only direct or nested members of a removed group are affected, and they can only lose its
    ancestors, so the path search is limited to those users and groups.
    """
    remaining_entries = entries.filter(~removal_filter.eqNullSafe(True))
    removed_groups = groups(entries.filter(removal_filter))
    shortcuts, remaining_shortcuts, memberships = run_concurrently(
        entries.sparkSession,
        lambda: build_shortcuts(get_nesting_edges(entries)),
        lambda: build_shortcuts(get_nesting_edges(remaining_entries)),
        lambda: materialize(get_user_memberships(entries)),
    )
    descendant_memberships = semi_join(
        memberships,
        find_reachable_nodes(shortcuts.reversed(), removed_groups).toDF("group_dn"),
        "group_dn",
    )
    affected_memberships, ancestor_groups = run_concurrently(
        entries.sparkSession,
        lambda: materialize(semi_join(memberships, descendant_memberships, "user_dn")),
        lambda: materialize(
            find_reachable_nodes(shortcuts, removed_groups)
            .toDF("group_dn")
            .subtract(removed_groups)
        ),
    )
    source_groups = affected_memberships.select("group_dn").distinct()
    reach_before, reach_after = run_concurrently(
        entries.sparkSession,
        lambda: compute_reachability_between(shortcuts, source_groups, ancestor_groups),
        lambda: compute_reachability_between(
            remaining_shortcuts, source_groups, ancestor_groups
        ),
    )
    join_keys = ["group_dn", "reached_dn"]
    paths = reach_before.join(
        reach_after.selectExpr(*join_keys, "true AS stays"), join_keys, "left"
    )
    # Only groups that lose at least one incoming path need to be joined to users.
    paths = semi_join(paths, paths.filter("stays IS NULL"), "reached_dn")
    return (
        fan_out_join(affected_memberships, paths, "group_dn")
        .groupBy("user_dn", col("reached_dn").alias("group_dn"))
        .agg(F.min("depth").alias("old_depth"), count("stays").alias("ways_left"))
        .filter("ways_left = 0")
        .drop("ways_left")
    )


def find_peer_outliers(
    entries: DataFrame,
    positions: DataFrame,
    min_peers: int = 10,
    rarity_factor: int = 10,
) -> DataFrame:
    """Return direct memberships held by at most one in ``rarity_factor`` of an employee's peers.

    Peers have the same current job and site. Cohorts smaller than ``min_peers`` are skipped.
    """
    cohort_keys = ["locn", "job_code"]
    employees = current_positions(positions).select(
        "emp_no", *cohort_keys, login_key("login_name")
    )
    employees = materialize(
        semi_join(employees.dropna(), entries.select(login_key("account")), "login")
    )
    cohort_sizes = employees.groupBy(cohort_keys).agg(count("*").alias("peers"))

    # Pre-aggregate by login to avoid joining every employee with a shared login to all its groups.
    login_counts = employees.groupBy(*cohort_keys, "login").agg(
        count("*").alias("employees")
    )
    memberships = get_direct_memberships(entries, lit(True), login_key("account"))
    login_groups = skew_join(
        login_counts, memberships.select("login", "group_dn").distinct(), "login"
    )
    member_counts = login_groups.groupBy(*cohort_keys, "group_dn").agg(
        F.sum("employees").alias("holders")
    )
    rare_groups = skew_join(
        member_counts, cohort_sizes.filter(col("peers") >= min_peers), cohort_keys
    ).filter(col("holders") * rarity_factor <= col("peers"))
    outliers = skew_join(login_groups, rare_groups, [*cohort_keys, "group_dn"])
    return skew_join(employees, outliers, [*cohort_keys, "login"]).select(
        "emp_no", "group_dn", "peers", "holders"
    )


def _split_by_fanout(
    memberships: DataFrame, reach: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split memberships by the cheaper join: to the group's ancestors, or to the user's direct groups."""
    via_memberships = memberships.selectExpr("user_dn", "group_dn AS via_dn")
    hubs = find_hubs(reach).toDF("via_dn", "ancestors")
    user_group_counts = memberships.groupBy("user_dn").agg(count("*").alias("own"))
    hub_memberships = skew_join(
        skew_join(via_memberships, hubs, "via_dn"), user_group_counts, "user_dn"
    )
    by_ancestors = skew_join(via_memberships, hubs, "via_dn", "left_anti").unionByName(
        hub_memberships.filter("ancestors <= own").select(via_memberships.columns)
    )
    return by_ancestors, hub_memberships.filter("ancestors > own").select(
        via_memberships.columns
    )


def _find_shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest ``path`` and its ``depth`` from each ``group_dn`` to each target ``reached_dn``."""
    distances = compute_reachability_to(edges, targets).withColumnRenamed(
        "group_dn", "parent"
    )
    # A group's next hop is the parent closest to the target, with ties broken by name.
    next_hops = (
        fan_out_join(edges.toDF("group_dn", "parent"), distances, "parent")
        .filter("group_dn <> reached_dn")
        .groupBy("group_dn", "reached_dn")
        .agg(expr("min_by(parent, (depth, parent)) AS step"))
    )
    links = next_hops.selectExpr(
        "(group_dn, reached_dn) AS node",
        "(step AS group_dn, reached_dn) AS next",
        "step",
    )
    paths = follow_chains(links, label="step").selectExpr(
        "node.*", "hops + 1 AS depth", "concat_ws(' > ', node.group_dn, trail) AS path"
    )
    return paths.union(targets.selectExpr("group_dn", "group_dn", "1", "group_dn"))
