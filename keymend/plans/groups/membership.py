"""Nested group membership resolution.

Group-to-group edges are a small part of a directory. Only that subgraph is traversed iteratively;
all other members are attached to the result with a single join. Entries are identified by their
lower-cased distinguished names throughout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, lower, struct, when

from keymend.functions.columns import ColumnOrName
from keymend.functions.dn import is_within
from keymend.operators.joins import (
    fan_out_join,
    force_shuffle_join,
    semi_join,
    shuffle_unless_small,
    skew_join,
)
from keymend.operators.reachability import (
    Shortcuts,
    ancestors,
    shortest_paths_from,
    find_reachable_nodes,
    build_shortcuts,
)
from keymend.plans.directory.entries import is_group, is_user
from keymend.sources.workspace import materialize

# A group with more ancestors than this is a hub. To limit fan-out, its users are not joined to them all.
HUB_ANCESTORS = 64


def groups(entries: DataFrame, *attributes: ColumnOrName) -> DataFrame:
    """Return each group's ``group_dn`` and the requested attributes."""
    return entries.filter(is_group()).select(lower("dn").alias("group_dn"), *attributes)


def explode_members(entries: DataFrame) -> DataFrame:
    """Return distinct ``group_dn`` and ``member_dn`` pairs, including dangling member references."""
    # Duplicates can only occur within one array, so deduplicate there to avoid a shuffle.
    member_expr = (
        "explode(array_distinct(transform(members, m -> lower(m)))) AS member_dn"
    )
    return groups(entries, expr(member_expr)).filter("member_dn IS NOT NULL")


def get_direct_memberships(
    entries: DataFrame, member_filter: Column, *attributes: ColumnOrName
) -> DataFrame:
    """Return ``group_dn``, ``member_dn`` and the requested attributes of entries matching ``member_filter``."""
    members = entries.filter(member_filter).select(
        lower("dn").alias("member_dn"), *attributes
    )
    return skew_join(force_shuffle_join(explode_members(entries)), members, "member_dn")


def get_user_memberships(entries: DataFrame, *attributes: ColumnOrName) -> DataFrame:
    """Return the direct memberships of users as ``user_dn`` and ``group_dn``."""
    memberships = get_direct_memberships(entries, is_user(), *attributes)
    return memberships.withColumnRenamed("member_dn", "user_dn")


def get_nesting_edges(entries: DataFrame) -> DataFrame:
    """Return an edge from each group to each of its direct parent groups."""
    return get_direct_memberships(entries, is_group()).selectExpr(
        "member_dn AS src", "group_dn AS dst"
    )


def compute_reachability(entries: DataFrame) -> DataFrame:
    """Return every ``reached_dn`` reachable from each ``group_dn``, with its minimum depth.

    Hops are counted from a member, so the group itself is reached at ``depth`` 1.
    """
    return _to_reachability(
        build_shortcuts(get_nesting_edges(entries), bounded=False), groups(entries)
    )


def compute_reachability_between(
    shortcuts: Shortcuts, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the ``compute_reachability`` rows from a ``group_dn`` in ``sources`` to one in ``targets``.

    If a hub left the shortcuts incomplete, the search starts from the sources only and visits
    only the targets and their descendants.
    """
    if not shortcuts.complete:
        target_descendants = find_reachable_nodes(shortcuts.reversed(), targets).toDF(
            "dst"
        )
        shortcuts = shortcuts._replace(
            paths=materialize(semi_join(shortcuts.paths, target_descendants, "dst"))
        )
    shortest_paths = shortest_paths_from(shortcuts, sources)
    target_reach = semi_join(
        _to_reachability(shortest_paths, sources),
        targets.toDF("reached_dn"),
        "reached_dn",
    )
    return shuffle_unless_small(materialize(target_reach), shortest_paths.size)


def find_hubs(reach: DataFrame) -> DataFrame:
    """Return the ``group_dn`` and ``ancestors`` count of each hub in a ``compute_reachability`` result."""
    ancestor_counts = reach.groupBy("group_dn").agg(count("*").alias("ancestors"))
    return ancestor_counts.filter(col("ancestors") > HUB_ANCESTORS)


def compute_reachability_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``compute_reachability`` rows that end at a ``group_dn`` in ``targets``.

    Traverses the materialized nesting ``edges`` in reverse, starting from the targets only.
    """
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst")
    seed_edges = skew_join(
        reversed_edges, targets.selectExpr("group_dn AS src"), "src", "left_semi"
    )
    nested_paths = ancestors(reversed_edges, seed_edges).filter("src <> dst")
    self_paths = targets.selectExpr("group_dn", "group_dn AS reached_dn", "1 AS depth")
    return force_shuffle_join(
        self_paths.union(nested_paths.selectExpr("dst", "src", "depth + 1"))
    )


def find_all_ancestors(entries: DataFrame) -> DataFrame:
    """Return the transitive closure: each entry's ancestor groups with their minimum depth."""
    paths = fan_out_join(
        get_direct_memberships(entries, lit(True)),
        compute_reachability(entries),
        "group_dn",
    )
    grouping_keys = "member_dn", col("reached_dn").alias("group_dn")
    return paths.groupBy(*grouping_keys).agg(F.min("depth").alias("depth"))


def get_groups_for_users(
    entries: DataFrame, base_dn: str, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Return the direct and nested groups of all users under ``base_dn``, or of the given accounts.

    Only groups under ``base_dn`` are returned, but paths to them may pass outside it. Account
    names are matched literally. When accounts are given, only their subgraph is traversed.
    """
    user = struct(col("dn").alias("user_dn"), "account")
    if accounts is None:
        user_filter = is_user() & is_within("dn", base_dn)
        reach = _with_name_and_path(compute_reachability(entries), entries, base_dn)
        user_groups = fan_out_join(
            get_direct_memberships(entries, user_filter, user.alias("holder")),
            reach,
            "group_dn",
        )
    else:
        user_groups = _find_reachable_groups(entries, base_dn, accounts, holder=user)
    return user_groups.select("holder.*", "cn", "AdsPath").distinct()


def get_groups_for_user(entries: DataFrame, base_dn: str, account: str) -> DataFrame:
    """Return the name and path of each of an account's groups, or no rows for an unknown account."""
    return _find_reachable_groups(
        entries, base_dn, [account], holder=lower("account")
    ).select("cn", "AdsPath")


def _to_reachability(found: Shortcuts, sources: DataFrame) -> DataFrame:
    self_paths = sources.selectExpr("group_dn", "group_dn AS reached_dn", "1 AS depth")
    nested_paths = found.paths.filter("src <> dst").selectExpr(
        "src", "dst", "depth + 1"
    )
    return shuffle_unless_small(self_paths.union(nested_paths), found.size)


def _find_reachable_groups(
    entries: DataFrame, base_dn: str, accounts: Sequence[str], holder: Column
) -> DataFrame:
    """Return one row per ``holder`` key and reachable group. Users with the same key share a traversal."""
    account_filter = lower("account").isin([account.lower() for account in accounts])
    user_filter = is_user() & is_within("dn", base_dn) & account_filter
    attributes = when(user_filter, holder).alias("holder"), is_group().alias("nested")
    memberships = materialize(
        get_direct_memberships(entries, user_filter | is_group(), *attributes)
    )
    reach = ancestors(
        edges=memberships.filter("nested").selectExpr(
            "member_dn AS src", "group_dn AS dst"
        ),
        first_steps=memberships.selectExpr("holder AS src", "group_dn AS dst").dropna(),
    )
    return _with_name_and_path(
        reach.toDF("holder", "reached_dn", "depth"), entries, base_dn
    )


def _with_name_and_path(
    reach: DataFrame, entries: DataFrame, base_dn: str
) -> DataFrame:
    """Keep the rows whose ``reached_dn`` is under ``base_dn``, and add its ``cn`` and ``AdsPath``."""
    group_details = groups(
        entries.filter(is_within("dn", base_dn)), "cn", concat(lit("LDAP://"), "dn")
    )
    return skew_join(
        reach, group_details.toDF("reached_dn", "cn", "AdsPath"), "reached_dn"
    )
