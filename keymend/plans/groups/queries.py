"""Group membership jobs and reports over a folder of extracts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession

from keymend.functions.predicates import attr_like
from keymend.plans.directory.entries import BASE_DN
from keymend.plans.groups import access, membership, recommendations, roles, structure
from keymend.sources.jobs import Job
from keymend.sources.tables import read_extract, read_extracts

_ENTRIES = "directory_entries"


def groups_for_user(
    spark: SparkSession, folder: str, account: str = "svc_audit", base_dn: str = BASE_DN
) -> DataFrame:
    """Return the direct and nested groups of one account."""
    return membership.get_groups_for_user(
        read_extract(spark, folder, _ENTRIES), base_dn, account
    )


def groups_for_all_users(
    spark: SparkSession,
    folder: str,
    base_dn: str = BASE_DN,
    accounts: Sequence[str] | None = None,
) -> DataFrame:
    """Return the direct and nested groups of every user, or of the given accounts."""
    return membership.get_groups_for_users(
        read_extract(spark, folder, _ENTRIES), base_dn, accounts
    )


def group_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's ancestor groups with their minimum depth."""
    return membership.find_all_ancestors(read_extract(spark, folder, _ENTRIES))


def group_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups that are part of a nesting cycle."""
    return structure.find_nesting_cycles(read_extract(spark, folder, _ENTRIES))


def group_member_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each group's member counts, including nested members."""
    return structure.count_group_members(read_extract(spark, folder, _ENTRIES))


def group_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each group's size without building the transitive membership table."""
    return structure.estimate_member_counts(read_extract(spark, folder, _ENTRIES))


def similar_groups(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Return pairs of groups with nearly identical direct members."""
    return structure.find_near_duplicate_groups(
        read_extract(spark, folder, _ENTRIES), threshold
    )


def redundant_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Return direct memberships that are also inherited through nesting."""
    return access.find_redundant_memberships(read_extract(spark, folder, _ENTRIES))


def admin_membership_paths(
    spark: SparkSession, folder: str, names: Sequence[str] = ("* admins",)
) -> DataFrame:
    """Return each user's shortest membership paths to groups matching a pattern in ``names``."""
    entries = read_extract(spark, folder, _ENTRIES)
    return access.find_membership_paths(entries, _cn_matches_any(names))


def membership_removal_impact(
    spark: SparkSession, folder: str, names: Sequence[str] = ("* old", "* service desk")
) -> DataFrame:
    """Return the memberships users would lose if groups matching a pattern in ``names`` were deleted."""
    entries = read_extract(spark, folder, _ENTRIES)
    return access.compute_removal_impact(entries, _cn_matches_any(names))


def peer_access_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return memberships that are rare among employees with the same job and site."""
    return access.find_peer_outliers(
        *read_extracts(spark, folder, _ENTRIES, "positions")
    )


def access_role_mining(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish a mined role for each user and the groups that each role grants."""
    job = Job.on_extracts(spark, "access_role_mining", folder, output, [_ENTRIES])
    return roles.mine_roles(
        read_extract(spark, folder, _ENTRIES), job.begin()
    ).assignments


def group_recommendations(
    spark: SparkSession, folder: str, per_user: int = 5, hold_out: bool = True
) -> DataFrame:
    """Recommend the groups that each user is most likely missing.

    ``hold_out`` withholds memberships to evaluate the model; disable it for production recommendations.
    """
    return recommendations.recommend_groups(
        read_extract(spark, folder, _ENTRIES), per_user, hold_out
    ).ranked


def _cn_matches_any(patterns: Sequence[str]) -> Column:
    return reduce(or_, [attr_like("cn", pattern) for pattern in patterns])
