"""Access role mining from direct memberships.

A user's preferred group is the smallest one that is still large enough to be a role, such as a
team rather than all staff. Users with the same preferred group form a role, which grants the groups
that a majority of them belong to. If there are too many roles, the smallest are dropped and their
users reassigned. Each step is a count or a lookup, so the cost is linear in the number of memberships.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, min_by, struct

from keymend.operators.joins import skew_join
from keymend.operators.ordering import number_rows
from keymend.plans.groups.membership import get_user_memberships
from keymend.sources.snapshots import ensure_snapshot
from keymend.sources.tables import extract_path
from keymend.sources.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

# Fallback role for users who match none of the selected roles.
GENERAL_ROLE = 0


@dataclass(frozen=True)
class RoleMiningResult:
    """Role assignments, role grants, and how well they reproduce the current memberships.

    ``fit`` is the F1 score of the granted memberships against the actual ones.
    """

    assignments: DataFrame
    grants: DataFrame
    fit: float


def mine_roles(
    entries: DataFrame, output_dir: str, users_per_role: int = 10
) -> RoleMiningResult:
    """Mine at most one role per ``users_per_role`` users, and publish the assignments and grants."""
    memberships, metrics = materialize_with_metrics(
        get_user_memberships(entries), memberships=count("*")
    )
    assignments = ensure_snapshot(
        _assign_roles(memberships, users_per_role),
        extract_path(output_dir, "user_roles"),
    )
    grants = ensure_snapshot(
        _compute_majority_grants(memberships, assignments),
        extract_path(output_dir, "role_grants"),
    )

    true_positives, granted_count = grants.agg(
        F.sum("holders"), F.sum("role_users")
    ).first()
    f1_score = (
        2 * true_positives / (metrics["memberships"] + granted_count)
        if granted_count
        else 0.0
    )
    logger.info(
        "the roles reproduce %d memberships with a fit of %.3f",
        metrics["memberships"],
        f1_score,
    )
    return RoleMiningResult(assignments, grants, f1_score)


def _assign_roles(memberships: DataFrame, users_per_role: int) -> DataFrame:
    """Assign each user a ``role_id``. Roles are numbered from 1 in descending order of popularity."""
    row_count = count("*")
    preference_key = struct(
        row_count < users_per_role, F.abs(row_count - users_per_role), "group_dn"
    )
    preferences = memberships.groupBy("group_dn").agg(
        preference_key.alias("preference")
    )
    preferred_groups = (
        skew_join(memberships, preferences, "group_dn")
        .groupBy("user_dn")
        .agg(F.min("preference").alias("preference"))
    )
    roles = _select_roles_within_budget(
        preferred_groups.groupBy("preference").count(), users_per_role
    )
    assigned_role = coalesce(min_by("role_id", "preference"), lit(GENERAL_ROLE))
    return (
        skew_join(memberships, roles, "group_dn", "left")
        .groupBy("user_dn")
        .agg(assigned_role.alias("role_id"), row_count.alias("direct_groups"))
    )


def _select_roles_within_budget(
    candidates: DataFrame, users_per_role: int
) -> DataFrame:
    """Return all candidates if the budget allows, otherwise the largest, reserving a slot for ``GENERAL_ROLE``."""
    candidates, metrics = materialize_with_metrics(
        candidates, roles=count("*"), users=F.sum("count")
    )
    budget = math.ceil((metrics["users"] or 0) / users_per_role)
    max_roles = budget if metrics["roles"] <= budget else budget - 1
    ranked = number_rows(candidates, [], [desc("count"), "preference"], "role_id")
    return ranked.filter(col("role_id") <= max_roles).select(
        "preference.group_dn", "preference", "role_id"
    )


def _compute_majority_grants(
    memberships: DataFrame, assignments: DataFrame
) -> DataFrame:
    role_sizes = assignments.groupBy("role_id").agg(count("*").alias("role_users"))
    member_counts = (
        skew_join(memberships, assignments, "user_dn")
        .groupBy("role_id", "group_dn")
        .agg(count("*").alias("holders"))
    )
    return skew_join(member_counts, role_sizes, "role_id").filter(
        "2 * holders > role_users"
    )
