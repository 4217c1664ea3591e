"""Group structure analysis: effective member counts, nesting cycles and near-duplicate groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from keymend.concurrency import run_concurrently
from keymend.operators.components import cycles
from keymend.operators.joins import fan_out_join, shuffle_unless_small, skew_join
from keymend.operators.reachability import (
    aggregate_upstream,
    shortest_paths_from,
    build_shortcuts,
)
from keymend.operators.set_similarity import find_similar_sets
from keymend.plans.directory.entries import is_disabled
from keymend.plans.groups.membership import (
    groups,
    find_hubs,
    get_nesting_edges,
    get_user_memberships,
)
from keymend.sources.workspace import materialize

# 2^12 HyperLogLog registers give about 1.6% relative error and use at most 4 KB per group.
_SKETCH_LOG2 = 12

# Prefixes a group's DN to form a synthetic node for all its ancestors. Cannot collide with a lower-cased DN.
_ANCESTORS_PREFIX = "ABOVE "


def count_group_members(entries: DataFrame) -> DataFrame:
    """Count each group's direct users, and its member users and groups at any depth.

    Sibling groups have identical parents and therefore identical ancestors. These are resolved for
    one representative only, which avoids joining every group in a hub to all the hub's ancestors.
    """
    kind = when(is_disabled(), "disabled").otherwise("enabled").alias("kind")
    edges, user_memberships = run_concurrently(
        entries.sparkSession,
        lambda: materialize(get_nesting_edges(entries)),
        lambda: materialize(
            get_user_memberships(entries, kind).withColumnRenamed(
                "user_dn", "member_dn"
            )
        ),
    )
    shortcuts, siblings = run_concurrently(
        entries.sparkSession,
        lambda: build_shortcuts(edges),
        lambda: materialize(_find_sibling_representatives(edges)),
    )
    shortest_paths = shortest_paths_from(shortcuts, siblings.select("eldest"))
    self_paths = groups(entries).selectExpr("group_dn", "group_dn AS reached_dn")
    reach = self_paths.union(
        shortest_paths.paths.select(concat(lit(_ANCESTORS_PREFIX), "src"), "dst")
    )

    # Count each group as its own member, whether or not it is in a cycle, and subtract it at the end.
    memberships = user_memberships.unionByName(
        self_paths.selectExpr("group_dn", "group_dn AS member_dn", "'group' AS kind")
    )
    ancestor_memberships = skew_join(memberships, siblings, "group_dn").withColumn(
        "group_dn", concat(lit(_ANCESTORS_PREFIX), "eldest")
    )
    seed_memberships = materialize(
        memberships.unionByName(ancestor_memberships.drop("eldest").distinct())
    )
    partial_counts = _count_distinct_members(
        seed_memberships, shuffle_unless_small(reach, shortest_paths.size)
    ).unionByName(
        user_memberships.selectExpr("group_dn AS reached_dn", "true AS direct"),
        allowMissingColumns=True,
    )
    return partial_counts.groupBy(col("reached_dn").alias("group_dn")).agg(
        expr("count_if(direct) AS direct_users"),
        expr("sum(if(kind <> 'group', members, 0)) AS effective_users"),
        expr("sum(if(kind = 'disabled', members, 0)) AS disabled_users"),
        expr("sum(if(kind = 'group', members, 0)) - 1 AS nested_groups"),
    )


def estimate_member_counts(entries: DataFrame) -> DataFrame:
    """Return each group's exact direct user count and approximate effective user count.

    Instead of joining users to ancestor groups, one HyperLogLog sketch per group is propagated to
    its ancestors. Merging sketches counts each user once, regardless of the number of paths.
    """
    sketches = (
        get_user_memberships(entries)
        .groupBy(col("group_dn").alias("node"))
        .agg(
            count("*").alias("direct_users"),
            hll_sketch_agg("user_dn", _SKETCH_LOG2).alias("value"),
        )
    )
    direct_sketches, shortcuts = run_concurrently(
        entries.sparkSession,
        lambda: materialize(sketches),
        lambda: build_shortcuts(get_nesting_edges(entries)),
    )
    merged_sketches = aggregate_upstream(
        shortcuts, direct_sketches, hll_union_agg, hll_sketch_estimate
    )
    counts = merged_sketches.select(
        "node", hll_sketch_estimate("value").alias("effective_users")
    )
    return (
        groups(entries)
        .toDF("node")
        .join(direct_sketches.drop("value"), "node", "left")
        .join(counts, "node", "left")
        .withColumnRenamed("node", "group_dn")
        .fillna(0)
    )


def find_nesting_cycles(entries: DataFrame) -> DataFrame:
    """Return each group in a nesting cycle, with the cycle's minimum DN and size."""
    return cycles(get_nesting_edges(entries)).toDF("group_dn", "cycle_dn", "cycle_size")


def find_near_duplicate_groups(
    entries: DataFrame, threshold: float, min_members: int = 5
) -> DataFrame:
    """Return all pairs of groups with nearly identical member sets, including dangling references.

    Identical sets are deduplicated by digest for the search, then expanded back to their groups.
    """
    members_expr = (
        "sort_array(array_distinct(transform(array_compact(members), m -> lower(m))))"
    )
    member_sets = materialize(
        groups(entries, expr(members_expr).alias("elements"))
        .filter(size("elements") >= min_members)
        .selectExpr(
            "*", "sha2(to_json(elements), 256) AS id", "bigint(size(elements)) AS size"
        )
    )
    pairs = find_similar_sets(
        member_sets.select("id", "elements").distinct(), threshold
    )
    duplicate_sets = member_sets.groupBy("id", "size").count().filter("count > 1")
    pairs = pairs.union(duplicate_sets.selectExpr("id", "id", "size", "1D"))
    for side in "ab":
        group_lookup = member_sets.selectExpr(f"id AS id_{side}", f"group_dn AS {side}")
        pairs = fan_out_join(pairs, group_lookup, f"id_{side}")
    return pairs.filter("id_a <> id_b OR a < b").selectExpr(
        "least(a, b) AS group_a", "greatest(a, b) AS group_b", "shared", "similarity"
    )


def _set_digest(column: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit digest without collecting it into an array."""
    return struct(*[bit_xor(xxhash64(lit(seed), column)) for seed in range(2)])


def _find_sibling_representatives(edges: DataFrame) -> DataFrame:
    """Map each nested ``group_dn`` to ``eldest``, the minimum DN among groups with the same parents."""
    parent_digests = (
        edges.distinct()
        .groupBy(col("src").alias("group_dn"))
        .agg(_set_digest("dst").alias("parents"))
    )
    representatives = parent_digests.groupBy("parents").agg(
        F.min("group_dn").alias("eldest")
    )
    return skew_join(parent_digests, representatives, "parents").drop("parents")


def _count_distinct_members(memberships: DataFrame, reach: DataFrame) -> DataFrame:
    """Return partial ``members`` counts by ``reached_dn`` and ``kind``, without double counting.

    Members of the same set of hubs form a cohort (``crowd``), propagated as one pre-aggregated count.
    A member is counted individually only in groups that their cohort does not reach.
    """
    member_keys = ["member_dn", "kind"]
    count_keys = ["reached_dn", "kind"]
    hub_memberships = skew_join(memberships, find_hubs(reach), "group_dn", "left_semi")
    cohorts = materialize(
        hub_memberships.groupBy(member_keys).agg(_set_digest("group_dn").alias("crowd"))
    )
    cohort_sizes = cohorts.groupBy("crowd", "kind").agg(count("*").alias("members"))
    cohort_hubs = (
        skew_join(hub_memberships, cohorts, member_keys)
        .select("crowd", "group_dn")
        .distinct()
    )
    cohort_reach = (
        fan_out_join(cohort_hubs, reach, "group_dn")
        .select("crowd", "reached_dn")
        .distinct()
    )

    non_hub_memberships = skew_join(
        memberships, find_hubs(reach), "group_dn", "left_anti"
    )
    non_hub_reach = skew_join(
        skew_join(non_hub_memberships, cohorts, member_keys, "left"), reach, "group_dn"
    )
    individual_reach = skew_join(
        non_hub_reach, cohort_reach, ["crowd", "reached_dn"], "left_anti"
    )
    return (
        individual_reach.select(*count_keys, "member_dn")
        .distinct()
        .selectExpr(*count_keys, "1L AS members")
        .union(
            skew_join(cohort_reach, cohort_sizes, "crowd").select(
                *count_keys, "members"
            )
        )
    )
