"""Directory hierarchies: the container tree and management chains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    col,
    count,
    count_if,
    expr,
    get,
    lower,
    posexplode,
    reverse,
    size,
    when,
)

from keymend.concurrency import run_concurrently
from keymend.functions.dn import (
    component_value,
    dn_components,
    dn_containers,
    dn_parent,
    values_of_type,
)
from keymend.operators.chains import follow_chains, upstream_totals
from keymend.operators.joins import skew_join
from keymend.plans.directory.entries import is_group, is_person, is_user
from keymend.sources.workspace import materialize


def parse_distinguished_names(entries: DataFrame) -> DataFrame:
    """Parse each DN into its name, parent, depth, OU path and domain, handling escape sequences."""
    parsed = entries.select("dn", dn_components("dn").alias("parts")).withColumns(
        {
            "units": values_of_type("parts", "OU"),
            "labels": values_of_type("parts", "DC"),
        }
    )
    return parsed.select(
        "dn",
        component_value(get("parts", 0)).alias("name"),
        dn_parent("dn", escaped=True).alias("parent_dn"),
        size("parts").alias("depth"),
        _array_join_or_null(reverse("units"), "/").alias("ou_path"),
        lower(_array_join_or_null(col("labels"), ".")).alias("domain"),
    )


def roll_up_containers(entries: DataFrame) -> DataFrame:
    """Count the entries, people and groups under each container.

    Entries are pre-aggregated by parent, so only those counts are exploded to the ancestors.
    """
    parent_counts = entries.groupBy(
        get(dn_containers(lower("dn")), 0).alias("parent")
    ).agg(
        count("*").alias("entries"),
        count_if(is_user() & is_person()).alias("people"),
        count_if(is_group()).alias("groups"),
    )
    ancestors = posexplode(array_prepend(dn_containers("parent"), col("parent")))
    return (
        parent_counts.select("*", ancestors.alias("levels_up", "container_dn"))
        .groupBy("container_dn")
        .agg(
            expr("sum(if(levels_up = 0, entries, 0))").alias("direct_entries"),
            F.sum("entries").alias("subtree_entries"),
            F.sum("people").alias("subtree_people"),
            F.sum("groups").alias("subtree_groups"),
        )
    )


def resolve_management_chains(entries: DataFrame) -> DataFrame:
    """Find the root of each user's management chain and count their direct and indirect reports.

    Most users have no reports, so only the manager subgraph is traversed. All other users are
    attached with a single join at the end.
    """
    nodes = entries.select(
        lower("dn").alias("node"),
        lower("manager").alias("manager"),
        is_user().alias("user"),
    )
    managers = _build_manager_nodes(nodes)
    chains, report_counts = run_concurrently(
        entries.sparkSession,
        lambda: follow_chains(managers.filter("next IS NOT NULL")),
        lambda: upstream_totals(managers),
    )
    top_managers = _find_top_managers(managers, chains)
    users = skew_join(nodes.filter("user"), top_managers, "manager", "left").join(
        report_counts, "node", "left"
    )
    return users.selectExpr(
        "node AS dn",
        "coalesce(status, if(manager IS NULL, 'top', 'dangling')) AS status",
        "if(status IS NULL, node, top_dn) AS top_dn",
        "if(status IS NULL, 0, depth + 1) AS depth",
        # A user in a cycle is counted as their own report, so subtract one.
        "coalesce(total - int(on_cycle), 0) AS total_reports",
    )


def _build_manager_nodes(nodes: DataFrame) -> DataFrame:
    """Return the entries referenced as managers, weighted by how many users report directly to them.

    ``next`` is the entry's own manager, or null if that manager does not exist.
    """
    direct_report_counts = nodes.groupBy(col("manager").alias("node")).agg(
        count_if("user").alias("weight")
    )
    managers = nodes.join(direct_report_counts, "node")
    manager_lookup = managers.selectExpr("node AS manager", "node AS next")
    return materialize(
        skew_join(managers, manager_lookup, "manager", "left").drop("user")
    )


def _find_top_managers(managers: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the chain root, depth and status (top, dangling or cycle) for each ``manager``."""
    roots = managers.filter("next IS NULL")
    all_chains = chains.union(roots.selectExpr("node", "node", "0")).toDF(
        "manager", "top_dn", "depth"
    )
    root_statuses = roots.selectExpr(
        "node AS top_dn", "if(manager IS NULL, 'top', 'dangling') AS status"
    )
    return skew_join(all_chains, root_statuses, "top_dn", "left").fillna(
        {"status": "cycle"}
    )


def _array_join_or_null(values: Column, separator: str) -> Column:
    return when(size(values) > 0, array_join(values, separator))
