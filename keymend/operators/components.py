"""Connected and strongly connected components. Edges have the columns ``src`` and ``dst``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from keymend.operators.joins import semi_join, shuffle_unless_small, skew_join
from keymend.operators.reachability import aggregate_upstream, build_shortcuts
from keymend.sources.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with a representative of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    minimum neighbour under a random ordering, which shrinks the graph by a constant fraction
    regardless of topology. Each ordering is used for two iterations, so that a hub relabelled
    with its minimum neighbour then absorbs all its other neighbours.
    """
    levels = []
    while True:
        sorted_endpoints = "least(src, dst) AS src", "greatest(src, dst) AS dst"
        canonical_edges = (
            edges.filter("src <> dst").selectExpr(*sorted_endpoints).distinct()
        )
        edges, metrics = materialize_with_metrics(canonical_edges, edges=count("*"))
        if levels and not metrics["edges"]:
            break
        representatives = shuffle_unless_small(
            _first_neighbours(edges, seed=len(levels) // 2), metrics["edges"]
        )
        levels.append(representatives)
        for endpoint in ("src", "dst"):
            edges = skew_join(
                edges, representatives.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)

    labels = levels.pop()
    for representatives in reversed(levels):
        final_labels = labels.selectExpr("node AS component", "component AS _final")
        labels = skew_join(
            representatives, final_labels, "component", "left"
        ).selectExpr("node", "coalesce(_final, component) AS component")
    return labels


def with_clusters(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the minimum ``node`` (``first_node``) and row count (``cluster_size``) of each row's cluster.

    Rows are in the same cluster if they have the same ``node`` or if edges connect their nodes.
    """
    labelled_df = skew_join(
        df, materialize(connected_components(edges)), "node", "left"
    )
    labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
    return _with_cluster_stats(labelled_df)


def cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its strongly connected component's ``first_node`` and size.

    The transitive closure is usually small and gives the components directly. Otherwise, compute
    each node's minimum ancestor and descendant under a random ordering. If the two are equal, the
    node is in that ancestor's component. Any remaining cycle lies among nodes with the same pair
    of labels, and those nodes are searched recursively.
    """
    edges = materialize(edges)
    # An edge can be on a cycle only if its source has an in-edge and its destination an out-edge.
    candidate_edges = semi_join(edges, edges.selectExpr("dst AS src"), "src")
    graph = build_shortcuts(
        semi_join(candidate_edges, edges.selectExpr("src AS dst"), "dst")
    )
    if graph.complete:
        mutually_reachable = graph.paths.join(
            graph.reversed().paths, ["src", "dst"], "left_semi"
        )
        return mutually_reachable.groupBy(col("src").alias("node")).agg(
            F.min("dst").alias("first_node"), count("*").alias("cluster_size")
        )

    edges = graph.paths.filter("depth = 1")
    sort_keys = edges.select(
        col("src").alias("node"), _place("src", seed=0).alias("value")
    ).distinct()
    forward_labels = aggregate_upstream(graph, sort_keys, F.min).toDF("node", "below")
    labels = forward_labels.join(
        aggregate_upstream(graph.reversed(), sort_keys, F.min).toDF("node", "above"),
        "node",
    )
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            labels.selectExpr(
                f"node AS {endpoint}", f"(below, above) AS of_{endpoint}"
            ),
            endpoint,
        )
    edges = edges.filter("of_src = of_dst").select("src", "dst", "of_src.*")
    cycle_nodes = (
        edges.filter("below = above")
        .selectExpr("src AS node", "below AS component")
        .distinct()
    )
    return _with_cluster_stats(cycle_nodes).union(
        cycles(edges.filter("below <> above").select("src", "dst"))
    )


def _with_cluster_stats(labelled_df: DataFrame) -> DataFrame:
    cluster_stats = labelled_df.groupBy("component").agg(
        F.min("node").alias("first_node"), count("*").alias("cluster_size")
    )
    return skew_join(labelled_df, cluster_stats, "component").drop("component")


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under the seeded ordering."""
    bidirectional_edges = (
        "inline(array((src AS node, dst AS other), (dst AS node, src AS other)))"
    )
    min_sort_key = F.min(least(_place("node", seed), _place("other", seed)))
    return (
        edges.selectExpr(bidirectional_edges)
        .groupBy("node")
        .agg(min_sort_key["node"].alias("component"))
    )


def _place(node_col: str, seed: int) -> Column:
    """Return a deterministic pseudorandom sort key for a node."""
    return struct(
        xxhash64(lit(seed), node_col).alias("order"), col(node_col).alias("node")
    )
