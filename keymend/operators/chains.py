"""Operators for graphs with at most one successor per node, e.g. ID remappings, managers, next hops.

Edges have the columns ``node``, which is unique, and ``next``. Both operators use pointer jumping:
each iteration doubles the jump distance and keeps one row per node, so a chain of length n takes
log n iterations and its quadratic transitive closure is never materialized.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from keymend.operators.joins import skew_join
from keymend.sources.workspace import materialize_with_metrics


def follow_chains(edges: DataFrame, label: str | None = None) -> DataFrame:
    """Return each node's terminal node (``end``) and the ``hops`` to it; null if it reaches a cycle.

    A chain ends at the first ``next`` that does not appear as a ``node``; neither may be null. If
    ``label`` names an edge column, ``trail`` lists its values along the traversed edges.
    """
    trail_expr = f"array(`{label}`)" if label else "CAST(NULL AS array<int>)"
    state = edges.selectExpr(
        "node", "next AS end", "1 AS hops", "false AS ended", f"{trail_expr} AS trail"
    )
    jump_distance = 1
    while True:
        successors = state.selectExpr(
            "node AS end", "struct(end, hops, ended, trail) AS _on"
        )
        next_state = skew_join(state, successors, "end", "left").selectExpr(
            "node",
            "coalesce(_on.end, end) AS end",
            "hops + coalesce(_on.hops, 0) AS hops",
            "coalesce(_on.ended, true) AS ended",
            "coalesce(concat(trail, _on.trail), trail) AS trail",
        )
        state, metrics = materialize_with_metrics(
            next_state,
            open=expr("count_if(NOT ended)"),
            longest=expr("max(if(ended, hops, 0))"),
        )
        jump_distance *= 2
        # All chains shorter than ``jump_distance`` are resolved. Any longer terminating chain
        # would have a resolved suffix of ``jump_distance - 1`` hops.
        if not metrics["open"] or metrics["longest"] < jump_distance - 1:
            break
    output_cols = ["end", "hops", "trail"] if label else ["end", "hops"]
    return state.selectExpr(
        "node", *[f"if(ended, {name}, NULL) AS {name}" for name in output_cols]
    )


def upstream_totals(edges: DataFrame) -> DataFrame:
    """Sum ``weight`` over each node and all of its upstream nodes, as ``total``.

    Every ``next`` must be a ``node`` or null. For a node flagged ``on_cycle``, the total covers
    the cycle and every node upstream of it, each counted once.
    """
    state = edges.selectExpr(
        "node", "next AS ahead", "node AS least", "weight", "weight AS total"
    )
    prev_target_count = None
    while True:
        successors = state.selectExpr("node AS ahead", "struct(ahead, least) AS _on")
        incoming_totals = state.groupBy(col("ahead").alias("node")).agg(
            F.sum("total").alias("_inflow")
        )
        joined = skew_join(
            state.join(incoming_totals, "node", "left"), successors, "ahead", "left"
        )
        next_state = joined.selectExpr(
            "node",
            "_on.ahead AS ahead",
            "least(least, _on.least) AS least",
            "weight",
            "total + coalesce(_inflow, 0) AS total",
            "_inflow IS NOT NULL AS landed_on",
            "_on.least < least AS lowered",
        )
        state, metrics = materialize_with_metrics(
            next_state,
            open=count("ahead"),
            landed=count_if("landed_on"),
            lowered=expr("count_if(landed_on AND lowered)"),
        )
        if not metrics["open"]:
            return state.selectExpr("node", "total", "false AS on_cycle")
        # Once the set of jump targets stops shrinking, it holds exactly the nodes on cycles.
        # Once their ``least`` value converges, it identifies their cycle.
        if metrics["landed"] == prev_target_count and not metrics["lowered"]:
            return _with_cycle_totals(state)
        prev_target_count = metrics["landed"]


def _with_cycle_totals(state: DataFrame) -> DataFrame:
    """Recompute the totals of nodes on cycles, which pointer jumping overcounts."""
    cycle_nodes = state.filter("landed_on").selectExpr("node", "least AS cycle")
    incoming_weights = state.groupBy(col("ahead").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    cycle_totals = (
        cycle_nodes.join(incoming_weights, "node")
        .groupBy("cycle")
        .agg(F.sum("weight").alias("total"))
    )
    non_cycle_totals = state.filter("NOT landed_on").selectExpr(
        "node", "total", "false AS on_cycle"
    )
    return non_cycle_totals.union(
        skew_join(cycle_nodes, cycle_totals, "cycle").selectExpr(
            "node", "total", "true"
        )
    )
