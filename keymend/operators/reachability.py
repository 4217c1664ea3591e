"""Reachability in directed graphs that may contain cycles and high-degree nodes.

Edges have the columns ``src`` and ``dst``. Each iteration is materialized to the workspace, and
only summary metrics return to the driver to check for convergence. There is no depth limit.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    xxhash64,
)

from keymend.operators.joins import (
    BROADCAST_ROWS,
    fan_out_join,
    semi_join,
    shuffle_unless_small,
    skew_join,
)
from keymend.sources.workspace import materialize, materialize_with_metrics

# Above this ratio of frontier paths to edges, path doubling would mostly rediscover known pairs.
DENSE_RATIO = 16

# Per-pass path budget for ``build_shortcuts``: proportional to the edge count, with a minimum.
PATHS_PER_EDGE = 64
MIN_PATH_BUDGET = 5_000_000

STEPS_PER_PASS = 5
SEARCH_PASSES = 4

# Each pass adds a table of new paths. At this limit, the tables are compacted into one.
MAX_TABLES = 16


class Shortcuts(NamedTuple):
    """Shortest ``paths`` of up to ``reach`` hops, their row count, and whether the closure is complete."""

    paths: DataFrame
    size: int
    reach: int
    complete: bool

    def reversed(self) -> "Shortcuts":
        """Return a copy with the direction of every path reversed."""
        return self._replace(
            paths=self.paths.selectExpr("dst AS src", "src AS dst", "depth")
        )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``src``/``dst`` pair connected by a path, with the shortest length as ``depth``.

    A node on a cycle is paired with itself.
    """
    return build_shortcuts(edges, bounded=False).paths


def build_shortcuts(edges: DataFrame, bounded: bool = True) -> Shortcuts:
    """Compute the transitive closure. If ``bounded``, stop before a pass would exceed the path budget.

    Uses path doubling: paths of exactly the current maximum depth are extended by known shortest
    paths, so the depth doubles in each pass and a depth of d takes log d passes.
    """
    state = _PathState(
        edges.select("src", "dst", lit(1).alias("depth")).distinct(), reach=1
    )
    one_hop = state.so_far()
    budget = max(PATHS_PER_EDGE * one_hop.size, MIN_PATH_BUDGET)
    while state.longest:
        shortcuts = (
            one_hop if state.longest > DENSE_RATIO * one_hop.size else state.so_far()
        )
        if (
            bounded
            and state.longest * shortcuts.size > budget
            and state.continuations(shortcuts) > budget
        ):
            break
        state.extend(shortcuts)
    return state.so_far()


def aggregate_upstream(
    graph: Shortcuts,
    values: DataFrame,
    agg_func: Callable[[str], Column],
    summary_func: Callable[[str], Column] = col,
) -> DataFrame:
    """Aggregate the ``value`` of each ``node`` with the values of all its upstream nodes.

    ``agg_func`` must be insensitive to duplicates, such as a minimum or a sketch union. Values
    propagate along the shortcuts until the ``summary_func`` results converge, so an incomplete
    closure never has to be fully expanded.
    """
    prev_metrics = None
    while True:
        propagated = skew_join(
            values.selectExpr("node AS src", "value"), graph.paths, "src"
        )
        combined = values.select("node", "value").union(
            propagated.select("dst", "value")
        )
        values = combined.groupBy("node").agg(agg_func("value").alias("value"))
        if graph.complete:
            return values
        checksum = bit_xor(xxhash64("node", summary_func("value")))
        values, metrics = materialize_with_metrics(values, checksum=checksum)
        if metrics == prev_metrics:
            return values
        prev_metrics = metrics


def find_reachable_nodes(graph: Shortcuts, source_nodes: DataFrame) -> DataFrame:
    """Return the single-column ``source_nodes`` and all nodes they reach, deduplicated, as ``node``."""
    return aggregate_upstream(
        graph, source_nodes.toDF("node").withColumn("value", lit(True)), F.max
    ).select("node")


def shortest_paths_from(graph: Shortcuts, source_nodes: DataFrame) -> Shortcuts:
    """Return all shortest paths that start at a node in the single-column ``source_nodes``."""
    source_paths = semi_join(graph.paths, source_nodes.toDF("src"), "src")
    if graph.complete:
        return graph._replace(paths=shuffle_unless_small(source_paths, graph.size))
    state = _PathState(source_paths, graph.reach)
    while state.longest:
        state.extend(graph)
    return state.so_far()


def ancestors(edges: DataFrame, first_steps: DataFrame) -> DataFrame:
    """Compute the transitive closure restricted to paths that begin with an edge in ``first_steps``.

    Uses breadth-first search to avoid computing paths for the rest of the graph. If the search has
    not finished after ``SEARCH_PASSES``, it switches to multi-hop paths from ``build_shortcuts``.
    The edges are read in every pass, so they should be materialized.
    """
    shortcuts = Shortcuts(
        edges.selectExpr("src", "dst", "1 AS depth"),
        edges.count(),
        reach=1,
        complete=False,
    )
    visited = first_steps.selectExpr("src", "dst", "1 AS depth", "true AS fresh")
    depth = 1
    if shortcuts.size <= BROADCAST_ROWS:
        for _ in range(SEARCH_PASSES):
            # The edge count bounds the rows per source, so all steps in a pass can share this shuffle.
            visited = visited.repartition("src")
            for _ in range(STEPS_PER_PASS):
                visited = _expand_frontier(
                    visited, broadcast(edges.selectExpr("src AS via", "dst AS next"))
                )
            visited, metrics = materialize_with_metrics(
                visited, size=count("*"), fresh=count_if("fresh")
            )
            if not metrics["fresh"]:
                return shuffle_unless_small(visited.drop("fresh"), metrics["size"])
            depth += STEPS_PER_PASS

    state = _PathState(visited.drop("fresh").distinct(), depth)
    while state.longest:
        if state.reach == 1 + SEARCH_PASSES * STEPS_PER_PASS:
            shortcuts = build_shortcuts(edges)
        state.extend(shortcuts)
    return state.so_far().paths


def extend_paths(prefixes: DataFrame, shortcuts: Shortcuts) -> DataFrame:
    """Extend each path in ``prefixes`` with every shortcut that starts at its destination.

    A high-degree node produces the cross product of its incoming and outgoing paths. To spread
    that skew across tasks, a small shortcut table is broadcast to evenly repartitioned paths, and
    a large one uses a salted join.
    """
    prefixes = prefixes.selectExpr("src", "dst AS via", "depth AS before")
    suffixes = shortcuts.paths.selectExpr("src AS via", "dst", "depth")
    if shortcuts.size <= BROADCAST_ROWS:
        num_partitions = int(
            prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        joined = prefixes.repartition(num_partitions, "src").join(
            broadcast(suffixes), "via"
        )
    else:
        joined = fan_out_join(prefixes, suffixes, "via")
    return joined.selectExpr("src", "dst", "before + depth AS depth")


class _PathState:
    """Tracks all shortest paths of up to ``reach`` hops from a set of source nodes.

    ``longest`` is the frontier size: the number of paths with exactly ``reach`` hops.
    """

    def __init__(self, paths: DataFrame, reach: int):
        self._tables: list[DataFrame] = []
        self._size = 0
        self._add(paths, reach)

    def so_far(self) -> Shortcuts:
        paths = shuffle_unless_small(
            reduce(DataFrame.unionByName, self._tables), self._size
        )
        return Shortcuts(paths, self._size, self.reach, complete=not self.longest)

    def extend(self, shortcuts: Shortcuts) -> None:
        """Extend the frontier paths and materialize the pairs not already connected by a shorter path."""
        combined = self.so_far().paths.unionByName(
            extend_paths(self._heads(), shortcuts)
        )
        shortest_paths = combined.groupBy("src", "dst").agg(
            F.min("depth").alias("depth")
        )
        self._add(
            shortest_paths.filter(col("depth") > self.reach),
            self.reach + shortcuts.reach,
        )

    def continuations(self, shortcuts: Shortcuts) -> float:
        """Compute the cardinality of the join in ``extend`` without running it."""
        endpoints = self._heads().selectExpr("dst AS via", "true AS arrives")
        endpoints = endpoints.union(shortcuts.paths.selectExpr("src", "false"))
        pair_counts = endpoints.groupBy("via").agg(
            expr("double(count_if(arrives)) * count_if(NOT arrives) AS n")
        )
        return pair_counts.agg(F.sum("n")).first()[0] or 0.0

    def _heads(self) -> DataFrame:
        return self._tables[-1].filter(col("depth") == self.reach)

    def _add(self, paths: DataFrame, reach: int) -> None:
        if len(self._tables) == MAX_TABLES:
            self._tables = [materialize(reduce(DataFrame.unionByName, self._tables))]
        table, metrics = materialize_with_metrics(
            paths, size=count("*"), longest=count_if(col("depth") == reach)
        )
        self._tables.append(table)
        self._size += metrics["size"]
        self.reach, self.longest = reach, metrics["longest"]


def _expand_frontier(visited: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the ``fresh`` (frontier) nodes by one hop, marking only newly visited nodes as ``fresh``."""
    frontier = visited.selectExpr("src", "dst", "depth", "if(fresh, dst, NULL) AS via")
    stack_sql = (
        "stack(2, dst, depth, false, next, depth + 1, true) AS (dst, depth, fresh)"
    )
    return (
        skew_join(frontier, edges, "via", "left")
        .selectExpr("src", stack_sql)
        .filter("dst IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.min("depth").alias("depth"), bool_and("fresh").alias("fresh"))
    )
