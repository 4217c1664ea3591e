"""Tests comparing graph operators with pure Python reference traversals."""

import random
from collections import defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from keymend.operators import components, reachability
from keymend.operators.chains import follow_chains, upstream_totals
from tests.support import row_multiset, make_table

NODES = st.integers(0, 24)
EDGES = st.lists(st.tuples(NODES, NODES), min_size=15, max_size=40)
SUCCESSORS = st.dictionaries(NODES, NODES, min_size=15)
few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)

PATH_EDGES = [(n, n + 1) for n in range(32)]
# A cycle, a longer path leading into it, and a self-loop.
CYCLE_WITH_TAIL_EDGES = (
    [(100 + n, 100 + (n + 1) % 11) for n in range(11)]
    + PATH_EDGES[:17]
    + [(17, 105), (50, 50)]
)


def distances(edges):
    """Return the shortest path length for each reachable node pair, using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    path_lengths = {}
    for start in list(adjacency):
        frontier, depth = adjacency[start], 1
        while frontier:
            path_lengths.update({(start, node): depth for node in frontier})
            frontier = {
                n
                for node in frontier
                for n in adjacency[node]
                if (start, n) not in path_lengths
            }
            depth += 1
    return path_lengths


@few_examples
@given(EDGES)
@example(PATH_EDGES)
@example(CYCLE_WITH_TAIL_EDGES)
def test_transitive_closure_and_ancestors_find_shortest_paths(spark, edges):
    edges_df = make_table(spark, "src int, dst int", edges)
    expected = [(*pair, depth) for pair, depth in distances(edges).items()]
    assert row_multiset(reachability.transitive_closure(edges_df)) == row_multiset(
        expected
    )
    ancestors_df = reachability.ancestors(edges_df, edges_df.filter("src IN (0, 12)"))
    assert row_multiset(ancestors_df) == row_multiset(
        row for row in expected if row[0] in (0, 12)
    )


@few_examples
@given(EDGES)
@example(CYCLE_WITH_TAIL_EDGES)
def test_clusters_match_connected_components(spark, edges):
    nodes = {node for edge in edges for node in edge} | {999}
    reachable = distances(
        edges + [edge[::-1] for edge in edges] + [(n, n) for n in nodes]
    )
    clusters = {node: [b for a, b in reachable if a == node] for node in nodes}
    result_df = components.with_clusters(
        make_table(spark, "node int", zip(nodes)),
        make_table(spark, "src int, dst int", edges),
    )
    assert row_multiset(result_df) == row_multiset(
        (node, min(members), len(members)) for node, members in clusters.items()
    )


def test_ancestors_when_edges_exceed_broadcast_threshold(table, monkeypatch):
    monkeypatch.setattr(reachability, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(reachability, "SEARCH_PASSES", 1)
    monkeypatch.setattr(reachability, "MAX_TABLES", 3)
    edges = PATH_EDGES[:9] + [(9, 2), (1, 3)]
    edges_df = table("src int, dst int", edges)
    expected = [
        (*pair, depth) for pair, depth in distances(edges).items() if pair[0] == 0
    ]
    assert row_multiset(
        reachability.ancestors(edges_df, edges_df.filter("src = 0"))
    ) == row_multiset(expected)


def test_dense_transitive_closure(table):
    rng = random.Random(0)
    edges = [(node, rng.randrange(300)) for node in range(300) for _ in range(4)]
    expected = [(*pair, depth) for pair, depth in distances(edges).items()]
    assert sum(row[2] == 4 for row in expected) > reachability.DENSE_RATIO * len(edges)
    assert row_multiset(
        reachability.transitive_closure(table("src int, dst int", edges))
    ) == row_multiset(expected)


@pytest.mark.parametrize("paths_per_edge", [reachability.PATHS_PER_EDGE, 3])
def test_detects_cycles_when_closure_fits_or_exceeds_path_budget(
    table, monkeypatch, paths_per_edge
):
    monkeypatch.setattr(reachability, "MIN_PATH_BUDGET", 0)
    monkeypatch.setattr(reachability, "PATHS_PER_EDGE", paths_per_edge)
    edges = CYCLE_WITH_TAIL_EDGES + [
        (3, 1),
        (4, 3),
        (9, 9),
        (14, 12),
        (108, 200),
        (200, 201),
        (201, 200),
    ]
    reachable = distances(edges)
    scc_by_node = {
        a: [y for x, y in reachable if x == a and (y, a) in reachable]
        for a, b in reachable
        if a == b
    }
    result_df = components.cycles(table("src int, dst int", edges))
    assert row_multiset(result_df) == row_multiset(
        (node, min(members), len(members)) for node, members in scc_by_node.items()
    )


def test_high_degree_hub_does_not_require_transitive_closure(spark):
    spokes_df = spark.range(1, 50_000)
    edges_df = spokes_df.selectExpr("id AS src", "0L AS dst").union(
        spokes_df.selectExpr("0L", "id")
    )
    assert row_multiset(components.cycles(edges_df).drop("node")) == {
        (0, 50_000): 50_000
    }

    graph = reachability.build_shortcuts(edges_df)
    sketches_df = (
        spokes_df.filter("id < 4")
        .groupBy("id")
        .agg(hll_sketch_agg("id"))
        .toDF("node", "value")
    )
    aggregated_df = reachability.aggregate_upstream(
        graph, sketches_df, hll_union_agg, hll_sketch_estimate
    )
    assert not graph.complete
    assert row_multiset(aggregated_df.select(hll_sketch_estimate("value"))) == {
        (3,): 50_000
    }


def test_deep_search_does_not_expand_unreachable_hub(spark):
    spokes_df = spark.range(100, 50_000)
    edges_df = spark.range(24).selectExpr("id AS src", "id + 1 AS dst")
    edges_df = edges_df.union(spokes_df.selectExpr("id", "99L")).union(
        spokes_df.selectExpr("99L", "-id")
    )
    result_df = reachability.ancestors(edges_df, edges_df.filter("src = 0"))
    assert row_multiset(result_df) == row_multiset(
        (0, depth, depth) for depth in range(1, 25)
    )


def test_connected_components_converges_in_two_passes_on_star_graph(spark, monkeypatch):
    calls = []
    original = components._first_neighbours
    monkeypatch.setattr(
        components,
        "_first_neighbours",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    edges_df = spark.range(1, 5000).selectExpr("id AS src", "0L AS dst")
    assert (
        components.connected_components(edges_df).select("component").distinct().count()
        == 1
    )
    assert len(calls) == 2


@few_examples
@given(SUCCESSORS)
@example(dict(PATH_EDGES))
@example(dict(CYCLE_WITH_TAIL_EDGES + [(60 + n, 61 + n) for n in range(8)]))
def test_follow_chains_matches_reference_traversal(spark, successors):
    def traverse(node):
        path = []
        while node in successors and node not in path:
            path.append(node)
            node = successors[node]
        return (None, None, None) if node in successors else (node, len(path), path)

    links_df = make_table(
        spark,
        "node int, next int, name int",
        [(a, b, a) for a, b in successors.items()],
    )
    actual = {
        node: tuple(rest)
        for node, *rest in follow_chains(links_df, label="name").collect()
    }
    assert actual == {node: traverse(node) for node in successors}


@few_examples
@given(SUCCESSORS)
@example(dict(PATH_EDGES))
@example(dict(CYCLE_WITH_TAIL_EDGES))
@example({n: (n + 1) % 21 for n in range(21)})
def test_upstream_totals_count_each_node_once(spark, successors):
    nodes = {*successors, *successors.values()}
    reachable = distances(successors.items())
    expected = [
        (
            node,
            sum(n + 1 for n in nodes if n == node or (n, node) in reachable),
            (node, node) in reachable,
        )
        for node in nodes
    ]
    links = [(node, successors.get(node), node + 1) for node in nodes]
    result_df = upstream_totals(
        make_table(spark, "node int, next int, weight bigint", links)
    )
    assert row_multiset(result_df) == row_multiset(expected)
