"""Tests for nearest-neighbour search, checked against brute force."""

import numpy as np
import pytest

from keymend.llm import queries
from keymend.llm.frames import read_corpus_table
from keymend.llm.neighbours import build_index, nearest_neighbours, recall
from keymend.llm.vantage_tree import KnnSearch, build_tree
from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, executed_plan

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(vectors, query_ids, k):
    """Return the exact ``k`` nearest neighbours of each query. ``vectors`` maps IDs to vectors."""
    neighbours = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        candidates = np.array(
            [vectors[vec_id] for vec_id in candidate_ids], float
        ).reshape(len(candidate_ids), len(vectors[query_id]))
        distances = np.sqrt(((candidates - vectors[query_id]) ** 2).sum(axis=1))
        top_k = sorted(zip(distances.tolist(), candidate_ids))[:k]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(top_k, 1)
        ]
    return neighbours


@pytest.mark.parametrize("grid", [3, 1000])
def test_search_with_factor_one_is_exact_despite_ties(grid):
    ids = np.arange(3000)[::-1]
    points = np.random.default_rng(grid).integers(0, grid, (3000, 3)) / 7
    search = KnnSearch(build_tree(ids, points), ids[:40], points[:40], k=5, factor=1)
    expected = brute_force_neighbours(dict(zip(ids, points)), ids[:40], k=5)
    assert list(zip(search.ids.ravel(), search.distances.ravel())) == [
        row[2:] for row in expected
    ]
    assert search.comparisons < 40 * 3000 / 2


def test_larger_factor_prunes_more_within_approximation_bound():
    ids = np.arange(8000)
    points = np.random.default_rng(0).normal(size=(8000, 8))
    exact, approximate = (
        KnnSearch(build_tree(ids, points), ids[:200], points[:200], 10, factor)
        for factor in (1, 2)
    )
    assert approximate.comparisons < 0.7 * exact.comparisons
    assert (approximate.distances <= 2 * exact.distances).all()
    assert (
        np.mean(
            [len(np.intersect1d(*pair)) for pair in zip(exact.ids, approximate.ids)]
        )
        >= 9
    )


def test_handles_many_duplicate_vectors_across_shards_and_blocks(table):
    points = np.random.default_rng(1).integers(1, 50, (900, 4)).astype(float)
    points[::3] = 1
    vectors_df = table(VECTOR_SCHEMA, enumerate(points.tolist()))
    index_df = build_index(vectors_df, shard_size=800)
    neighbours_df = nearest_neighbours(
        index_df, vectors_df.filter("vec_id % 20 = 0"), block_size=40
    )
    assert row_multiset(neighbours_df) == row_multiset(
        brute_force_neighbours(dict(enumerate(points)), range(0, 900, 20), k=10)
    )
    assert max(len(row.ids) for row in index_df.collect()) < 250
    assert "Cartesian" not in executed_plan(
        neighbours_df
    ) and "NestedLoop" not in executed_plan(neighbours_df)


def test_handles_edge_case_vectors(table):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, 1.0],
        4: [2.0**100, 0.0],
        5: [1.0] * 3,
        6: [1.0] * 9000,
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (2, [0.0, 1.0]),
        (3, [5.0, 5.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(table(VECTOR_SCHEMA, rows)).selectExpr(
        "*", "0 AS length", "0 AS part"
    )
    assert row_multiset(
        nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == row_multiset(brute_force_neighbours(valid_vectors, valid_vectors, k=10))


def test_handles_empty_index_or_queries(table):
    empty_df = table(VECTOR_SCHEMA, [])
    single_vector_df = table(VECTOR_SCHEMA, [(1, [1.0])])
    assert nearest_neighbours(build_index(empty_df), single_vector_df).count() == 0
    assert nearest_neighbours(build_index(single_vector_df), empty_df).count() == 0


def test_recall_on_sample_dataset(spark, table, sample_folder):
    vectors = dict(
        read_corpus_table(spark, sample_folder, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    ground_truth_df = table(
        NEIGHBOUR_SCHEMA,
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], k=10
        ),
    )
    assert (
        recall(queries.embedding_neighbours(spark, sample_folder), ground_truth_df)
        >= 0.9
    )
    assert recall(ground_truth_df.filter("rank > 5"), ground_truth_df) == 0.5
