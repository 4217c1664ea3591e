"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keymend.llm.divide_skip import divide_skip
from keymend.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
    find_similar_pairs,
)
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import row_multiset


def shingles(text, width=5):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def links(shingle_sets, percent=80):
    """Return index pairs of non-empty sets whose Jaccard similarity is at least ``percent`` / 100."""
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]


def expected_classes(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j in links(shingle_sets):
        for index in (merged := clusters[i] | clusters[j]):
            clusters[index] = merged
    cluster_doc_ids = [
        [rows[index][0] for index in cluster if rows[index][0] is not None]
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set), min(member_ids, default=None))
        for (doc_id, _), shingle_set, member_ids in zip(
            rows, shingle_sets, cluster_doc_ids
        )
    ]


def generate_near_duplicates(seed):
    """Generate groups of successively edited texts near the similarity threshold, some with a shared prefix."""
    rng, texts = random.Random(seed), []
    for group_id, group_size in enumerate([70, 25, 6, 2, 2, 1, 1]):
        variants = [
            (
                generate_text("opening", 25 * (group_id % 2))
                + " "
                + generate_text(group_id, 90)
            ).split()
        ]
        for index in range(group_size - 1):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["edit", f"edit{index}"])
            variants.append(words[: len(words) - rng.choice([0, 0, 0, 9])])
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 30), min_size=1).map(sorted), st.integers(1, 4)
        ),
        max_size=25,
    ),
    st.integers(1, 30),
)
@settings(deadline=None, max_examples=300)
def test_divide_skip_matches_brute_force_counting(posting_lists, min_overlap):
    overlaps = Counter(
        doc_id for doc_ids, weight in posting_lists for doc_id in doc_ids * weight
    )
    expected = [
        doc_id
        for doc_id in sorted(overlaps)
        if overlaps[doc_id] >= min_overlap + doc_id % 3
    ]
    assert (
        list(
            divide_skip(
                posting_lists, min_overlap, lambda doc_id: min_overlap + doc_id % 3
            )
        )
        == expected
    )


@pytest.mark.parametrize(("seed", "block_size"), [(1, 128), (2, 6)])
def test_near_duplicate_clusters_match_brute_force(documents, seed, block_size):
    rows = generate_near_duplicates(seed)
    assert row_multiset(
        find_near_duplicate_clusters(documents(rows), block_size=block_size)
    ) == row_multiset(expected_classes(rows))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(documents):
    rows = generate_near_duplicates(3)
    shingle_sets = [shingles(text, width=3) for _, text in rows]
    representative_ids = [
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    ]
    pairs_df, membership_df = find_similar_pairs(
        documents(rows), threshold=0.7, width=3, block_size=20
    )
    assert row_multiset(pairs_df) == row_multiset(
        (i, j)
        for i, j in links(shingle_sets, percent=70)
        if (representative_ids[i], representative_ids[j]) == (i, j)
    )
    assert row_multiset(membership_df) == row_multiset(enumerate(representative_ids))


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(documents):
    words = [f"u{index}" for index in range(14)]
    boundary_rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
    ]
    rows = [
        *edge_case_documents(),
        *boundary_rows,
        (4, "a b"),
        (None, " A\tB "),
        (5, "a b c"),
        (6, "É"),
        (7, "é"),
    ]
    docs_df = with_conflicting_columns(documents(rows))
    expected = expected_classes(rows)
    assert {(2, 8, 1), (3, 7, 3), (None, 1, 4), (1001, 0, 1001)} <= set(expected)
    assert row_multiset(find_near_duplicate_clusters(docs_df)) == row_multiset(expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representative_rows = {
        row
        for row, (doc_id, _, representative_id) in zip(rows, expected)
        if doc_id == representative_id
    }
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        representative_rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_shingles(documents, rows):
    assert row_multiset(find_near_duplicate_clusters(documents(rows))) == row_multiset(
        expected_classes(rows)
    )
