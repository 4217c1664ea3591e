"""Tests for similarity joins against a brute-force baseline, with and without bucket splitting."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import count_if

from keymend.operators import blocking, edit_distance, set_similarity
from tests.support import row_multiset, executed_plan


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.fixture
def comparisons(monkeypatch):
    """Record the total number of candidate pairs before and after each bucket split."""
    pair_counts = []

    def count_candidate_pairs(df):
        bucket_pairs_df = df.groupBy("bucket").agg(
            count_if("probes") * count_if("indexed")
        )
        return sum(num_pairs for _, num_pairs in bucket_pairs_df.collect())

    def split_and_record(df, *args):
        split_df = blocking.split_crowded_buckets(df, *args)
        pair_counts.extend([count_candidate_pairs(df), count_candidate_pairs(split_df)])
        return split_df

    for module in (edit_distance, set_similarity):
        monkeypatch.setattr(module, "split_crowded_buckets", split_and_record)
    return pair_counts


def assert_finds_similar_texts(
    table, probe_rows, reference_rows, max_edits, pairs_per_row
):
    schema = "block int, text string"
    matches_df = edit_distance.find_fuzzy_matches(
        table(schema, probe_rows),
        table(schema, reference_rows),
        "text",
        max_edits,
        "block",
        pairs_per_row,
    )
    expected = [
        (probe_block, a, b, distance)
        for probe_block, a in probe_rows
        for reference_block, b in reference_rows
        if probe_block == reference_block
        and (distance := levenshtein(a, b)) <= max_edits
    ]
    assert expected and row_multiset(matches_df) == row_multiset(expected)


def assert_finds_similar_sets(table, sets, threshold, pairs_per_row):
    sets_df = table(
        "id int, elements array<int>", [(n, list(s)) for n, s in enumerate(sets)]
    )
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]
    assert expected and row_multiset(
        set_similarity.find_similar_sets(sets_df, threshold, pairs_per_row)
    ) == row_multiset(expected)


@pytest.mark.parametrize("max_screened", [0, edit_distance.MAX_SCREENED_TEXTS])
@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_fuzzy_matching_handles_short_and_multibyte_strings(
    table, monkeypatch, max_edits, max_screened
):
    monkeypatch.setattr(edit_distance, "MAX_SCREENED_TEXTS", max_screened)
    rng = random.Random(max_edits)

    def generate_rows():
        texts = (
            "".join(rng.choices("ab\U0001d538", k=rng.randrange(9))) for _ in range(120)
        )
        return {(rng.randrange(2), text) for text in texts}

    assert_finds_similar_texts(
        table, generate_rows(), generate_rows(), max_edits, blocking.PAIRS_PER_ROW
    )


def test_small_blocks_are_not_exploded_by_segment(table):
    probe_df, reference_df = (
        table("block int, text string", [(1, text)])
        for text in ("elmstret", "elmstreet")
    )
    matches_df = edit_distance.find_fuzzy_matches(
        probe_df, reference_df, "text", 2, "block"
    )
    assert "Generate" not in executed_plan(matches_df)
    assert row_multiset(matches_df) == row_multiset([(1, "elmstret", "elmstreet", 1)])


def test_only_large_blocks_are_bucketed_and_nulls_and_duplicates_add_no_matches(
    table, monkeypatch, comparisons
):
    monkeypatch.setattr(edit_distance, "MAX_SCREENED_TEXTS", 8)

    def make_input(text, small_block_text):
        rows = [
            (block, value) for block in (None, 1, 2, 2) for value in (None, text, text)
        ]
        return table("block int, text string", [*rows, (1, small_block_text)])

    matches_df = edit_distance.find_fuzzy_matches(
        make_input("abcxeyghi", ""), make_input("abcdefghi", "a"), "text", 2, "block"
    )
    assert row_multiset(matches_df) == row_multiset(
        [(1, "", "a", 1), *[(block, "abcxeyghi", "abcdefghi", 2) for block in (1, 2)]]
    )
    # Block 2 has four copies of its string on each side, and the two strings share two segments.
    assert comparisons == [32, 32]


def test_reference_columns_are_passed_through_in_small_and_large_blocks(
    table, monkeypatch
):
    monkeypatch.setattr(edit_distance, "MAX_SCREENED_TEXTS", 2)
    probe_df = table("block int, text string", [(1, "elm"), (2, "elm")])
    reference_df = table(
        "block int, text string, id int",
        [(1, "elms", 7), (2, "elms", 8), (2, "helm", None)],
    )
    matches_df = edit_distance.find_fuzzy_matches(
        probe_df, reference_df, "text", 1, "block", carry="id"
    )
    expected = [
        (1, "elm", "elms", 1, 7),
        (2, "elm", "elms", 1, 8),
        (2, "elm", "helm", 1, None),
    ]
    assert row_multiset(matches_df) == row_multiset(expected)


def test_bucket_splitting_preserves_matches_for_strings_with_common_suffix(
    table, comparisons
):
    rng = random.Random(0)
    reference_texts = [
        "".join(rng.choices("abcdefghijklmnop", k=9)) + "crescent" for _ in range(150)
    ]

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text))
            text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
        return text

    probe_rows = {(0, add_typos(text)) for text in reference_texts}
    assert_finds_similar_texts(
        table, probe_rows, {(0, text) for text in reference_texts}, 2, pairs_per_row=0.1
    )
    pairs_before, pairs_after = comparisons
    assert pairs_after < pairs_before / 2


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_finds_similar_sets_of_varying_sizes(table, threshold):
    rng = random.Random(threshold)
    sets = [set(rng.sample(range(12), rng.randrange(12))) for _ in range(150)]
    assert_finds_similar_sets(table, sets, threshold, blocking.PAIRS_PER_ROW)


def test_set_similarity_handles_repeating_decimal_threshold(table):
    sets_df = table(
        "id int, elements array<int>", [(1, list(range(2000))), (2, list(range(3000)))]
    )
    assert row_multiset(
        set_similarity.find_similar_sets(sets_df, 2 / 3)
    ) == row_multiset([(1, 2, 2000, 2 / 3)])


def test_bucket_splitting_preserves_matches_for_sets_with_small_vocabulary(
    table, comparisons
):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(40), rng.choice([1, 2, 7, 8, 9, 10]))) for _ in range(700)
    ]
    sets += [elements ^ {rng.randrange(40)} for elements in sets[:100]]
    assert_finds_similar_sets(table, sets, 0.7, pairs_per_row=2)
    pairs_before, pairs_after = comparisons
    assert pairs_after < pairs_before / 2


def test_bucket_splitting_terminates_for_identical_sets(table, comparisons):
    assert_finds_similar_sets(table, [set(range(20))] * 40, 0.8, pairs_per_row=2)
    pairs_before, pairs_after = comparisons
    assert pairs_after == pairs_before
