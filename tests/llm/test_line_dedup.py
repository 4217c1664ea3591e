"""Tests for line deduplication, checked against brute-force pairwise edit distances."""

import random

import pytest
from pyspark.sql.functions import col, least, levenshtein, lit, when

from keymend.llm.banded_distance import banded_distance
from keymend.llm.line_dedup import remove_duplicate_lines
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset, executed_plan

ALPHABET = "abé😀"


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randrange(2) :]
        )
    return text


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def reference_deduplicate_lines(texts, max_edits, min_length):
    def is_duplicate(line, seen_line):
        is_candidate = (
            min(len(line), len(seen_line)) >= min_length
            and abs(len(line) - len(seen_line)) <= max_edits
        )
        return line == seen_line or (
            is_candidate and distance(line, seen_line) <= max_edits
        )

    seen_lines = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line or not any(
                is_duplicate(line, seen_line) for seen_line in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(line)
        yield "\n".join(retained_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein_up_to_max_edits(table, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 3, 10, 150])))
        for _ in range(500)
    ]
    rows = [
        (text, apply_random_edits(rng, text, rng.randrange(3 * max_edits + 3)))
        for text in texts
    ]
    left, right = col("left"), col("right")
    expected = when(
        left.isNotNull(), least(levenshtein(left, right), lit(max_edits + 1))
    )
    pairs_df = table("left string, right string", [*rows, (None, "a")])
    assert (
        pairs_df.filter(
            ~banded_distance(left, right, max_edits).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize("max_edits", [0, 2, 3])
def test_line_dedup_matches_brute_force(documents, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices(ALPHABET, k=rng.randint(2, 22))) for _ in range(150)]
    lines += [
        apply_random_edits(rng, line, rng.randint(1, max_edits + 2)) for line in lines
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    deduplicated_df = remove_duplicate_lines(
        documents(list(enumerate(texts))), max_edits, min_length=8
    )
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        enumerate(reference_deduplicate_lines(texts, max_edits, 8))
    )
    assert "Python" not in executed_plan(deduplicated_df)


def test_removes_only_near_duplicates_when_many_lines_share_a_segment(documents):
    rng = random.Random(0)
    suffixes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(700)
    ]
    rows = [
        (doc_id, f"{'Posted in the made-up forum by user':40}{suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    near_duplicates = [(1000 + doc_id, text[:-1] + "?") for doc_id, text in rows[:10]]
    deduplicated_df = remove_duplicate_lines(documents(rows + near_duplicates))
    assert row_multiset(
        deduplicated_df.filter("n_removed > 0").select("doc_id")
    ) == row_multiset((doc_id,) for doc_id, _ in near_duplicates)


def test_handles_edge_case_rows(documents):
    long_text = generate_text("long", 20_000)
    cases = [
        ((None, "shared\nmine"), ("mine", 2, 1)),
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 1, 0)),
        (
            (3, "shared\n\n \nshares\n\n \nshared\n"),
            ("shared\n\n \nshares\n\n \n", 8, 1),
        ),
        *[((4, "twice\ntwice"), ("twice", 2, 1))] * 2,
        ((4, "shared"), ("", 1, 1)),
        ((5, long_text), (long_text, 1, 0)),
        ((6, f"<{long_text}>"), ("", 1, 1)),
        ((7, f"(({long_text})"), (f"(({long_text})", 1, 0)),
    ]
    deduplicated_df = remove_duplicate_lines(
        with_conflicting_columns(documents([row for row, _ in cases]))
    )
    expected = [(row[0], *result) for row, result in cases]
    assert row_multiset(
        deduplicated_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == row_multiset(expected)
    assert_columns_preserved(deduplicated_df)


def test_handles_empty_input(documents):
    assert remove_duplicate_lines(documents([])).count() == 0
