"""Tests for exact deduplication."""

import pytest
from pyspark.sql.functions import length, lower

from keymend.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.support import row_multiset

LONG_TEXT = "word " * 100_000
ROWS = [
    *[(7, "a b"), (3, "a \t\n b"), (5, "a\x0bb"), (4, "a b "), (6, "A b"), (8, "a b")],
    *[(10, None), (9, ""), (11, "\n"), (12, "  ")],
    *[(None, "a b"), (None, "only"), (13, "twice"), (13, "twice"), (13, "other")],
    *[(14, LONG_TEXT + "x"), (15, LONG_TEXT + "y"), (16, LONG_TEXT + " x")],
]
EXPECTED_ROWS = [
    *[
        (7, 3, 4, False),
        (3, 3, 4, True),
        (5, 3, 4, False),
        (4, 4, 1, True),
        (6, 6, 1, True),
        (8, 8, 1, True),
    ],
    *[(10, 9, 2, False), (9, 9, 2, True), (11, 11, 2, True), (12, 11, 2, False)],
    *[
        (None, 3, 4, False),
        (None, None, 1, True),
        (13, 13, 2, True),
        (13, 13, 2, True),
        (13, 13, 1, True),
    ],
    *[(14, 14, 2, True), (15, 15, 1, True), (16, 14, 2, False)],
]

# Using F.length as the fingerprint forces collisions between all texts of the same length.
parametrize_fingerprints = pytest.mark.parametrize(
    "fingerprint", [md5_bytes, length], ids=["md5", "colliding"]
)


@parametrize_fingerprints
def test_flags_duplicates_by_byte_comparison(documents, fingerprint):
    flagged_df = find_exact_duplicates(
        with_conflicting_columns(documents(ROWS)), fingerprint=fingerprint
    )
    assert row_multiset(
        flagged_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == row_multiset(EXPECTED_ROWS)
    assert_columns_preserved(flagged_df, replaced=["kept"])


@parametrize_fingerprints
def test_keeps_one_unmodified_row_per_duplicate_group(documents, fingerprint):
    docs_df = with_conflicting_columns(documents(ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df, fingerprint=fingerprint)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        {row for row, expected in zip(ROWS, EXPECTED_ROWS) if expected[-1]}
    )


def test_deduplicates_on_custom_content_expression(documents):
    deduplicated_df = drop_exact_duplicates(
        documents([(1, "A"), (2, "a"), (3, "a ")]), content=lower("text")
    )
    assert row_multiset(deduplicated_df.select("doc_id")) == row_multiset([(1,), (3,)])


def test_handles_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).count()
        == drop_exact_duplicates(documents([])).count()
        == 0
    )
