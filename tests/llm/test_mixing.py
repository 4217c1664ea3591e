"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest

from keymend.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import row_multiset, executed_plan

WEIGHT_SCHEMA = "source string, weight double"


def make_source_documents(word_counts):
    """Generate ten-word documents that add up to the given word count for each source."""
    sources = [
        source for source, n_words in word_counts.items() for _ in range(n_words // 10)
    ]
    return [
        (doc_id, generate_text(doc_id, 10), None, source)
        for doc_id, source in enumerate(sources)
    ]


def test_assigns_weights_in_code_point_order_with_nulls_last(documents):
    docs_df = documents(
        [(1, "x", None, source) for source in ("b", None, "😀", "B", "Ａ", "b", "")]
    )
    expected = [
        ("", 5.0),
        ("B", 2.0),
        ("b", 1.0),
        ("Ａ", 5.0),
        ("😀", 2.0),
        (None, 1.0),
    ]
    assert row_multiset(assign_cyclic_weights(docs_df, (5, 2, 1))) == row_multiset(
        expected
    )


def test_redistributes_budget_until_no_source_exceeds_max_epochs(documents, table):
    # Of 2,115 words, "a" (1,175) and then "b" (957.5) exceed their caps; "c" and null split the remaining 1,115.
    docs_df = documents(
        make_source_documents({"a": 100, "b": 400, "c": 600, None: 300, "unlisted": 10})
    )
    plan_df = plan_mix(
        docs_df,
        table(WEIGHT_SCHEMA, [("a", 5), ("b", 2), ("c", 1), (None, 1)]),
        1.5,
        max_epochs=2,
    )
    totals_df = plan_df.groupBy("source", "source_size", "target").sum("taken")
    assert row_multiset(totals_df) == row_multiset(
        [
            ("a", 100, 200, 200),
            ("b", 400, 800, 800),
            ("c", 600, 557.5, 558),
            (None, 300, 557.5, 558),
            ("unlisted", 10, 0, 0),
        ]
    )
    assert row_multiset(plan_df.filter("source IS NULL").select("taken")) == {
        (20,): 25,
        (18,): 1,
        (10,): 4,
    }
    assert "Python" not in executed_plan(plan_df)


def test_mix_matches_planned_word_count_for_edge_case_rows(documents, table):
    rows = [(*row, None, "odd") for row in edge_case_documents()]
    plan_df = plan_mix(
        with_conflicting_columns(documents(rows)),
        table(WEIGHT_SCHEMA, [("odd", 1)]),
        2.5,
        max_epochs=3,
    )
    doc_sizes = [(row[0], len(tokenize_words(row[1]))) for row in rows]
    assert row_multiset(plan_df.select("doc_id", "size")) == row_multiset(doc_sizes)
    assert_columns_preserved(plan_df, replaced=["size"])

    mixed_rows = apply_mix_plan(plan_df).collect()
    assert sum(len(tokenize_words(row.text)) for row in mixed_rows) == int(
        2.5 * sum(size for _, size in doc_sizes) + 0.5
    )
    [truncated_row] = [row for row in mixed_rows if row.cut]
    assert truncated_row.epoch == 2 and any(
        text and text.startswith(truncated_row.text + " ") for _, text, *_ in rows
    )
    assert Counter(row.doc_id for row in mixed_rows if row.epoch == 1) == Counter(
        doc_id for doc_id, size in doc_sizes if size
    )


def test_sampling_order_depends_on_seed_but_not_partitioning(documents, table):
    docs_df = documents(make_source_documents({"a": 3000}))
    weights_df = table(WEIGHT_SCHEMA, [("a", 1)])
    baseline = row_multiset(plan_mix(docs_df, weights_df, 0.5))
    assert baseline == row_multiset(plan_mix(docs_df.repartition(7), weights_df, 0.5))
    assert baseline != row_multiset(plan_mix(docs_df, weights_df, 0.5, seed=1))


@pytest.mark.parametrize("volume", [0.3, 1.0, 1.7])
def test_plan_matches_sequential_scan_of_each_source_in_key_order(spark, table, volume):
    # Each key range holds several documents, some of them blank, and every row is duplicated.
    docs_df = spark.range(30_000).selectExpr(
        "id div 2 AS doc_id",
        "repeat('w ', doc_id % 7) AS text",
        "if(doc_id % 5 = 0, 'a', 'b') AS source",
    )
    plan_df = plan_mix(
        docs_df, table(WEIGHT_SCHEMA, [("a", 1), ("b", 1)]), volume, max_epochs=2
    )
    rows = plan_df.selectExpr("*", "xxhash64(0, doc_id, text) AS key").collect()
    actual, expected = Counter(), Counter()
    for source in "ab":
        sorted_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.key
        )
        remaining_words = int(sorted_rows[0].target + 0.5)
        for row in sorted_rows * 2:
            expected[row.doc_id] += min(row.size, remaining_words)
            remaining_words -= min(row.size, remaining_words)
    for row in rows:
        actual[row.doc_id] += row.taken
    assert len(rows) == 30_000 and actual == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, " ", None, None)]])
def test_input_without_words_produces_empty_mix(documents, rows):
    plan_df = plan_mix(
        documents(rows), assign_cyclic_weights(documents(rows), [1]), 1.5, max_epochs=2
    )
    assert row_multiset(plan_df.select("target", "taken")) == row_multiset(
        [(0, 0)] * len(rows)
    )
    assert apply_mix_plan(plan_df).count() == 0
