"""Tests for the corpus queries on the sample dataset, checked against reference SQL or invariants."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keymend.llm import expected_sql, queries
from tests.llm.corpus import tokenize_words
from tests.support import row_multiset


@pytest.fixture(scope="module")
def sample(sample_folder):
    return pq.read_table(f"{sample_folder}/documents.parquet")


def run_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, expected_sql.EXACT_DUPLICATES),
        (queries.near_copies, expected_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_detection_matches_reference_sql(
    spark, sample_folder, sample, query, sql
):
    actual = query(spark, sample_folder).toArrow()
    expected = run_sql(sql, documents=sample)
    assert actual.column_names == expected.column_names
    assert row_multiset(actual) == row_multiset(expected)


def test_unigram_scores_match_sql_and_trigrams_score_higher_on_held_out_text(
    spark, sample_folder, sample
):
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in sample["doc_id"].to_pylist()
    ]
    folds = pa.table({"doc_id": sample["doc_id"], "held_out": held_out_mask})
    expected = run_sql(
        expected_sql.UNIGRAM_SCORES, documents=sample, folds=folds
    ).sort_by("doc_id")
    actual = queries.document_scores(spark, sample_folder).toArrow().sort_by("doc_id")
    assert actual.column_names == [*expected.column_names, "score"]
    assert row_multiset(actual.drop(["base_score", "score"])) == row_multiset(
        expected.drop("base_score")
    )
    assert actual["base_score"].to_pylist() == pytest.approx(
        expected["base_score"].to_pylist(), rel=1e-9
    )
    held_out_scores = actual.filter(held_out_mask).to_pandas()
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.8


def test_source_mix_meets_each_target_word_count(spark, sample_folder, sample):
    documents_by_id = {row["doc_id"]: row for row in sample.to_pylist()}
    word_counts = Counter()
    targets = {}
    plan_rows = queries.source_mix(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in plan_rows) == sorted(documents_by_id)
    for row in plan_rows:
        document = documents_by_id[row.doc_id]
        assert (
            row.size == len(tokenize_words(document["text"]))
            and 0 <= row.taken <= 2 * row.size
        )
        assert row.target <= 2 * row.source_size
        word_counts[document["source"]] += row.taken
        targets[document["source"]] = row.target
    assert word_counts == pytest.approx(targets, abs=0.5)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan_rows)
    )


def test_line_dedup_removes_all_duplicates_and_keeps_most_distinct_lines(
    spark, sample_folder, sample
):
    deduplicated = queries.deduplicated_lines(spark, sample_folder).toArrow()
    counts_before, counts_after = (
        Counter(
            line
            for text in arrow_table["text"].to_pylist()
            for line in (text or "").split("\n")
            if line.strip()
        )
        for arrow_table in (sample, deduplicated)
    )
    assert deduplicated.num_rows == sample.num_rows and set(counts_after.values()) == {
        1
    }
    assert set(counts_after) <= set(counts_before) and len(counts_after) > 0.97 * len(
        counts_before
    )
    assert (
        sum(deduplicated["n_removed"].to_pylist())
        == counts_before.total() - counts_after.total()
    )
