"""Tests for the corpus pipeline, covering per-stage edge cases and end-to-end runs."""

import pytest

import corpus_pipeline
from keymend.llm import bpe, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import row_multiset

STAGES = dict(corpus_pipeline.PIPELINE_STAGES)


def add_labels(rows):
    """Add a fixed language and source (each null in some rows) and the character count."""
    return [
        (
            doc_id,
            text,
            "xx" if index % 3 else None,
            "web" if index % 4 else None,
            len(text or ""),
        )
        for index, (doc_id, text) in enumerate(rows)
    ]


EDGE_CASE_ROWS = add_labels(edge_case_documents())
DUPLICATE_IDS = [-5, None, None, 1101, 1101]


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("language_id", [1003, 1004, 1006, 1007, 1100, 1100]),
        ("exact_dedup", [1000, *range(1002, 1008), 1100]),
        ("jaccard_join", [*range(1000, 1004), *range(1005, 1008), 1100]),
    ],
)
def test_filter_stage_keeps_expected_edge_case_rows_unchanged(
    spark, documents, stage, staying
):
    docs_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    filtered = STAGES[stage](spark, docs_df, "").toArrow()
    assert filtered.column_names == docs_df.columns and not row_multiset(
        filtered
    ) - row_multiset(docs_df)
    assert row_multiset(filtered.select(["doc_id"])) == row_multiset(
        zip(staying + DUPLICATE_IDS)
    )


def test_mix_stage_preserves_schema_and_updates_lengths_for_edge_case_rows(
    spark, documents
):
    docs_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    mixed_df = STAGES["source_mix"](spark, docs_df, "")
    assert mixed_df.dtypes == docs_df.dtypes
    rows = mixed_df.collect()
    assert all(
        row.n_chars == len(row.text) and row[5:] == ("mine",) * len(CONFLICTING_COLUMNS)
        for row in rows
    )
    input_word_count = sum(len(tokenize_words(row[1])) for row in EDGE_CASE_ROWS)
    assert sum(len(tokenize_words(row.text)) for row in rows) == pytest.approx(
        1.5 * input_word_count, abs=1
    )


def test_bpe_stage_encodes_all_edge_case_rows(spark, documents):
    encoded_df = STAGES["byte_bpe"](
        spark, with_conflicting_columns(documents(EDGE_CASE_ROWS)), ""
    )
    assert row_multiset(
        encoded_df.selectExpr("doc_id", "n_tokens > 0")
    ) == row_multiset((row[0], bool(row[1])) for row in EDGE_CASE_ROWS)
    assert_columns_preserved(encoded_df)


def test_each_stage_consumes_previous_stage_output(spark, documents, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(12)}
    rows_to_drop = [
        (20, "1234 5678"),
        (21, clean_texts[0].replace(" ", "\n ")),
        (22, clean_texts[1] + " and a little more"),
    ]
    documents(add_labels([*clean_texts.items(), *rows_to_drop])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), queries.read_vocabulary()
    ).collect()
    assert {row.doc_id for row in rows} == set(clean_texts)
    assert all(clean_texts[row.doc_id].startswith(row.decoded.decode()) for row in rows)
    assert sum(len(row.decoded.split()) for row in rows) == 1.5 * 12 * 200


def test_handles_empty_input(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
