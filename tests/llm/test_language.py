"""Tests for language identification."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keymend.llm import queries
from keymend.llm.convnet import (
    PADDING_ID,
    WINDOW_SIZE,
    ByteConvNet,
    split_into_windows,
    fit,
)
from keymend.llm.frames import read_corpus_table
from keymend.llm.language import identify_languages, train_identifier
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import row_multiset, executed_plan, make_table

# Three synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "open": ("ka", "to", "mi"),
    "closed": ("ak", "ot", "im"),
    "greek": ("λα", "μο", "τι"),
}


def generate_language_sample(language, n_words, seed=0):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


LABELLED_ROWS = [
    (n, generate_language_sample(language, 80, n), language)
    for language in SYLLABLES
    for n in range(30)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (1, None, "void"),
        (2, "123", "digits"),
        (3, generate_language_sample("open", 9), None),
    ]
    return train_identifier(
        make_table(spark, DOCUMENT_SCHEMA, LABELLED_ROWS + invalid_rows), steps=100
    )


def test_windows_cover_each_byte_once_without_crossing_document_boundaries():
    texts = ["ignored", "a" * WINDOW_SIZE, None, "", "é" * 200, "b"]
    windows, text_indices = split_into_windows(pa.array(texts)[1:], width=5)
    assert windows.shape == (6, WINDOW_SIZE + 4) and set(windows[0]) == {
        ord("a"),
        PADDING_ID,
    }
    for index, text in enumerate(texts[1:]):
        byte_ids = windows[text_indices == index, :WINDOW_SIZE].ravel()
        assert bytes(byte_ids[byte_ids != PADDING_ID].tolist()) == (text or "").encode()


def test_gradients_match_finite_differences():
    windows, _ = split_into_windows(
        pa.array([generate_language_sample(language, 12) for language in SYLLABLES]),
        width=3,
    )
    labels = np.arange(len(windows)) % 3
    network = ByteConvNet(
        *(param.astype(float) for param in fit(windows, labels, (2, 3), 2, steps=1))
    )

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[np.arange(len(labels)), labels]
        ).mean()

    for param, gradient in zip(network, network.gradients(windows, labels)):
        perturbation = np.random.default_rng(0).normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_language_from_full_text(documents, identifier):
    mixed_text = (
        generate_language_sample("open", 3000, 99)
        + " "
        + generate_language_sample("closed", 7000, 99)
    )
    rows = [
        (1, generate_language_sample("open", 30, 99), "greek"),
        (2, generate_language_sample("greek", 3, 99)),
        (3, mixed_text),
    ]
    predictions_df = identify_languages(documents(rows), identifier)
    open_row, greek_row, mixed_row = predictions_df.orderBy("doc_id").collect()
    assert (open_row.lang_pred, greek_row.lang_pred, mixed_row.lang_pred) == (
        "open",
        "greek",
        "closed",
    )
    assert open_row.score > 0.95 and mixed_row.score == pytest.approx(0.7, abs=0.03)
    plan = executed_plan(predictions_df.filter("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows(documents, identifier):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 ?! 😀"),
        (None, "λαμο τιλα"),
        (4, "λαμο"),
        (4, "λαμο"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(rows)), identifier
    )
    expected = [(doc_id, "und", False) for doc_id in (1, 2, 3)] + [
        (doc_id, "greek", True) for doc_id in (None, 4, 4)
    ]
    assert row_multiset(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == row_multiset(expected)
    assert_columns_preserved(predictions_df, replaced=["score"])
    assert identifier.languages == sorted(SYLLABLES)
    assert identify_languages(documents([]), identifier).count() == 0


def test_predicts_undetermined_without_training_labels(documents):
    predictions_df = identify_languages(
        documents([(1, "word")]), train_identifier(documents([]))
    )
    assert row_multiset(predictions_df.select("lang_pred", "score")) == row_multiset(
        [("und", 0)]
    )


def test_capped_training_sample_is_deterministic_and_includes_rare_language(documents):
    docs_df = documents(LABELLED_ROWS[:61])
    model, repartitioned_model = (
        train_identifier(df, max_windows=30, steps=3)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert model.languages == sorted(SYLLABLES)
    assert all(
        np.array_equal(*pair)
        for pair in zip(model.network, repartitioned_model.network)
    )


def test_held_out_accuracy(spark, sample_folder):
    predictions_df = queries.document_languages(spark, sample_folder).filter("held_out")
    labelled_df = predictions_df.join(
        read_corpus_table(spark, sample_folder, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
