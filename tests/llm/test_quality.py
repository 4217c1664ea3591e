"""Tests for perplexity scoring against a reference Kneser-Ney model, and for quality classification."""

from collections import Counter, defaultdict
from math import exp, log
from statistics import mean

import pytest

from keymend.llm import ngram_shards, quality, queries
from keymend.llm.frames import read_corpus_table
from keymend.llm.kneser_ney import DEFAULT_DISCOUNTS, train_kneser_ney
from keymend.llm.quality import add_perplexity, classify_quality, train_quality_model
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import row_multiset

BEGIN, END = " begin", " end"


def ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + tokenize_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(dict)
        self.discounts = {}
        adjusted_counts = {}
        for size in range(order, 0, -1):
            raw_counts = Counter(
                ngram for text in texts for ngram in ngrams(text, size)
            )
            continuation_counts = Counter(ngram[1:] for ngram in adjusted_counts)
            adjusted_counts = {
                ngram: (
                    raw_counts[ngram]
                    if size == order or ngram[0] == BEGIN
                    else continuation_counts[ngram]
                )
                for ngram in raw_counts
            }
            for ngram, count in adjusted_counts.items():
                self.successors[ngram[:-1]][ngram[-1]] = count
            n = Counter(adjusted_counts.values())
            self.discounts[size] = [0, *DEFAULT_DISCOUNTS]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                self.discounts[size] = [
                    0,
                    *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
                ]
        self.masses = {}
        for context, successor_counts in self.successors.items():
            backoff_mass = sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in successor_counts.values()
            )
            self.masses[context] = sum(successor_counts.values()), backoff_mass

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.successors[()]) + 1)
        total, backoff_mass = self.masses.get(ngram[:-1], (1, 1))
        count = self.successors[ngram[:-1]].get(ngram[-1], 0)
        discount = self.discounts[len(ngram)][min(count, 3)]
        return (count - discount + backoff_mass * self.probability(ngram[1:])) / total

    def perplexity(self, text):
        return exp(
            -mean(log(self.probability(ngram)) for ngram in ngrams(text, self.order))
        )


TRUSTED_TEXTS = [generate_text(seed, seed % 70, vocabulary=2000) for seed in range(120)]


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceModel(TRUSTED_TEXTS, order=3)
    words = [*reference_model.successors[()], "new"]
    for context in [(BEGIN, BEGIN), (BEGIN, "w1"), ("w1", "w7"), ("new", "w1")]:
        assert sum(
            reference_model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("trusted", "order", "hot_ngrams"),
    [(TRUSTED_TEXTS, 3, 50), (["a b a b c", None], 4, 0), ([], 2, 9)],
)
def test_perplexity_matches_reference_model(documents, trusted, order, hot_ngrams):
    rows = [
        *edge_case_documents(),
        (1, "a b c a b"),
        *[(n, generate_text(n, 20, vocabulary=2000)) for n in range(110, 130)],
    ]
    model = train_kneser_ney(documents(list(enumerate(trusted))), order)
    reference_model = ReferenceModel(trusted, order)
    scored_df = add_perplexity(
        with_conflicting_columns(documents(rows)), model, hot_ngrams
    )
    assert_columns_preserved(scored_df)
    assert scored_df.count() == len(rows)
    for row in scored_df.collect():
        assert row.n_tokens == len(tokenize_words(row.text)) + 1
        assert row.perplexity == pytest.approx(
            reference_model.perplexity(row.text), rel=1e-6
        )


def test_perplexity_is_independent_of_sharding(documents, monkeypatch):
    trusted_texts = [
        f"{text} of the w{n} of the" for n, text in enumerate(TRUSTED_TEXTS)
    ]
    docs_df = documents(
        [
            (n, f"{generate_text(n, 90, vocabulary=2000)} of the")
            for n in range(100, 140)
        ]
    )
    baseline = row_multiset(
        add_perplexity(
            docs_df, train_kneser_ney(documents(list(enumerate(trusted_texts))))
        )
    )

    monkeypatch.setattr(ngram_shards, "RANKED_WORDS", 20)
    monkeypatch.setattr(ngram_shards, "SHARD_BYTES", 800)
    monkeypatch.setattr(quality, "SHARD_BYTES", 500)
    monkeypatch.setattr(quality, "PART_BYTES", 100)
    sharded_df = add_perplexity(
        docs_df,
        train_kneser_ney(documents(list(enumerate(trusted_texts)))),
        hot_ngrams=5,
    )
    assert row_multiset(sharded_df) == baseline
    reference_model = ReferenceModel(trusted_texts, order=3)
    for row in sharded_df.collect():
        assert row.perplexity == pytest.approx(
            reference_model.perplexity(row.text), rel=1e-6
        )


def test_quality_query_trains_on_all_trusted_documents(spark, tmp_path):
    docs_df = spark.range(4600).selectExpr(
        "id AS doc_id", "concat('a word', id) AS text", "'en' AS lang"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs_df.selectExpr(
        "doc_id", "int(doc_id < 4500) AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    reference_model = ReferenceModel([f"a word{n}" for n in range(4500)], order=3)
    actual = dict(
        queries.document_quality(spark, str(tmp_path))
        .select("doc_id", "perplexity")
        .collect()
    )
    assert actual == pytest.approx(
        {n: reference_model.perplexity(f"a word{n}") for n in range(4600)}, rel=1e-6
    )


def test_max_documents_caps_trusted_training_sample(documents, table):
    docs_df = documents([(n, f"word{n}") for n in range(20)])
    trusted_ids_df = table("doc_id long", [(n // 2,) for n in range(18)])
    model = train_quality_model(docs_df, trusted_ids_df, order=2, max_documents=5)
    sorted_rows = add_perplexity(docs_df, model).orderBy("perplexity").collect()
    assert all(row.doc_id < 9 for row in sorted_rows[:5])
    assert (
        sorted_rows[4].perplexity
        < sorted_rows[5].perplexity
        == sorted_rows[-1].perplexity
    )
    assert classify_quality(add_perplexity(documents([]), model)).count() == 0


def test_computes_perplexity_thresholds_per_language(table):
    evenly_spaced_rows = [
        (lang, 9, scale * rank)
        for lang, scale in (("a", 1.0), (None, 100.0))
        for rank in range(1, 12)
    ]
    rows = [
        *evenly_spaced_rows,
        *[("tied", 9, 7.0)] * 3,
        ("a", 1, 5.0),
        ("wordless", 1, 5.0),
    ]
    scored_df = with_conflicting_columns(
        table("lang string, n_tokens long, perplexity double", rows)
    )
    classified_df = classify_quality(scored_df, lower=0.1, upper=0.8)
    expected = [1 <= index % 11 <= 8 for index in range(22)] + [True] * 3 + [False] * 2
    assert row_multiset(
        classified_df.select("lang", "n_tokens", "perplexity", "kept")
    ) == row_multiset((*row, is_kept) for row, is_kept in zip(rows, expected))
    assert_columns_preserved(classified_df, replaced=["kept"])


def test_low_quality_documents_have_lower_retention_rate(spark, sample_folder):
    classified_df = queries.document_quality(spark, sample_folder)
    labelled_df = classified_df.join(
        read_corpus_table(spark, sample_folder, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.9 and retention_rates[0] < retention_rates[1] - 0.2
