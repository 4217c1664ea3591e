"""Tests for the compact encodings, and for trie model scoring against a count-based reference."""

from bisect import bisect_left
from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keymend.llm.elias_fano import EliasFano, PackedInts
from keymend.llm.packing import RecordLayout
from keymend.llm.trie import TrieLevel, Trie, write_trie
from keymend.llm.trie_model import SCORE_STEP, score_documents, train_model
from tests.llm.corpus import (
    assert_columns_preserved,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import row_multiset

NUMBERS = st.one_of(
    st.integers(0, 40), st.integers(0, 20_000), st.integers(0, 2**63 - 1)
)
BEGIN, END = " begin", " end"


def trigrams(text):
    tokens = [BEGIN, BEGIN, *tokenize_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in trigrams(text)
            for start in range(3)
        ]
        self.counts = Counter(ngrams)
        self.totals = Counter(ngram[:-1] for ngram in ngrams)
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def probability(self, ngram):
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.5) / (total + 0.5 * (len(self.words) + 1))
        prior = 4 * (1 + total) ** 0.75
        return (count + prior * self.probability(ngram[1:])) / (total + prior)


@given(st.lists(NUMBERS, min_size=1).map(sorted), st.lists(NUMBERS))
@settings(deadline=None, max_examples=300)
def test_elias_fano_round_trip_and_successor_lookup(values, extra_queries):
    sequence = EliasFano(EliasFano.encode(np.array(values)))
    queries = values + extra_queries
    assert sequence[np.arange(len(values))].tolist() == values
    indices, found = sequence.successor(np.array(queries))
    assert list(zip(indices, found)) == [
        (bisect_left(values, value), value in values) for value in queries
    ]


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 256 * 10_000, 10_000))
    assert 8 * len(EliasFano.encode(values)) < (2 + 8 + 0.1) * len(values)


@given(st.lists(st.integers(-(2**54), 2**54)))
def test_packed_integers_round_trip(values):
    packed = PackedInts(PackedInts.encode(np.array(values, np.int64)))
    assert packed[np.arange(len(values))].tolist() == values


@given(
    st.lists(st.tuples(st.integers(0, 2**64 - 1) | st.integers(0, 2), NUMBERS)),
    st.integers(1, 300),
    st.booleans(),
)
@settings(deadline=None)
def test_packed_records_round_trip_in_shard_order(records, num_shards, use_runs):
    layout = RecordLayout(
        hashes=["name"], numbers=["number"], per_run=["name"] * use_runs
    )
    hashes = np.array([name_hash for name_hash, _ in records], np.uint64)
    packed = layout.pack(
        hashes,
        num_shards,
        {"name": hashes, "number": [number for _, number in records]},
    )
    assert packed["shard"].to_pylist() == sorted(
        {name_hash % num_shards for name_hash, _ in records}
    )
    unpacked = zip(*(values.tolist() for values in layout.unpack(packed).values()))
    assert list(unpacked) == sorted(records, key=lambda record: record[0] % num_shards)


@given(st.lists(st.integers(-(2**62), 2**62 - 1)))
def test_packed_signed_numbers_round_trip(values):
    layout = RecordLayout(numbers=["value"], signed=["value"])
    packed = layout.pack(np.zeros(len(values), np.uint64), 1, {"value": values})
    assert layout.unpack(packed)["value"].tolist() == values


def test_trie_matches_child_only_under_its_parent(tmp_path):
    # The vocabulary is 10, 20 and 30. The n-grams (10, 10), (10, 20), (30, 20) and (20, 30, 20)
    # are stored in reverse word order.
    levels = [[[0, 1, 1], [0, 0, 2], [-1, -2, -3]], [[2], [1], [4]]]
    uri = f"file:{tmp_path}/trie/shard.arrow"
    write_trie(
        uri,
        np.array([10, 20, 30]),
        np.array([5, 0, 7]),
        [TrieLevel(*np.array(level)) for level in levels],
    )
    trie = Trie(uri)
    first, second, third = np.array(
        [
            (9, 10, 10),
            (9, 20, 10),
            (20, 10, 20),
            (10, 30, 20),
            (20, 30, 20),
            (10, 10, 9),
        ]
    ).T
    scores = trie.longest_matches(trie.find_words(third), [second, first], third * 0)
    assert scores.tolist() == [-1, 0, -2, -3, 4, 0]
    assert trie.counts(trie.find_words(np.array([30, 20, 10, 31, 0]))).tolist() == [
        7,
        0,
        5,
        0,
        0,
    ]


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_text(seed, 50, vocabulary=20) for seed in range(9)]
    )
    for context in [(BEGIN, BEGIN), ("w1", "w7"), ("new", "w1"), ("w1", "new")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "new"]
        ) == pytest.approx(1)


def test_scores_match_reference_regardless_of_head_size_and_sharding(documents):
    training_rows = [
        (n, f"Of the {generate_text(n, n % 40, vocabulary=300)}") for n in range(150)
    ] + edge_case_documents()
    rows = training_rows + [
        (2000 + n, generate_text(f"unseen {n}", n % 5, vocabulary=9000))
        for n in range(100)
    ]
    reference = ReferenceModel(text for _, text in training_rows)
    docs_df = with_conflicting_columns(documents(rows))
    scored_df = score_documents(docs_df, train_model(documents(training_rows)))
    assert_columns_preserved(scored_df, replaced=["score"])
    assert scored_df.count() == len(rows)
    for row in scored_df.collect():
        ngrams = trigrams(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(ngram[2:] in reference.counts for ngram in ngrams),
        )
        assert row.base_score == pytest.approx(
            sum(log10(reference.probability(ngram[2:])) for ngram in ngrams), rel=1e-9
        )
        exact_score = sum(log10(reference.probability(ngram)) for ngram in ngrams)
        assert row.score == pytest.approx(exact_score, abs=len(ngrams) * SCORE_STEP / 2)

    sharded_model = train_model(
        documents(training_rows), shard_bytes=10_000, head_size=5
    )
    assert sharded_model.files.count() > 10
    assert row_multiset(score_documents(docs_df, sharded_model)) == row_multiset(
        scored_df
    )


def test_handles_empty_training_and_scoring_inputs(documents):
    model = train_model(documents([]))
    scored_df = score_documents(documents([(1, "a b")]), model)
    assert row_multiset(
        scored_df.select("n_tokens", "n_known", "base_score", "score")
    ) == row_multiset([(3, 0, 0, 0)])
    assert score_documents(documents([]), model).count() == 0
