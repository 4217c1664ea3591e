"""Train a trigram language model stored as sharded Elias-Fano tries, and score documents with it.

N-grams are not pruned, so the model grows with the corpus and is never broadcast. Each token is routed
to the shard that holds its trigram, bigram and unigram, and is scored by the longest matching n-gram.

Smoothing interpolates with the next lower order, down to unigrams with add-0.5 smoothing:
P(w | h) = (c(hw) + a P(w | shorter h)) / (c(h) + a), where a = 4 (1 + c(h)) ** 0.75 approximates
the number of distinct words that follow h. Each n-gram stores one quantised value, its log
probability with the back-off weights folded in (Heafield, Koehn and Lavie, 2012): a token's score
assumes that the next token backs off fully, and the next token cancels the weights of the contexts
it matches.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keymend.llm.frames import (
    join_results,
    document_key,
    materialize_and_clean_shuffles,
)
from keymend.llm.ngram_head import (
    BEGIN,
    END,
    HASHED_FLAG,
    HeadCounts,
    compute_head_counts,
)
from keymend.llm.packing import (
    RecordLayout,
    map_arrow_batches,
    map_shards,
    shards_for_text,
)
from keymend.llm.trie import TrieLevel, Trie, write_trie
from keymend.llm.words import combine_hashes
from keymend.sources.workspace import new_folder

PRIOR_STRENGTH, PRIOR_GROWTH = 4.0, 0.75
# Stored log10 probabilities are quantised to SCORE_STEP, which takes about ten bits. Unigram
# scores are summed as integer multiples of BASE_STEP, so totals do not depend on summation order.
SCORE_STEP, BASE_STEP = 2.0**-6, 2.0**-32

SHARD_BYTES = 12 << 20
HEAD_SIZE = 1 << 19

_TRIGRAM_FIELDS = ("first", "second", "third")
_CONTEXT_LAYOUT = RecordLayout(numbers=(*_TRIGRAM_FIELDS, "count"))
_SUFFIX_LAYOUT = RecordLayout(
    numbers=(*_TRIGRAM_FIELDS, "count", "context_count", "second_count")
)
_REQUESTS_LAYOUT = RecordLayout(
    hashes=("key",), numbers=_TRIGRAM_FIELDS, per_run=("key",)
)
_SUMS_LAYOUT = RecordLayout(
    hashes=("key",),
    numbers=("ends", "tokens", "unknown", "base", "score"),
    signed=("base", "score"),
)


class TrieModel(NamedTuple):
    """Head counts, the shard count, and a manifest of each ``shard``'s ``file``, ``ngrams`` and ``bytes``."""

    head: HeadCounts
    shards: int
    files: DataFrame


def train_model(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, head_size: int = HEAD_SIZE
) -> TrieModel:
    """Train on all tokens in the ``text`` column and write the tries to the shared folder.

    One shard is created per ``shard_bytes`` of text. Trigrams are shuffled first by context, to
    compute context counts, and then by suffix. ``shard_bytes`` and ``head_size`` do not affect scores.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    shards = shards_for_text(texts, shard_bytes)
    head = compute_head_counts(texts, head_size, shards)
    trigram_counts = map_arrow_batches(
        texts, partial(_count_trigrams, head, shards), _CONTEXT_LAYOUT.schema
    )
    context_counts = map_shards(
        trigram_counts,
        shards,
        partial(_count_contexts, head, shards),
        _SUFFIX_LAYOUT.schema,
    )
    build_shard = partial(_build_shard, head, new_folder(spark, "trie"))
    files = map_shards(
        context_counts,
        shards,
        build_shard,
        "shard int, file string, ngrams long, bytes long",
    )
    return TrieModel(head, shards, materialize_and_clean_shuffles(files))


def score_documents(docs: DataFrame, model: TrieModel) -> DataFrame:
    """Add the log10 probability of each ``text`` as ``score``, and its unigram baseline as ``base_score``.

    Tokens are the ASCII-lowercased words plus one end token; ``n_tokens`` counts all of them and
    ``n_known`` those seen in training. Null text is treated as empty, so it has only the end token.
    Rows with null or duplicate ids are scored independently. A model trained on an empty corpus
    gives every token probability 1, and empty input returns no rows.
    """
    head, shards = model.head, model.shards
    keyed_docs = docs.select(document_key().alias("key"), "text")
    collectors = shards_for_text(docs, SHARD_BYTES)

    requests = map_arrow_batches(
        keyed_docs,
        partial(_build_lookup_requests, head, shards),
        _REQUESTS_LAYOUT.schema,
    )
    # The sort-merge join orders requests by shard and lets AQE split skewed shards.
    routed_requests = requests.join(
        model.files.select("shard", "file").hint("merge"), "shard", "left"
    )
    partial_sums = routed_requests.mapInArrow(
        partial(_score_lookup_requests, head, collectors), _SUMS_LAYOUT.schema
    )
    schema = "key long, n_tokens long, n_known long, base_score double, score double"
    return join_results(
        docs,
        document_key(),
        materialize_and_clean_shuffles(
            map_shards(partial_sums, collectors, partial(_total, head), schema)
        ),
    )


def _prior_strength(context_counts: np.ndarray) -> np.ndarray:
    return PRIOR_STRENGTH * (1.0 + context_counts) ** PRIOR_GROWTH


def _unigram_probability(head: HeadCounts, counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (head.tokens + 0.5 * (head.distinct + 1))


def _backoff_weight(counts: np.ndarray) -> np.ndarray:
    """Return the probability mass that contexts with these counts reserve for the next lower order."""
    prior = _prior_strength(counts)
    return prior / (counts + prior)


def _quantise(probabilities: np.ndarray, step: float = SCORE_STEP) -> np.ndarray:
    return np.rint(np.log10(probabilities) / step).astype(np.int64)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in key order, and the group id of every row."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int32)
    unique_indices[group_ids] = np.arange(len(keys), dtype=np.int32)
    return unique_indices, group_ids.astype(np.int32)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    return np.bincount(group_ids, values, min_groups).astype(np.int64)


def _count_trigrams(head: HeadCounts, shards: int, batch: pa.RecordBatch) -> pa.Table:
    (first, second, third), _ = head.trigrams(batch["text"])
    contexts = combine_hashes(first, second)
    unique_indices, group_ids = _factorize_keys(combine_hashes(contexts, third))
    # Sort by the second word, since runs of equal values compress well.
    order = np.argsort(second[unique_indices])
    first, second, third, contexts = (
        column[unique_indices[order]] for column in (first, second, third, contexts)
    )
    records = {
        "first": first,
        "second": second,
        "third": third,
        "count": np.bincount(group_ids)[order],
    }
    return _CONTEXT_LAYOUT.pack(head.routes(second, contexts, third), shards, records)


def _count_contexts(head: HeadCounts, shards: int, rows: pa.Table) -> pa.Table:
    """Aggregate trigram counts, add the bigram and unigram context counts, and route by suffix."""
    records = _CONTEXT_LAYOUT.unpack(rows)
    unique_indices, group_ids = _factorize_keys(
        combine_hashes(*(records[name] for name in _TRIGRAM_FIELDS))
    )
    order = np.argsort(records["third"][unique_indices])
    counts = records["count"] = _sum_by_group(group_ids, records["count"])[order]
    for name in _TRIGRAM_FIELDS:
        records[name] = records[name][unique_indices[order]]
    first, second, third = (records[name] for name in _TRIGRAM_FIELDS)

    def sum_counts_by_key(keys: np.ndarray) -> np.ndarray:
        codes, _ = pd.factorize(keys)
        return _sum_by_group(codes, counts)[codes]

    contexts = combine_hashes(first, second)
    records["context_count"] = head.pair_counts(contexts, sum_counts_by_key(contexts))
    records["second_count"] = sum_counts_by_key(second) * (second >= HASHED_FLAG)
    return _SUFFIX_LAYOUT.pack(
        head.routes(third, combine_hashes(second, third), first), shards, records
    )


def _build_shard(head: HeadCounts, folder: str, rows: pa.Table) -> pa.Table:
    """Estimate one shard's n-gram scores and write its trie. Each task attempt uses a unique file name."""
    vocabulary, word_counts, levels = _estimate_shard(head, _SUFFIX_LAYOUT.unpack(rows))
    path = f"{folder}/{uuid4().hex}.arrow"
    size_bytes = write_trie(path, vocabulary, word_counts, levels)
    num_ngrams = sum(len(level.words) for level in levels)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "file": [path],
            "ngrams": [num_ngrams],
            "bytes": [size_bytes],
        }
    )


def _estimate_shard(
    head: HeadCounts, records: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list[TrieLevel]]:
    vocabulary = np.unique(
        np.concatenate([pd.unique(records[name]) for name in _TRIGRAM_FIELDS])
    )
    vocab_index = pd.Index(vocabulary)
    first, second, third = (
        vocab_index.get_indexer(records.pop(name)).astype(np.int32)
        for name in _TRIGRAM_FIELDS
    )
    shard_word_counts = _sum_by_group(third, records["count"], len(vocabulary)) * (
        vocabulary >= HASHED_FLAG
    )

    bigram_indices, suffix_ids = _factorize_keys(
        third.astype(np.int64) * len(vocabulary) + second
    )
    prev_word = vocabulary[second[bigram_indices]]
    word = vocabulary[third[bigram_indices]]
    word_counts = head.word_counts(word, shard_word_counts[third[bigram_indices]])
    bigram_counts = head.pair_counts(
        combine_hashes(prev_word, word), _sum_by_group(suffix_ids, records["count"])
    )
    prev_word_counts = head.word_counts(
        prev_word, records.pop("second_count")[bigram_indices]
    )
    # A probability divided by its context's back-off weight is count / prior + the lower-order probability.
    scaled_bigram_probs = bigram_counts / _prior_strength(
        prev_word_counts
    ) + _unigram_probability(head, word_counts)
    next_backoff = np.where(
        word == END, 1.0, _backoff_weight(word_counts) * _backoff_weight(bigram_counts)
    )
    levels = [
        TrieLevel(
            third[bigram_indices],
            second[bigram_indices],
            _quantise(scaled_bigram_probs * next_backoff),
        )
    ]

    trigram_values = records.pop("count") / _prior_strength(
        records.pop("context_count")
    )
    trigram_values /= _backoff_weight(prev_word_counts)[suffix_ids]
    trigram_values += scaled_bigram_probs[suffix_ids]
    trigram_values *= next_backoff[suffix_ids]
    order = np.argsort(suffix_ids.astype(np.int64) * len(vocabulary) + first)
    levels.append(
        TrieLevel(suffix_ids[order], first[order], _quantise(trigram_values[order]))
    )
    return vocabulary, shard_word_counts, levels


def _build_lookup_requests(
    head: HeadCounts, shards: int, batch: pa.RecordBatch
) -> pa.Table:
    (first, second, third), lengths = head.trigrams(batch["text"])
    doc_keys = np.repeat(batch["key"].to_numpy().view(np.uint64), lengths)
    records = {"key": doc_keys, "first": first, "second": second, "third": third}
    return _REQUESTS_LAYOUT.pack(
        head.routes(third, combine_hashes(second, third), first), shards, records
    )


def _score_lookup_requests(
    head: HeadCounts, collectors: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score a stream of requests against each shard's trie and yield partial sums per document."""
    open_trie = lru_cache(1)(Trie)
    for batch in batches:
        paths = batch["file"].fill_null("")
        for path in paths.unique().to_pylist():
            requests = _REQUESTS_LAYOUT.unpack(batch.filter(pc.equal(paths, path)))
            partial_sums = _score_tokens(
                head, open_trie(path) if path else None, **requests
            )
            yield from _SUMS_LAYOUT.pack(
                partial_sums["key"], collectors, partial_sums
            ).to_batches()


def _score_tokens(
    head: HeadCounts,
    trie: Trie | None,
    key: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    third: np.ndarray,
) -> dict[str, np.ndarray]:
    words, word_indices = np.unique(third, return_inverse=True)
    trie_positions = trie.find_words(words) if trie else None
    counts = head.word_counts(words, trie.counts(trie_positions) if trie else 0)
    scores = _quantise(
        _unigram_probability(head, counts)
        * np.where(words == END, 1.0, _backoff_weight(counts))
    )[word_indices]
    if trie:
        scores = trie.longest_matches(
            trie_positions[word_indices], [second, first], scores
        )

    doc_indices, doc_keys = pd.factorize(key)
    return {
        "key": doc_keys,
        "ends": _sum_by_group(doc_indices, third == END),
        "tokens": np.bincount(doc_indices),
        "unknown": _sum_by_group(doc_indices, (counts == 0)[word_indices]),
        "base": _sum_by_group(
            doc_indices,
            _quantise(_unigram_probability(head, counts), BASE_STEP)[word_indices],
        ),
        "score": _sum_by_group(doc_indices, scores),
    }


def _total(head: HeadCounts, rows: pa.Table) -> pa.Table:
    """Aggregate partial sums per document, dividing by the end-token count to correct for duplicate rows."""
    records = _SUMS_LAYOUT.unpack(rows)
    doc_indices, doc_keys = pd.factorize(records.pop("key"))
    num_copies = np.bincount(doc_indices, records.pop("ends"))
    totals = {
        name: np.bincount(doc_indices, values) / num_copies
        for name, values in records.items()
    }
    # The first token has no predecessor to apply the back-off weights of its two contexts.
    initial_backoff = 2 * np.log10(_backoff_weight(head.word_counts(np.array(BEGIN))))
    return pa.table(
        {
            "key": doc_keys.view(np.int64),
            "n_tokens": totals["tokens"].astype(np.int64),
            "n_known": (totals["tokens"] - totals["unknown"]).astype(np.int64),
            "base_score": totals["base"] * BASE_STEP,
            "score": totals["score"] * SCORE_STEP + initial_backoff,
        }
    )
