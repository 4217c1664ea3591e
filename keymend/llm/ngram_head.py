"""Exact counts for the *head* of a corpus: its most frequent words and bigrams.

N-grams are counted after partitioning by word or by bigram, so a hot key would overload a single
task. To avoid this skew, up to a fixed number of hot keys are counted in advance and broadcast, which
lets their n-grams be spread across partitions. The choice of head does not affect any count.

The head also defines each word's *code*. Head words get a small rank-based integer, which takes
one to three bytes in a shuffle; all other words use 62 bits of their hash.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from keymend.llm.frames import materialize_and_clean_shuffles
from keymend.llm.packing import RecordLayout, map_arrow_batches, map_shards
from keymend.llm.words import (
    combine_hashes,
    hash_words,
    ngram_columns,
    append_end_tokens,
)

BEGIN, END = 0, 1
HASHED_FLAG = 1 << 62

# A bigram is a head candidate if it occurs at least this many times in a single batch.
MIN_BATCH_FREQUENCY = 8

_COUNTS_LAYOUT = RecordLayout(hashes=("first", "second"), numbers=("count",))


class HeadCounts(NamedTuple):
    """Broadcast word and bigram counts, plus the total (``tokens``) and ``distinct`` token counts."""

    words: Broadcast
    pairs: Broadcast
    tokens: int
    distinct: int

    def trigrams(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the codes of the trigram ending at each token (including END) and the token count per text."""
        return _extract_ngrams(self.words.value, texts, order=3)

    def routes(
        self, word_codes: np.ndarray, pair_keys: np.ndarray, third_codes: np.ndarray
    ) -> np.ndarray:
        """Return partition hashes: by word, by bigram for head words, or by trigram if both are in the head."""
        is_head_pair = self.pairs.value.index.get_indexer(pair_keys) >= 0
        return combine_hashes(
            np.where(
                word_codes >= HASHED_FLAG,
                word_codes,
                pair_keys.view(np.int64) + third_codes * is_head_pair,
            )
        )

    def word_counts(
        self, codes: np.ndarray, default: np.ndarray | int = 0
    ) -> np.ndarray:
        """Look up word counts, using ``default`` for words outside the head."""
        return np.where(
            codes < HASHED_FLAG,
            self.words.value.to_numpy().take(codes, mode="clip"),
            default,
        )

    def pair_counts(self, pair_keys: np.ndarray, default: np.ndarray) -> np.ndarray:
        """Look up bigram counts, using ``default`` for bigrams outside the head."""
        indices = self.pairs.value.index.get_indexer(pair_keys)
        return np.where(indices >= 0, self.pairs.value.to_numpy()[indices], default)


def compute_head_counts(texts: DataFrame, head_size: int, shards: int) -> HeadCounts:
    """Count all words in the corpus and keep at most ``head_size`` words and ``head_size`` bigrams."""
    sc = texts.sparkSession.sparkContext
    partial_counts = map_arrow_batches(
        texts, partial(_count_batch, shards), _COUNTS_LAYOUT.schema
    )
    counts = materialize_and_clean_shuffles(
        map_shards(
            partial_counts, shards, _merge_counts, "first long, second long, count long"
        )
    )
    is_unigram = col("first") == END

    def collect_most_frequent(rows: DataFrame) -> pd.DataFrame:
        return (
            rows.orderBy(desc("count"), "first", "second")
            .limit(head_size)
            .toArrow()
            .to_pandas()
        )

    total_exprs = (
        F.sum("count"),
        count("*"),
        F.sum(when(col("second") == END, col("count"))),
    )
    num_tokens, vocab_size, num_docs = (
        total or 0 for total in counts.where(is_unigram).select(*total_exprs).first()
    )
    top_words = collect_most_frequent(counts.where(is_unigram & (col("second") != END)))
    head_words = pd.Series(
        np.append([num_docs] * 2, top_words["count"]),
        np.append([BEGIN, END], top_words["second"]),
    )

    candidates = collect_most_frequent(counts.where(~is_unigram))
    candidate_keys = pd.Index(
        combine_hashes(
            *(
                _encode_words(head_words, candidates[column].to_numpy())
                for column in ("first", "second")
            )
        )
    )
    broadcast_words = sc.broadcast(head_words)
    partial_pair_counts = map_arrow_batches(
        texts,
        partial(_count_pairs, broadcast_words, candidate_keys),
        "pair long, count long",
    )
    exact_counts = (
        partial_pair_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    )
    begin_pair_key = combine_hashes(np.array([BEGIN]), np.array([BEGIN]))
    pair_keys = np.append(
        begin_pair_key, exact_counts["pair"].to_numpy().view(np.uint64)
    )
    head_pairs = pd.Series(
        np.append(num_docs, exact_counts["count"].to_numpy()), pair_keys
    )
    return HeadCounts(broadcast_words, sc.broadcast(head_pairs), num_tokens, vocab_size)


def _to_hashed_codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(2)).view(np.int64) | HASHED_FLAG


def _encode_words(head_words: pd.Series, hashed_codes: np.ndarray) -> np.ndarray:
    ranks = head_words.index.get_indexer(hashed_codes)
    return np.where(ranks >= 0, ranks, hashed_codes)


def _extract_ngrams(
    head_words: pd.Series, texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    words = hash_words(texts)
    tokens, lengths = append_end_tokens(
        _encode_words(head_words, _to_hashed_codes(words.distinct))[words.picks],
        words.lengths,
        END,
    )
    return ngram_columns(tokens, lengths, order, BEGIN), lengths


def _count_batch(shards: int, batch: pa.RecordBatch) -> pa.Table:
    """Count all unigrams and frequent bigrams. No bigram starts with END, so ``(END, word)`` marks a unigram."""
    words = hash_words(batch["text"])
    codes = np.append([BEGIN, END], _to_hashed_codes(words.distinct))
    tokens, lengths = append_end_tokens(
        words.picks.astype(np.int64) + 2, words.lengths, END
    )
    prev_tokens, _ = ngram_columns(tokens, lengths, 2, BEGIN)
    pairs, counts = np.unique(
        np.append(prev_tokens * len(codes) + tokens, END * len(codes) + tokens),
        return_counts=True,
    )
    first, second = np.divmod(pairs, len(codes))
    selected = np.flatnonzero((first == END) | (counts >= MIN_BATCH_FREQUENCY))
    first, second = (
        codes[column[selected]].view(np.uint64) for column in (first, second)
    )
    return _COUNTS_LAYOUT.pack(
        combine_hashes(first, second),
        shards,
        {"first": first, "second": second, "count": counts[selected]},
    )


def _merge_counts(rows: pa.Table) -> pa.Table:
    counts = pa.table(
        {
            name: values.view(np.int64)
            for name, values in _COUNTS_LAYOUT.unpack(rows).items()
        }
    )
    totals = counts.group_by(["first", "second"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "count"})


def _count_pairs(
    head_words: Broadcast, keys: pd.Index, batch: pa.RecordBatch
) -> pa.Table:
    pairs, _ = _extract_ngrams(head_words.value, batch["text"], order=2)
    counts = np.bincount(
        keys.get_indexer(combine_hashes(*pairs)) + 1, minlength=len(keys) + 1
    )[1:]
    nonzero_idx = np.flatnonzero(counts)
    return pa.table(
        {
            "pair": keys.to_numpy().view(np.int64)[nonzero_idx],
            "count": counts[nonzero_idx],
        }
    )
