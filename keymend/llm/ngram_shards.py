"""Count all n-grams in a corpus, partitioned into shards that can be smoothed almost independently.

N-grams are partitioned by their pivot, the second-to-last word. All suffixes down to the bigram share
that pivot, and all their contexts end with it. A hot pivot would overflow its shard, so its n-grams are
also partitioned by their last word. This splits those contexts across shards, but never a suffix.

Words are shuffled as integer codes: a compact rank for frequent words, or a 63-bit hash for the rest.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, ln

from keymend.llm.frames import materialize_and_clean_shuffles
from keymend.llm.packing import (
    RecordLayout,
    map_arrow_batches,
    map_shards,
    shards_for_text,
)
from keymend.llm.words import (
    combine_hashes,
    hash_words,
    ngram_columns,
    append_end_tokens,
)

BEGIN, END, FIRST_RANK = 0, 1, 2
RANKED_WORDS = 1 << 19
SHARD_BYTES = 4 << 20
# A word is a hot key if its n-grams would fill more than this fraction of a shard.
COMMON_SHARE = 0.5


class Sharding(NamedTuple):
    """Partitioning scheme. ``ranked`` holds the top word hashes by frequency; codes below ``common`` are hot keys."""

    order: int
    shards: int
    ranked: Broadcast
    common: int

    @property
    def fields(self) -> list[str]:
        """The record field names for the words of an n-gram."""
        return [f"word{position}" for position in range(self.order)]

    @property
    def layout(self) -> RecordLayout:
        """The record layout for an n-gram and its count."""
        return RecordLayout(numbers=(*self.fields, "count"), per_run=self.fields[-2:-1])

    def token_columns(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the codes of the n-gram ending at each token (including END) and the token count per text."""
        words = hash_words(texts)
        ranks = self.ranked.value.get_indexer(words.distinct.view(np.int64))
        codes = np.where(ranks < 0, hash_to_code(words.distinct), FIRST_RANK + ranks)
        tokens, lengths = append_end_tokens(codes[words.picks], words.lengths, END)
        return ngram_columns(tokens, lengths, self.order, BEGIN), lengths

    def is_spread(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the n-grams whose pivot is a hot key."""
        return columns[-2] < self.common

    def homes(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return each n-gram's shard id. Ranks are assigned round-robin to spread out frequent words."""
        partition_keys = columns[-2] + columns[-1] * self.is_spread(columns)
        return partition_keys.view(np.uint64) % np.uint64(self.shards)


def plan_sharding(texts: DataFrame, order: int) -> Sharding:
    """Count the words in a materialized table of ``text`` to rank them and identify hot keys."""
    num_shards = shards_for_text(texts, SHARD_BYTES)
    partial_counts = map_arrow_batches(texts, _count_words, "word long, count long")
    word_counts = materialize_and_clean_shuffles(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    [total_words] = word_counts.agg(F.sum("count")).first()
    top_words = (
        most_frequent(word_counts, RANKED_WORDS)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    num_hot_keys = np.count_nonzero(
        top_words["count"].to_numpy() > COMMON_SHARE * (total_words or 0) / num_shards
    )
    ranked_hashes = texts.sparkSession.sparkContext.broadcast(
        pd.Index(top_words["word"].to_numpy())
    )
    return Sharding(order, num_shards, ranked_hashes, FIRST_RANK + int(num_hot_keys))


def count_ngrams(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Return one packed row per shard with its highest-order n-gram counts and their sum as ``tokens``."""
    schema = sharding.layout.schema
    partial_counts = map_arrow_batches(texts, partial(_count_batch, sharding), schema)
    return map_shards(
        partial_counts,
        sharding.shards,
        partial(_count_shard, sharding),
        f"{schema}, tokens long",
    )


def most_frequent(rows: DataFrame, size: int) -> DataFrame:
    """Return at most ``size`` top rows of a materialized table by ``count``, thresholded in 1% steps."""
    log_bucket = floor(100 * ln("count"))
    histogram = (
        rows.groupBy(log_bucket.alias("heat"))
        .count()
        .toArrow()
        .sort_by([("heat", "descending")])
    )
    cutoff_bucket = (
        histogram["heat"]
        .to_numpy()[np.cumsum(histogram["count"]) > size]
        .max(initial=-1)
    )
    return rows.where(log_bucket > int(cutoff_bucket))


def hash_to_code(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to non-negative 63-bit codes."""
    return (hashes >> np.uint64(1)).view(np.int64)


def factorize_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's group id and the distinct rows as columns, in order of first appearance."""
    group_ids, unique_hashes = pd.factorize(combine_hashes(*columns))
    representative_idx = np.empty(len(unique_hashes), np.int64)
    representative_idx[group_ids] = np.arange(len(group_ids))
    return group_ids, [column[representative_idx] for column in columns]


def group_sums(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum integer values by group id."""
    return np.bincount(group_ids, values).astype(np.int64)


def _count_words(batch: pa.RecordBatch) -> pa.Table:
    words = hash_words(batch["text"])
    counts = np.bincount(words.picks, minlength=len(words.distinct))
    return pa.table({"word": words.distinct.view(np.int64), "count": counts}).filter(
        counts > 0
    )


def _count_batch(sharding: Sharding, batch: pa.RecordBatch) -> pa.Table:
    group_ids, columns = factorize_rows(sharding.token_columns(batch["text"])[0])
    return _pack(sharding, columns, np.bincount(group_ids))


def _count_shard(sharding: Sharding, rows: pa.Table) -> pa.Table:
    counts, *columns = [np.zeros(0, np.int64)] * (sharding.order + 1)
    for chunk in sharding.layout.unpack_in_parts(rows, SHARD_BYTES):
        columns = [
            np.append(column, chunk[name])
            for column, name in zip(columns, sharding.fields)
        ]
        group_ids, columns = factorize_rows(columns)
        counts = group_sums(group_ids, np.append(counts, chunk["count"]))
    return _pack(sharding, columns, counts).append_column(
        "tokens", pa.array([counts.sum()])
    )


def _pack(
    sharding: Sharding, columns: list[np.ndarray], counts: np.ndarray
) -> pa.Table:
    pivot_order = np.argsort(columns[-2])
    columns = [column[pivot_order] for column in columns]
    records = dict(zip(sharding.fields, columns), count=counts[pivot_order])
    return sharding.layout.pack(sharding.homes(columns), sharding.shards, records)
