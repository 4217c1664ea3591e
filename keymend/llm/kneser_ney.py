"""Estimate an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) from sharded counts.

A token's log probability is the unknown-word log probability plus a weight for each n-gram ending in
the token (its gain over backing off) and a weight for each preceding context (its back-off penalty).
Scoring is therefore a sum over joins, with no chain of back-off lookups.

Unigrams and the contexts of frequent pivot words span many shards. Their statistics are aggregated and
sent back to those shards, and their weights are stored in a global table. All other weights are computed
on demand from a single shard's counts, which need only a fraction of the storage.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from keymend.llm.frames import releasing_shuffles, materialize_and_clean_shuffles
from keymend.llm.ngram_shards import (
    BEGIN,
    Sharding,
    hash_to_code,
    count_ngrams,
    factorize_rows,
    group_sums,
    plan_sharding,
)
from keymend.llm.packing import RecordLayout, map_arrow_batches, map_shards
from keymend.llm.words import combine_hashes
from keymend.sources.workspace import new_folder, temporary_tables

# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are natural logs quantised to multiples of this step, so sums do not depend on summation order.
WEIGHT_STEP = 2.0**-24

# Statistics per context (over the n-grams that extend it) or per unigram: the sums of the raw and
# adjusted counts, and the number of n-grams with an adjusted count of 1, 2 and 3+.
_COUNT_FIELDS = ["count", "total", "once", "twice", "more"]
_CONTEXT_STATS_LAYOUT = RecordLayout(numbers=("name", "size", "origin", *_COUNT_FIELDS))


class Smoothing(NamedTuple):
    """Smoothing parameters for converting counts to probabilities.

    ``discounts`` is keyed by n-gram size, ``total`` is the sum of all adjusted unigram counts,
    and ``unseen`` is the probability of an out-of-vocabulary word.
    """

    sharding: Sharding
    discounts: Mapping[int, tuple[float, ...]]
    total: int
    unseen: float

    def discounted(self, size: int, adjusted: np.ndarray) -> np.ndarray:
        """Return each n-gram's adjusted count minus its discount."""
        return adjusted - np.take(self.discounts[size], np.minimum(adjusted, 3) - 1)

    def word_probabilities(self, adjusted: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each word."""
        return self.discounted(1, adjusted) / self.total + self.unseen

    def back_offs(self, size: int, contexts: pd.DataFrame) -> np.ndarray:
        """Return each context's back-off weight: the probability mass reserved for the next lower order."""
        d1, d2, d3_plus = self.discounts[size]
        discount_mass = (
            d1 * contexts.once + d2 * contexts.twice + d3_plus * contexts.more
        )
        return (discount_mass / contexts.total).to_numpy()


class KneserNeyModel(NamedTuple):
    """A trained model. ``weights`` holds the ``gram``, ``count`` and ``weight`` for ``weight_lookup_keys``.

    ``shards`` holds the packed rows from which ``ShardWeights`` computes the remaining weights.
    """

    smoothing: Smoothing
    weights: DataFrame
    shards: DataFrame

    @property
    def order(self) -> int:
        """The size of the longest n-grams."""
        return self.smoothing.sharding.order

    @property
    def unknown(self) -> float:
        """The natural log probability of an unseen word."""
        return log(self.smoothing.unseen)


def train_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train on every token in the ``text`` column. With no training data, every token gets probability 1."""
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")
    spark = texts.sparkSession
    model_dir = new_folder(texts.sparkSession, "model")
    with temporary_tables(spark), releasing_shuffles(spark):
        texts = materialize_and_clean_shuffles(texts.select("text"))
        sharding = plan_sharding(texts, order)
        counts = count_ngrams(texts, sharding)
        counts.write.parquet(model_dir, compression="zstd")
    counts = spark.read.schema(counts.schema).parquet(model_dir)

    partial_stats = map_arrow_batches(
        counts, partial(_emit_partial_stats, sharding), _CONTEXT_STATS_LAYOUT.schema
    )
    merge_stats = partial(_merge_partial_stats, sharding.shards)
    stats = materialize_and_clean_shuffles(
        map_shards(
            partial_stats, sharding.shards, merge_stats, _CONTEXT_STATS_LAYOUT.schema
        )
    )
    smoothing = _fit_smoothing(sharding, counts, stats)
    weights = map_arrow_batches(
        stats,
        partial(_compute_weights_from_stats, smoothing),
        "gram long, count long, weight long",
    )
    return KneserNeyModel(
        smoothing,
        materialize_and_clean_shuffles(weights),
        counts.unionByName(stats, allowMissingColumns=True),
    )


def weight_lookup_keys(
    sharding: Sharding, columns: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens' lookup keys into a model's ``weights``, and the token index for each key."""
    split_indices = np.flatnonzero(sharding.is_spread(columns))
    context_columns = [column[split_indices] for column in columns[:-1]]
    codes = [
        columns[-1],
        *(
            _hash_contexts(context_columns[start:])
            for start in range(len(context_columns))
        ),
    ]
    token_indices = [
        np.arange(len(columns[-1])),
        *[split_indices] * len(context_columns),
    ]
    return combine_hashes(np.concatenate(codes)).view(np.int64), np.concatenate(
        token_indices
    )


class ShardWeights:
    """Weights that are not in the global table, computed from the rows of one of a model's ``shards``."""

    def __init__(self, smoothing: Smoothing, rows: pa.Table):
        sharding = smoothing.sharding
        global_stats = pd.DataFrame(
            _CONTEXT_STATS_LAYOUT.unpack(_CONTEXT_STATS_LAYOUT.own_rows(rows)),
            copy=False,
        ).set_index("name")
        levels = _levels(sharding, sharding.layout.own_rows(rows))
        probability = smoothing.word_probabilities(
            global_stats.total.loc[levels.pop().columns[0]].to_numpy()
        )
        self._lookups: list[tuple[slice, pd.Index, np.ndarray]] = []
        for size in range(2, sharding.order + 1):
            level = levels.pop()
            context_ids, context_words, contexts = _compute_context_stats(level)
            is_split = context_words[-1] < sharding.common
            contexts.loc[is_split, _COUNT_FIELDS] = global_stats.loc[
                contexts.name[is_split], _COUNT_FIELDS
            ].to_numpy()
            back_offs = smoothing.back_offs(size, contexts)
            totals = contexts.total.to_numpy()
            back_off_prob = back_offs[context_ids] * probability[level.suffixes]
            probability = (
                smoothing.discounted(size, level.adjusted) / totals[context_ids]
                + back_off_prob
            )
            self._add(
                slice(-size, None),
                combine_hashes(*level.columns),
                probability / back_off_prob,
            )
            self._add(
                slice(-size, -1),
                combine_hashes(*context_words)[~is_split],
                back_offs[~is_split],
            )

    def of(self, columns: list[np.ndarray]) -> np.ndarray:
        """Sum the shard-local weights for each token, given the n-gram ending in that token."""
        return sum(
            weights[keys.get_indexer(combine_hashes(*columns[word_slice]))]
            for word_slice, keys, weights in self._lookups
        )

    def _add(self, word_slice: slice, keys: np.ndarray, factors: np.ndarray) -> None:
        self._lookups.append(
            (word_slice, pd.Index(keys), np.append(_quantise_log_weights(factors), 0))
        )


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one size. ``suffixes`` are indices into the next lower-order level."""

    columns: list[np.ndarray]
    counts: np.ndarray
    adjusted: np.ndarray
    suffixes: np.ndarray | None = None


def _levels(sharding: Sharding, rows: pa.Table | pa.RecordBatch) -> list[_NgramLevel]:
    """Build a shard's n-gram levels, from the highest order down to its partial unigram counts.

    Lower orders use continuation counts (distinct preceding words), except for n-grams that start a text.
    """
    records = sharding.layout.unpack(rows)
    columns = [records[name] for name in sharding.fields]
    counts = records["count"]
    adjusted, levels = counts, []
    while len(columns) > 1:
        suffixes, suffix_columns = factorize_rows(columns[1:])
        levels.append(_NgramLevel(columns, counts, adjusted, suffixes))
        columns = suffix_columns
        counts = group_sums(suffixes, counts)
        adjusted = np.where(columns[0] == BEGIN, counts, np.bincount(suffixes))
    return [*levels, _NgramLevel(columns, counts, adjusted)]


def _iter_shard_levels(
    sharding: Sharding, batch: pa.RecordBatch
) -> Iterator[tuple[int, list[_NgramLevel]]]:
    for row_index, shard in enumerate(batch["shard"].to_pylist()):
        yield shard, _levels(sharding, batch.slice(row_index, 1))


def _hash_contexts(columns: list[np.ndarray]) -> np.ndarray:
    return hash_to_code(combine_hashes(*columns))


def _compute_context_stats(
    level: _NgramLevel,
) -> tuple[np.ndarray, list[np.ndarray], pd.DataFrame]:
    """Return each n-gram's context index, plus the words and shard-local statistics of each context."""
    context_ids, context_words = factorize_rows(level.columns[:-1])
    measures = (
        level.counts,
        level.adjusted,
        level.adjusted == 1,
        level.adjusted == 2,
        level.adjusted > 2,
    )
    sums = {
        name: group_sums(context_ids, values)
        for name, values in zip(_COUNT_FIELDS, measures)
    }
    return (
        context_ids,
        context_words,
        pd.DataFrame({"name": _hash_contexts(context_words), **sums}, copy=False),
    )


def _emit_partial_stats(sharding: Sharding, batch: pa.RecordBatch) -> pa.Table:
    """Emit each shard's partial statistics for its unigrams and for contexts split across shards."""
    packed = []
    for shard, (*levels, unigrams) in _iter_shard_levels(sharding, batch):
        unigram_stats = pd.DataFrame(
            {
                "name": unigrams.columns[0],
                "count": unigrams.counts,
                "total": unigrams.adjusted,
            }
        )
        partial_stats = [unigram_stats.assign(once=0, twice=0, more=0, size=1)]
        for columns, counts, adjusted, _ in levels:
            is_split = sharding.is_spread(columns)
            level = _NgramLevel(
                [column[is_split] for column in columns],
                counts[is_split],
                adjusted[is_split],
            )
            partial_stats.append(
                _compute_context_stats(level)[-1].assign(size=len(columns))
            )
        records = pd.concat(partial_stats).assign(origin=shard)
        packed.append(
            _CONTEXT_STATS_LAYOUT.pack(
                combine_hashes(records.name.to_numpy()), sharding.shards, records
            )
        )
    return pa.concat_tables(packed)


def _merge_partial_stats(shards: int, rows: pa.Table) -> pa.Table:
    """Sum partial statistics and route a copy to each source shard. Only one copy keeps its ``count``."""
    records = _CONTEXT_STATS_LAYOUT.unpack(rows)
    group_ids, _ = pd.factorize(records["name"])
    records |= {
        name: group_sums(group_ids, records[name])[group_ids] for name in _COUNT_FIELDS
    }
    records["count"][pd.Index(group_ids).duplicated()] = 0
    return _CONTEXT_STATS_LAYOUT.pack(
        records["origin"].view(np.uint64), shards, records
    )


def _deduplicate_stats(batch: pa.RecordBatch) -> pd.DataFrame:
    stats = pd.DataFrame(_CONTEXT_STATS_LAYOUT.unpack(batch), copy=False)
    return stats[stats["count"] > 0]


def _fit_smoothing(
    sharding: Sharding, counts: DataFrame, stats: DataFrame
) -> Smoothing:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts n1 to n4."""
    schema = "size long, total long, grams long, n1 long, n2 long, n3 long, n4 long"
    partial_counts = map_arrow_batches(
        counts, partial(_ngram_counts_of_counts, sharding), schema
    )
    partial_counts = partial_counts.union(
        map_arrow_batches(stats, _word_counts_of_counts, schema)
    )
    totals_by_size = {
        size: sums
        for size, *sums in partial_counts.groupBy("size")
        .sum(*partial_counts.columns[1:])
        .collect()
    }

    discounts = {}
    for size in range(1, sharding.order + 1):
        _, _, *n = totals_by_size.get(size, [0] * 6)
        fitted = [
            k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1]
            for k in (1, 2, 3)
            if all(n)
        ]
        discounts[size] = (
            tuple(fitted) if fitted and min(fitted) > 0 else DEFAULT_DISCOUNTS
        )
    if not totals_by_size:
        return Smoothing(sharding, discounts, 0, 1.0)
    total, vocab_size, n1, n2, *_ = totals_by_size[1]
    discount_mass = float(np.dot(discounts[1], [n1, n2, vocab_size - n1 - n2]))
    return Smoothing(
        sharding, discounts, total, discount_mass / total / (vocab_size + 1)
    )


def _ngram_counts_of_counts(sharding: Sharding, batch: pa.RecordBatch) -> pa.Table:
    higher_orders = (
        level
        for _, levels in _iter_shard_levels(sharding, batch)
        for level in levels[:-1]
    )
    return pa.concat_tables(
        [
            _counts_of_counts(len(level.columns), level.adjusted)
            for level in higher_orders
        ]
    )


def _word_counts_of_counts(batch: pa.RecordBatch) -> pa.Table:
    stats = _deduplicate_stats(batch)
    return _counts_of_counts(1, stats.total[stats["size"] == 1].to_numpy())


def _counts_of_counts(size: int, adjusted: np.ndarray) -> pa.Table:
    """Return the sum of the adjusted counts, the number of n-grams, and the counts of counts n1 to n4."""
    histogram = {
        f"n{count}": np.count_nonzero(adjusted == count) for count in (1, 2, 3, 4)
    }
    return pa.Table.from_pylist(
        [{"size": size, "total": adjusted.sum(), "grams": len(adjusted), **histogram}]
    )


def _compute_weights_from_stats(
    smoothing: Smoothing, batch: pa.RecordBatch
) -> pa.Table:
    stats = _deduplicate_stats(batch)
    factors = np.empty(len(stats))
    for size, indices in stats.groupby("size").indices.items():
        group = stats.iloc[indices]
        if size == 1:
            factors[indices] = (
                smoothing.word_probabilities(group.total.to_numpy()) / smoothing.unseen
            )
        else:
            factors[indices] = smoothing.back_offs(size, group)
    gram_keys = combine_hashes(stats.name.to_numpy()).view(np.int64)
    return pa.table(
        {
            "gram": gram_keys,
            "count": stats["count"].to_numpy(),
            "weight": _quantise_log_weights(factors),
        }
    )


def _quantise_log_weights(factors: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factors) / WEIGHT_STEP).astype(np.int64)
