"""Inverted index of a corpus's word shingles, partitioned into independently searchable cells.

Documents with identical shingles are deduplicated into one *set*, identified by a 64-bit key. Shingles
that occur in exactly the same sets are merged into one *posting list*, weighted by shingle count. A
set's *profile* consists of its posting lists. Shingles unique to one set are dropped, which also prunes
most sets, as they have too few shared shingles to reach the similarity threshold.

Candidates are found by prefix filtering: with posting lists sorted by length, two similar sets must
have a list in both of their prefixes. Each list maps to a *cell*, identified by its minimum set key,
and a profile is replicated to the cells in its prefix. The lists of near-duplicates mostly map to
the same cell, so a profile is rarely sent to more than two.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc

from keymend.llm.packing import RecordLayout, map_arrow_batches, map_shards
from keymend.llm.words import (
    combine_hashes,
    hash_words,
    ngram_columns,
    run_offsets,
    run_positions,
    run_sums,
)

# Limit on broadcast hot shingles, and how many sets in one batch must share a shingle for it to qualify.
MAX_HOT_SHINGLES = 1 << 18
HOT_BATCH_THRESHOLD = 4

_POSTINGS_LAYOUT = RecordLayout(
    hashes=("shingle", "key"), numbers=("size",), per_run=("key", "size")
)
_ENTRIES_LAYOUT = RecordLayout(
    hashes=("key", "list", "cell"), numbers=("size", "length", "weight")
)
_PROFILES_SCHEMA = "cell long, key long, size long, centrality double, lists array<long>, weights array<long>"


class ShingleSets(NamedTuple):
    """Distinct shingle hashes of each text in a batch, concatenated in input order."""

    shingles: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. Shorter texts yield one, or none if they have no words."""
    words = hash_words(texts)
    doc_indices = np.repeat(np.arange(len(texts)), words.lengths)
    is_complete = (
        run_positions(words.lengths)
        >= (np.minimum(words.lengths, width) - 1)[doc_indices]
    )
    shingles = combine_hashes(
        *ngram_columns(words.hashes(), words.lengths, width, filler=0)
    )[is_complete]
    doc_indices = doc_indices[is_complete]
    is_first = ~pd.Index(combine_hashes(shingles, doc_indices)).duplicated()
    shingles = shingles[is_first]
    sizes = np.bincount(doc_indices[is_first], minlength=len(texts))
    return ShingleSets(
        shingles, sizes, combine_hashes(run_sums(shingles, sizes), sizes)
    )


def summarize_shingle_set(text: str, width: int) -> Column:
    """Return a struct column with the ``key`` and ``size`` of each text's shingle set."""

    @arrow_udf("key long, size long")
    def describe(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        return pa.StructArray.from_arrays(
            [sets.keys.view(np.int64), sets.sizes], ["key", "size"]
        )

    return describe.asNondeterministic()(text)


def build_cell_profiles(
    docs: DataFrame, width: int, threshold: Fraction, shards: int
) -> DataFrame:
    """Build one profile row per set and assigned ``cell``. Any two similar sets share at least one cell."""
    texts = docs.select("text")
    hot = docs.sparkSession.sparkContext.broadcast(
        _find_hot_posting_lists(texts, width)
    )
    postings = map_arrow_batches(
        texts, partial(_partition_postings, width, hot, shards), _POSTINGS_LAYOUT.schema
    )
    entries = map_shards(
        postings,
        shards,
        partial(_build_posting_lists, hot, shards),
        _ENTRIES_LAYOUT.schema,
    )
    return map_shards(
        entries, shards, partial(_build_profiles, threshold), _PROFILES_SCHEMA
    )


def _build_postings(texts: pa.Array, width: int) -> pd.DataFrame:
    """Return one posting per shingle for each distinct set in a batch."""
    sets = build_shingle_sets(texts, width)
    is_first = ~pd.Index(sets.keys).duplicated()
    sizes = sets.sizes[is_first]
    columns = {
        "key": np.repeat(sets.keys[is_first], sizes),
        "size": np.repeat(sizes, sizes),
    }
    return pd.DataFrame(
        {"shingle": sets.shingles[np.repeat(is_first, sets.sizes)], **columns},
        copy=False,
    )


def _find_hot_posting_lists(texts: DataFrame, width: int) -> pd.DataFrame:
    """Find posting lists too long for one shard, each with an estimated ``length`` and a ``cell``.

    Both values and the selection of lists may be approximate, as long as they are consistent across sets.
    """

    def find_frequent_shingles(batch: pa.RecordBatch) -> pa.Table:
        postings = _build_postings(batch["text"], width).astype(np.int64)
        shared_postings = postings[postings.shingle.duplicated(keep=False)]
        list_stats = shared_postings.groupby("shingle", as_index=False).key.agg(
            length="size", cell="min"
        )
        return pa.Table.from_pandas(
            list_stats[list_stats.length >= HOT_BATCH_THRESHOLD], preserve_index=False
        )

    batch_stats = map_arrow_batches(
        texts, find_frequent_shingles, "shingle long, length long, cell long"
    )
    list_stats = batch_stats.groupBy("shingle").agg(
        F.sum("length").alias("length"), F.min("cell").alias("cell")
    )
    hot_lists = (
        list_stats.orderBy(desc("length"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .to_pandas()
    )
    return hot_lists.astype({"shingle": np.uint64, "cell": np.uint64}).set_index(
        "shingle"
    )


def _partition_postings(
    width: int, hot: Broadcast, shards: int, batch: pa.RecordBatch
) -> pa.Table:
    """Partition postings by shingle, or by set key for hot shingles to avoid skew."""
    postings = _build_postings(batch["text"], width)
    is_hot = hot.value.index.get_indexer(postings.shingle) >= 0
    return _POSTINGS_LAYOUT.pack(
        np.where(is_hot, postings.key, postings.shingle), shards, postings
    )


def _build_posting_lists(hot: Broadcast, shards: int, rows: pa.Table) -> pa.Table:
    """Emit one entry per set and shared posting list in this shard.

    A list's id is the sum of its set keys, or the shingle hash for a hot list.
    """
    postings = pd.DataFrame(_POSTINGS_LAYOUT.unpack(rows), copy=False)
    is_hot = hot.value.index.get_indexer(postings.shingle) >= 0
    hot_postings = postings[is_hot].drop_duplicates().join(hot.value, on="shingle")
    cold_postings = postings[
        ~is_hot & postings.shingle.duplicated(keep=False)
    ].drop_duplicates()
    list_stats = cold_postings.groupby("shingle", sort=False).key.agg(
        length="size", list="sum", cell="min"
    )
    cold_postings = cold_postings.join(list_stats, on="shingle")

    entries = pd.concat(
        [
            cold_postings[cold_postings.length > 1],
            hot_postings.assign(list=hot_postings.shingle),
        ]
    )
    shingle_counts = entries.groupby(
        ["key", "size", "length", "list", "cell"], sort=False
    ).size()
    entries = shingle_counts.reset_index(name="weight")
    return _ENTRIES_LAYOUT.pack(entries.key.to_numpy(np.uint64), shards, entries)


def _build_profiles(threshold: Fraction, rows: pa.Table) -> pa.Table:
    """Sort each set's posting lists by ascending length and emit its profile for each cell in its prefix."""

    def meets_threshold(overlap: pd.Series, size: pd.Series) -> pd.Series:
        return overlap * threshold.denominator >= size * threshold.numerator

    entries = pd.DataFrame(
        {
            name: values.view(np.int64)
            for name, values in _ENTRIES_LAYOUT.unpack(rows).items()
        }
    )
    entries = entries[
        meets_threshold(entries.groupby("key").weight.transform("sum"), entries["size"])
    ]
    entries = entries.groupby(
        ["key", "size", "length", "list", "cell"], as_index=False
    ).weight.sum()
    weights_by_set = entries.groupby("key").weight
    # If this is the first list two sets share, their overlap is at most its weight plus that of later lists.
    max_overlap = (
        weights_by_set.transform("sum") - weights_by_set.cumsum() + entries.weight
    )

    # Centrality is high when a set's weighted median list length is large and few shingles are much rarer.
    median_length = (
        entries.length.where(2 * max_overlap >= entries["size"], 0)
        .groupby(entries.key)
        .transform("max")
    )
    common_weight = (
        entries.weight.where(2 * entries.length >= median_length, 0)
        .groupby(entries.key)
        .transform("sum")
    )
    entries = entries.assign(
        centrality=median_length * (2.0 * common_weight - entries["size"]),
        profile=weights_by_set.ngroup(),
    )

    prefix_entries = entries[
        meets_threshold(max_overlap, entries["size"])
    ].drop_duplicates(["key", "cell"])
    columns = {
        name: prefix_entries[name].to_numpy()
        for name in ("cell", "key", "size", "centrality")
    }
    offsets = run_offsets(weights_by_set.size().to_numpy())
    profile_indices = prefix_entries.profile.to_numpy(np.int64)
    for name, values in (("lists", entries.list), ("weights", entries.weight)):
        columns[name] = pa.ListArray.from_arrays(offsets, values.to_numpy()).take(
            profile_indices
        )
    return pa.table(columns)
