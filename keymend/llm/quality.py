"""Document quality classifier based on per-language perplexity under a model of trusted text.

Per-document n-gram counts are joined with the model, with both sides sharded by n-gram. Two
fixed-size broadcast summaries reduce shuffle size and skew in the join with the weights table without
changing its result: the most frequent n-grams (the hot keys) are scored map-side, and a Bloom filter
drops n-grams absent from the model. The join with the model's count shards runs in several passes,
each releasing its shuffle files before the next, and hot shards are replicated across tasks.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    lit,
    ln,
    percentile,
    struct,
    xxhash64,
)

from keymend.llm.bloom import BloomFilter, may_contain
from keymend.llm.frames import (
    join_results,
    document_key,
    releasing_shuffles,
    unused_column_names,
    materialize_and_clean_shuffles,
)
from keymend.llm.kneser_ney import (
    WEIGHT_STEP,
    KneserNeyModel,
    ShardWeights,
    Smoothing,
    train_kneser_ney,
    weight_lookup_keys,
)
from keymend.llm.ngram_shards import Sharding, factorize_rows, group_sums, most_frequent
from keymend.llm.packing import (
    RecordLayout,
    map_arrow_batches,
    map_shards,
    shards_for_text,
)
from keymend.llm.words import run_offsets
from keymend.operators.joins import broadcast_if_small

HOT_NGRAMS = 1 << 20
SHARD_BYTES = 24 << 20
PART_BYTES = 2 << 20
MAX_PASSES = 4

_TOTALS = ("repeats", "tokens", "weight")
_COUNTS = RecordLayout(
    hashes=("key", "gram"),
    numbers=("count", *_TOTALS),
    signed=("weight",),
    per_run=("key",),
)
_SUMS = RecordLayout(hashes=("key",), numbers=_TOTALS, signed=("weight",))


def train_quality_model(
    docs: DataFrame,
    trusted_docs: DataFrame,
    order: int = 3,
    max_documents: int | None = None,
) -> KneserNeyModel:
    """Train the model on the distinct texts of documents whose ``doc_id`` is in ``trusted_docs``.

    For quick experiments, ``max_documents`` limits training to a sample selected by ``doc_id`` hash.
    """
    trusted_ids = trusted_docs.select("doc_id").dropna().distinct()
    if max_documents is not None:
        trusted_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
    texts = docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi").select(
        coalesce("text", lit(""))
    )
    return train_kneser_ney(texts.toDF("text").distinct(), order)


def add_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    hot_ngrams: int = HOT_NGRAMS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Add ``n_tokens`` and ``perplexity`` columns, computed over each document's full ``text``.

    Tokens are the ASCII-lowercased words plus an end token; null text is treated as empty and has only
    the end token. Rows with null or duplicate ids are scored independently. Empty input gives empty output.
    More passes use less disk but rescan the texts more often; the result is the same.
    """
    shards = shards_for_text(docs, SHARD_BYTES)
    keyed_docs = docs.select(document_key().alias("key"), "text")
    joined_dfs = [_join_weights(keyed_docs, model, hot_ngrams, shards)]
    joined_dfs += [
        _score_pass(keyed_docs, model, copies, shards)
        for copies in _plan_passes(model, shards, max_passes)
    ]
    partial_sums = [
        materialize_and_clean_shuffles(
            map_shards(df, shards, partial(_merge_partial_sums, shards), _SUMS.schema)
        )
        for df in joined_dfs
    ]

    schema = "key long, n_tokens long, weight double"
    totals = map_shards(reduce(DataFrame.union, partial_sums), shards, _total, schema)
    log_probability = model.unknown * col("n_tokens") + WEIGHT_STEP * col("weight")
    scores = totals.select(
        "key", "n_tokens", exp(-log_probability / col("n_tokens")).alias("perplexity")
    )
    return join_results(docs, document_key(), materialize_and_clean_shuffles(scores))


def classify_quality(
    scored_docs: DataFrame, lower: float = 0.01, upper: float = 0.9
) -> DataFrame:
    """Add a ``kept`` flag for documents whose ``perplexity`` is between two quantiles for their ``lang``.

    Text above ``upper`` is garbled or in another language, and text below ``lower`` is repetitive. The
    inclusive bounds are added as ``min_perplexity`` and ``max_perplexity``. Quantiles are exact over all
    documents after bucketing perplexity in 0.1% steps, so a language of any size needs only a few
    thousand counts. Null ``lang`` forms its own group. Texts with no words are never kept.
    """
    bucket = floor(1000 * ln("perplexity"))
    language_key = struct("lang")
    has_words = col("n_tokens") > 1
    quantiles = percentile(bucket, [lower, upper]).alias("steps")
    bounds = (
        scored_docs.where(has_words).groupBy(language_key.alias("key")).agg(quantiles)
    )
    [bounds_col] = unused_column_names(scored_docs, "steps")
    min_bucket = floor(col(bounds_col)[0])
    max_bucket = ceil(col(bounds_col)[1])
    quality_columns = {
        "min_perplexity": exp(min_bucket / 1000),
        "max_perplexity": exp((max_bucket + 1) / 1000),
        "kept": has_words & bucket.between(min_bucket, max_bucket),
    }
    with_bounds = join_results(
        scored_docs,
        language_key,
        broadcast_if_small(bounds.withColumnRenamed("steps", bounds_col)),
    )
    return with_bounds.withColumns(quality_columns).drop(bounds_col)


def _join_weights(
    keyed_docs: DataFrame, model: KneserNeyModel, hot_ngrams: int, shards: int
) -> DataFrame:
    """Join with the weights table to get per-document token counts and partial weight sums."""
    weights = model.weights
    with releasing_shuffles(keyed_docs.sparkSession):
        hot_weights = _get_top_ngram_weights(weights, hot_ngrams)
        bloom_filter = BloomFilter(weights.select("gram")).to_numpy()
    summaries = keyed_docs.sparkSession.sparkContext.broadcast(
        (hot_weights, bloom_filter)
    )

    count_batch = partial(_count_ngrams, model.smoothing.sharding, summaries, shards)
    counts = map_arrow_batches(keyed_docs, count_batch, _COUNTS.schema)
    packed_weights = map_arrow_batches(
        weights.select("gram", "weight"),
        partial(_pack_model_weights, shards),
        _COUNTS.schema,
    )
    return map_shards(
        counts.union(packed_weights), shards, partial(_join_shard, shards), _SUMS.schema
    )


def _get_top_ngram_weights(weights: DataFrame, size: int) -> pd.Series:
    """Return the weights of up to ``size`` of the most frequent n-grams."""
    top_ngrams = most_frequent(weights, size).select("gram", "weight").toArrow()
    return pd.Series(top_ngrams["weight"].to_numpy(), top_ngrams["gram"].to_numpy())


def _count_ngrams(
    sharding: Sharding, summaries: Broadcast, shards: int, batch: pa.RecordBatch
) -> pa.Table:
    """For each document, emit a count per n-gram that needs a lookup and one record of map-side totals."""
    hot_weights, bloom_filter = summaries.value
    columns, lengths = sharding.token_columns(batch["text"])
    ngrams, token_indices = weight_lookup_keys(sharding, columns)
    hot_indices = hot_weights.index.get_indexer(ngrams)
    doc_keys = batch["key"].to_numpy()
    doc_indices = np.repeat(np.arange(len(doc_keys)), lengths)[token_indices]
    hot_misses = np.flatnonzero(hot_indices < 0)
    bloom_hits = hot_misses[may_contain(bloom_filter, ngrams[hot_misses])]

    cold_ngrams = pd.DataFrame(
        {"key": doc_keys[doc_indices[bloom_hits]], "gram": ngrams[bloom_hits]}
    )
    counts = (
        cold_ngrams.groupby(["key", "gram"], sort=False)
        .size()
        .reset_index(name="count")
    )
    hot_sums = group_sums(
        doc_indices, np.append(hot_weights.to_numpy(), 0)[hot_indices]
    )
    # Use the document key in place of the n-gram to distribute these records across shards.
    totals = pd.DataFrame(
        {
            "key": doc_keys,
            "gram": doc_keys,
            "count": 0,
            "repeats": 1,
            "tokens": lengths,
            "weight": hot_sums,
        }
    )
    records = pd.concat([counts.assign(repeats=0, tokens=0, weight=0), totals])
    return _COUNTS.pack(records.gram.to_numpy().view(np.uint64), shards, records)


def _pack_model_weights(shards: int, batch: pa.RecordBatch) -> pa.Table:
    """Pack the model side of the join, with ``key``, ``count``, ``repeats`` and ``tokens`` set to zero."""
    records = batch.to_pandas().assign(key=0, count=0, repeats=0, tokens=0)
    return _COUNTS.pack(records.gram.to_numpy().view(np.uint64), shards, records)


def _join_shard(shards: int, rows: pa.Table) -> pa.Table:
    """Join one shard's n-gram counts with the model weights and sum by document."""
    records = pd.DataFrame(_COUNTS.unpack(rows), copy=False)
    is_model_record = (records["count"] == 0) & (records.repeats == 0)
    model_records = records[is_model_record]
    records = records[~is_model_record]
    weights = np.append(model_records.weight, 0)[
        pd.Index(model_records.gram).get_indexer(records.gram)
    ]
    records = records[["key", *_TOTALS]].assign(
        weight=records.weight + records["count"] * weights
    )
    return _pack_sums(shards, records)


def _plan_passes(
    model: KneserNeyModel, tasks: int, max_passes: int
) -> list[np.ndarray]:
    """Return the replica count of every model shard for each pass. Each shard is in exactly one pass.

    ``tasks`` is the number of tasks the text requires, allocated to shards by training token count.
    """
    shards = model.smoothing.sharding.shards
    shard_sizes = model.shards.select("shard", "tokens").dropna().toArrow()
    token_counts = np.ones(shards)
    token_counts[shard_sizes["shard"].to_numpy()] = shard_sizes["tokens"].to_numpy()
    copies = np.ceil(
        np.maximum(token_counts / token_counts.mean(), 1) * tasks / shards
    ).astype(np.int64)
    num_passes = max(
        min(
            max_passes,
            shards // model.shards.sparkSession.sparkContext.defaultParallelism,
        ),
        1,
    )
    return [
        copies * (np.arange(shards) % num_passes == pass_index)
        for pass_index in range(num_passes)
    ]


def _score_pass(
    keyed_docs: DataFrame, model: KneserNeyModel, copies: np.ndarray, shards: int
) -> DataFrame:
    """Compute per-document partial weight sums for the model shards in one pass."""
    sharding = model.smoothing.sharding
    shard_ids = np.repeat(np.arange(len(copies)), copies)
    assignments = pa.table(
        {"home": shard_ids, "shard": np.arange(len(shard_ids), dtype=np.int32)}
    )
    replicas = model.shards.drop("tokens").withColumnRenamed("shard", "home")
    replicas = replicas.join(
        broadcast(keyed_docs.sparkSession.createDataFrame(assignments)), "home"
    ).drop("home")
    occurrences = map_arrow_batches(
        keyed_docs,
        partial(_count_occurrences, sharding, copies),
        _occurrences_layout(sharding).schema,
    )
    combined = occurrences.unionByName(replicas, allowMissingColumns=True)
    return map_shards(
        combined,
        len(shard_ids),
        partial(_score_occurrences, model.smoothing, shards),
        _SUMS.schema,
    )


def _occurrences_layout(sharding: Sharding) -> RecordLayout:
    return RecordLayout(
        hashes=("key",), numbers=(*sharding.fields, "uses"), per_run=("key",)
    )


def _count_occurrences(
    sharding: Sharding, copies: np.ndarray, batch: pa.RecordBatch
) -> pa.Table:
    """Count this pass's highest-order n-grams per document and route each to one replica of its shard."""
    columns, lengths = sharding.token_columns(batch["text"])
    selected_indices = np.flatnonzero(copies[sharding.homes(columns)])
    doc_keys = np.repeat(batch["key"].to_numpy(), lengths)
    group_ids, (doc_keys, *columns) = factorize_rows(
        [column[selected_indices] for column in (doc_keys, *columns)]
    )
    shard_ids = sharding.homes(columns)
    task_ids = run_offsets(copies)[shard_ids] + doc_keys % copies[shard_ids]
    records = dict(
        zip(sharding.fields, columns), key=doc_keys, uses=np.bincount(group_ids)
    )
    return _occurrences_layout(sharding).pack(
        task_ids.view(np.uint64), int(copies.sum()), records
    )


def _score_occurrences(smoothing: Smoothing, shards: int, rows: pa.Table) -> pa.Table:
    layout = _occurrences_layout(smoothing.sharding)
    shard_weights = ShardWeights(smoothing, rows)
    partial_sums = []
    for chunk in layout.unpack_in_parts(layout.own_rows(rows), PART_BYTES):
        quantized_weights = shard_weights.of(
            [chunk[name] for name in smoothing.sharding.fields]
        )
        records = pd.DataFrame(
            {"key": chunk["key"], "weight": chunk["uses"] * quantized_weights}
        )
        partial_sums.append(records.groupby("key", as_index=False, sort=False).sum())
    return _pack_sums(shards, pd.concat(partial_sums).assign(repeats=0, tokens=0))


def _merge_partial_sums(shards: int, rows: pa.Table) -> pa.Table:
    return _pack_sums(shards, pd.DataFrame(_SUMS.unpack(rows), copy=False))


def _pack_sums(shards: int, records: pd.DataFrame) -> pa.Table:
    sums = records.groupby("key", as_index=False, sort=False).sum()
    return _SUMS.pack(sums.key.to_numpy(), shards, sums)


def _total(rows: pa.Table) -> pa.Table:
    """Compute per-document totals, dividing by ``repeats`` so duplicate rows are not double-counted."""
    records = _SUMS.unpack(rows)
    doc_indices, doc_keys = pd.factorize(records["key"])
    row_counts, token_counts, weight_sums = (
        np.bincount(doc_indices, records[name]) for name in _TOTALS
    )
    return pa.table(
        {
            "key": doc_keys.view(np.int64),
            "n_tokens": (token_counts / row_counts).astype(np.int64),
            "weight": weight_sums / row_counts,
        }
    )
