"""Approximate nearest neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors have a ``vec_id`` and an ``embedding``. They are hash-partitioned into shards by id, so duplicate
vectors do not cause skew. Queries are partitioned into blocks, and a shuffle join pairs every block
with every shard: neither side is broadcast, and a task holds one shard and one block at a time.

Rows are ignored if their id is null, or their vector is null, empty, all zeros or has a null or
non-finite component. Rows are deduplicated by id, keeping the smallest vector. Vectors of different
dimensions are never neighbours. The result is empty if there are no vectors or no queries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from keymend.llm.frames import limit_batch_size, materialize_and_clean_shuffles
from keymend.llm.vantage_tree import KnnSearch, VantageTree, build_tree
from keymend.operators.joins import broadcast_if_small, force_shuffle_join

# Sizes are in vector components, so they bound memory regardless of vector dimension.
SHARD_SIZE = 1 << 19
BLOCK_SIZE = 1 << 17

_INDEX_SCHEMA = "length int, part long, ids array<long>, components array<double>, radii array<double>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def build_index(vectors: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Build a materialized index of all vectors, with one tree per row. It can be saved and reloaded."""
    return materialize_and_clean_shuffles(
        _partition_vectors(vectors, shard_size)
        .groupBy("length", "part")
        .applyInArrow(_index_shard, _INDEX_SCHEMA)
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    factor: float = 1.0,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``rank``, ``vec_id`` and distance (``score``) of the ``k`` nearest vectors per ``query_id``.

    A ``factor`` of 1 gives an exact search. Larger values prune more, and each returned distance is at
    most ``factor`` times the true distance at that rank. Scores are always exact, and ties go to the
    smaller id. The vector with the same id as the query is excluded.
    """
    if factor < 1 or k < 1:
        raise ValueError("k and the pruning factor must be at least 1")
    limit_batch_size(index.sparkSession)
    blocks = _partition_vectors(queries, block_size).groupBy(
        "length", col("part").alias("block")
    )
    blocks = materialize_and_clean_shuffles(
        blocks.agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
    )

    def replicate_rows(
        partition_col: str, df: DataFrame, other_df: DataFrame
    ) -> DataFrame:
        max_partition_ids = broadcast_if_small(
            other_df.groupBy("length").agg(F.max(partition_col).alias(partition_col))
        )
        return force_shuffle_join(
            df.join(max_partition_ids, "length").withColumn(
                partition_col, explode(sequence(lit(0), partition_col))
            )
        )

    shard_block_pairs = replicate_rows("block", index, blocks).join(
        replicate_rows("part", blocks, index), ["length", "part", "block"]
    )
    candidates = shard_block_pairs.mapInArrow(
        partial(_search_shards, k=k, factor=factor), _RESULT_SCHEMA
    )
    # Spark also applies the rank limit within each task, before the shuffle.
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if ``ground_truth`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(True).alias("hit"))
    [hit_rate] = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .selectExpr("avg(nvl2(hit, 1, 0))")
        .first()
    )
    return 1.0 if hit_rate is None else hit_rate


def _partition_vectors(vectors: DataFrame, partition_size: int) -> DataFrame:
    """Return valid vectors with their ``length`` and ``part``, about ``partition_size`` components per part."""
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists(embedding, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(col("vec_id").cast("long"), "embedding")
    num_partitions = ceil(F.sum(size(embedding)) / partition_size).alias("parts")
    partition_counts = broadcast_if_small(
        valid_vectors.groupBy(size(embedding).alias("length")).agg(num_partitions)
    )
    return (
        valid_vectors.groupBy("vec_id")
        .agg(F.min(embedding).alias("embedding"))
        .withColumn("length", size(embedding))
        .join(partition_counts, "length")
        .select(
            "length",
            pmod(xxhash64("vec_id"), "parts").alias("part"),
            "vec_id",
            "embedding",
        )
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _index_shard(shard: pa.Table) -> pa.Table:
    tree = build_tree(
        shard["vec_id"].to_numpy(), _to_matrix(shard["embedding"].combine_chunks())
    )
    row = shard.select(["length", "part"]).slice(0, 1)
    for name, values in zip(("ids", "components", "radii"), tree):
        row = row.append_column(
            name, pa.ListArray.from_arrays([0, values.size], values.ravel())
        )
    return row


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, factor: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *tree_arrays, block in zip(
            batch["ids"], batch["components"], batch["radii"], batch["queries"]
        ):
            ids, components, radii = (array.values.to_numpy() for array in tree_arrays)
            tree = VantageTree(ids, components.reshape(len(ids), -1), radii)
            query_ids = block.values.field("vec_id").to_numpy()
            search = KnnSearch(
                tree, query_ids, _to_matrix(block.values.field("embedding")), k, factor
            )
            valid_idx = np.nonzero(np.isfinite(search.distances))
            yield pa.record_batch(
                {
                    "query_id": query_ids[valid_idx[0]],
                    "vec_id": search.ids[valid_idx],
                    "score": search.distances[valid_idx],
                }
            )
