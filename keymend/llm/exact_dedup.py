"""Exact deduplication: documents are grouped by a 128-bit hash, then compared byte for byte.

Texts are shuffled once, and each task emits only one row per duplicate group, regardless of its size.

Both public functions compare texts after collapsing whitespace, unless a custom ``content``
expression is given. Null text is treated as the empty string, texts are never truncated,
and empty input produces an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, struct, unhex, when

from keymend.llm.frames import (
    join_results,
    first_document_per_group,
    unused_column_names,
    materialize_and_clean_shuffles,
)
from keymend.llm.words import collapse_whitespace
from keymend.operators.joins import broadcast_if_small

Fingerprint = Callable[[Column], Column]


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Crafted collisions are harmless, as the content is also compared."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame, content: Column | None = None, fingerprint: Fingerprint = md5_bytes
) -> DataFrame:
    """Add ``keep_id`` (the smallest id in the duplicate group), ``group_size`` and ``kept`` to every row.

    A null id is kept only if its group has no non-null id. Repeated rows each count towards the
    group size and all get the same values.
    """
    content = _resolve_content(content)
    hashed = docs.select(
        "doc_id", fingerprint(content).alias("hash"), content.alias("content")
    )
    groups = materialize_and_clean_shuffles(
        _aggregate_duplicate_groups(hashed).drop("content")
    )
    [flag_col] = unused_column_names(docs, "collides")
    colliding_hashes = groups.groupBy("hash").count().filter("count > 1")
    collisions = broadcast_if_small(
        colliding_hashes.select(col("hash").alias("key"), lit(True).alias(flag_col))
    )

    if collisions.isEmpty():
        annotated = join_results(
            docs, fingerprint(content), groups.withColumnRenamed("hash", "key")
        )
    else:
        # Include the full content in the join key only for rows with a hash collision.
        join_condition = col("hash") == col("key")
        by_hash = groups.join(collisions, join_condition, "left_anti")
        by_content = materialize_and_clean_shuffles(
            _aggregate_duplicate_groups(
                hashed.join(collisions, join_condition, "left_semi")
            )
        )
        groups = by_hash.unionByName(by_content, allowMissingColumns=True).select(
            struct("hash", "content").alias("key"), "keep_id", "group_size"
        )
        join_key = struct(
            fingerprint(content).alias("hash"),
            when(col(flag_col), content).alias("content"),
        )
        annotated = join_results(
            join_results(docs, fingerprint(content), collisions), join_key, groups
        ).drop(flag_col)
    return annotated.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, fingerprint: Fingerprint = md5_bytes
) -> DataFrame:
    """Keep exactly one unmodified row per distinct text, choosing the smallest id (nulls last)."""
    content = _resolve_content(content)
    return first_document_per_group(
        docs, [fingerprint(content).alias("hash"), content.alias("content")]
    ).select("row.*")


def _resolve_content(content: Column | None) -> Column:
    return (
        collapse_whitespace("text") if content is None else coalesce(content, lit(""))
    )


def _aggregate_duplicate_groups(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy("hash", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
