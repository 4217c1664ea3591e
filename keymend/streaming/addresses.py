"""Incrementally maintain address links as civic and GIS addresses arrive.

A stream-stream join would keep every pair that shares a join key, in a single task per key. Only
the minimum object ID per key is needed, so that is stored instead, and each batch relinks only the
civic addresses whose key has a new minimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull

from keymend.functions.text import build_match_key
from keymend.operators.joins import skew_join
from keymend.plans.addresses.keys import civic_key
from keymend.sources.stored_table import StoredTable
from keymend.streaming.runner import RunningStream, Target, process_batches


def maintain_links(
    civic_df: DataFrame, gis_df: DataFrame, target: Target
) -> RunningStream:
    """Maintain each civic address's GIS link and whether any GIS address has ``matched`` it so far."""
    spark = civic_df.sparkSession
    gis_keys_table = StoredTable(
        spark, target.path("map_keys"), "key string, object_id bigint", "key"
    )
    links_table = StoredTable(
        spark,
        target.path("links"),
        "address_id bigint, key string, gis_object_id bigint, matched boolean",
        key="address_id",
        lookup_by="key",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        gis_keys_table.apply(
            batch_id, _get_keys_to_update(batch_df, gis_keys_table, batch_id)
        )
        updated_keys_df = gis_keys_table.upserted_by(batch_id)
        existing_df = links_table.read(batch_id, matching=updated_keys_df.select("key"))
        new_df = batch_df.filter("address_id IS NOT NULL").drop("object_id")
        gis_keys_df = gis_keys_table.read(matching=batch_df.select("key"))
        relinked_df = skew_join(
            new_df.unionByName(existing_df.drop("matched")), gis_keys_df, "key", "left"
        )
        linked_id = coalesce("object_id", "gis_object_id")
        links_table.apply(
            batch_id,
            relinked_df.withColumns(
                {"gis_object_id": linked_id, "matched": isnotnull("object_id")}
            ),
        )

    combined_df = civic_df.select(
        "address_id", civic_key().alias("key"), "gis_object_id"
    ).unionByName(
        gis_df.select(build_match_key("address").alias("key"), "object_id"),
        allowMissingColumns=True,
    )
    query = target.start(spark, process_batches(combined_df, process_batch))
    return RunningStream(query, lambda: links_table.read().drop("key"))


def _get_keys_to_update(
    batch_df: DataFrame, gis_keys_table: StoredTable, batch_id: int
) -> DataFrame:
    """Return the keys in the batch that are new or have a smaller object ID than the stored one."""
    candidates_df = batch_df.dropna(subset=["key", "object_id"])
    stored_df = gis_keys_table.read(batch_id, matching=candidates_df.select("key"))
    return (
        candidates_df.groupBy("key")
        .agg(F.min("object_id").alias("object_id"))
        .join(stored_df.toDF("key", "stored_id"), "key", "left")
        .filter("stored_id IS NULL OR object_id < stored_id")
    )
