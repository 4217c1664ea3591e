"""Fuzzy matching of road names and addresses. All searches are exhaustive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from keymend.functions.text import build_match_key
from keymend.operators.edit_distance import find_fuzzy_matches
from keymend.operators.joins import skew_join
from keymend.operators.set_similarity import find_similar_sets
from keymend.plans.addresses.keys import civic_key, house_number
from keymend.plans.addresses.linking import first_id_by_key
from keymend.sources.workspace import materialize


def fuzzy_match_roads(gis: DataFrame, roads: DataFrame, max_edits: int) -> DataFrame:
    """Find the closest match in ``roads`` for each GIS road name that has no exact match."""
    source_df = gis.select(build_match_key("road").alias("key"))
    reference_df = roads.select(
        build_match_key("road_name").alias("key"), col("row_id").alias("id")
    )
    key_counts = materialize(_count_keys(source_df, reference_df))
    return _find_nearest_matches(key_counts, max_edits, within=[]).selectExpr(
        "key AS road_key",
        "wanted AS address_count",
        "best.id AS row_id",
        "best.distance",
    )


def fuzzy_match_addresses(
    civic: DataFrame, gis: DataFrame, max_edits: int
) -> DataFrame:
    """Find the closest GIS address with the same house number for each unmatched civic address."""
    source_df = civic.select("address_id", civic_key().alias("key"))
    reference_df = gis.select(
        build_match_key("address").alias("key"), col("object_id").alias("id")
    )
    key_counts = _count_keys(source_df.select("key"), reference_df).withColumn(
        "house", house_number("key")
    )
    best_matches = _find_nearest_matches(
        materialize(key_counts.filter("house <> ''")), max_edits, within=["house"]
    )
    return skew_join(source_df, best_matches, "key").selectExpr(
        "address_id",
        "best.id AS object_id",
        "best.distance",
        "coalesce(candidates, 0) AS candidates",
    )


def find_similar_road_names(roads: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of road names with a trigram Jaccard similarity of at least ``threshold``."""
    road_keys = first_id_by_key(roads, build_match_key("road_name"), "row_id").filter(
        "length(key) >= 3"
    )
    trigrams_sql = "array_distinct(transform(sequence(1, length(key) - 2), i -> substr(key, i, 3)))"
    pairs = find_similar_sets(
        road_keys.selectExpr("row_id AS id", f"{trigrams_sql} AS elements"), threshold
    )
    return pairs.selectExpr("id_a AS row_id_a", "id_b AS row_id_b", "similarity")


def _count_keys(source_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return the source and reference row counts and minimum reference ``id`` for each non-empty key."""
    return (
        source_df.unionByName(reference_df, allowMissingColumns=True)
        .filter("key <> ''")
        .groupBy("key")
        .agg(
            count_if(isnull("id")).alias("wanted"),
            count("id").alias("known"),
            F.min("id").alias("id"),
        )
    )


def _find_nearest_matches(
    key_counts: DataFrame, max_edits: int, within: list[str]
) -> DataFrame:
    """Return each unmatched key with its number of fuzzy ``candidates`` and the ``best`` match."""
    unmatched_keys = key_counts.filter("known = 0")
    reference_keys = key_counts.filter("known > 0")
    matches = find_fuzzy_matches(
        unmatched_keys, reference_keys, "key", max_edits, within, carry=["id", "known"]
    )
    best_matches = matches.groupBy("key").agg(
        F.min(struct("distance", "id")).alias("best"),
        F.sum("known").alias("candidates"),
    )
    return unmatched_keys.join(best_matches, "key", "left")
