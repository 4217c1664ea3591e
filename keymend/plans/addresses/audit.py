"""Consistency checks between the civic and GIS address systems, before and after linking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from keymend.functions.text import null_if_empty, build_match_key
from keymend.operators.components import with_clusters
from keymend.operators.joins import skew_join
from keymend.plans.addresses.keys import civic_key
from keymend.plans.addresses.linking import first_id_by_key
from keymend.sources.workspace import materialize

# A theta sketch of 2^15 hashes is exact below that many keys and within about 0.6% above.
_SKETCH_LOG2 = 15


def preview_links(civic: DataFrame, gis: DataFrame) -> DataFrame:
    """Report each civic address's number of GIS matches and whether its link would change."""
    matches = first_id_by_key(gis, build_match_key("address"), "object_id")
    status_sql = """CASE WHEN key IS NULL THEN 'null_key'
                     WHEN key = '' THEN 'blank_key'
                     WHEN holders IS NULL THEN 'no_match'
                     WHEN holders > 1 THEN 'ambiguous'
                     ELSE 'unique' END"""
    return skew_join(
        civic.withColumn("key", civic_key()), matches, "key", "left"
    ).selectExpr(
        "address_id",
        f"{status_sql} AS status",
        "coalesce(holders, 0) AS candidates",
        "gis_object_id AS old_link",
        "coalesce(object_id, gis_object_id) AS new_link",
        "NOT coalesce(object_id, gis_object_id) <=> gis_object_id AS changed",
    )


def reconcile_keys(civic: DataFrame, gis: DataFrame) -> DataFrame:
    """Classify each address key as civic-only, GIS-only, one-to-one or duplicated."""
    combined = civic.select(civic_key().alias("address_key"), "address_id").unionByName(
        gis.select(build_match_key("address").alias("address_key"), "object_id"),
        allowMissingColumns=True,
    )
    relation_sql = """CASE WHEN gis_count = 0 THEN 'civic_only'
                       WHEN civic_count = 0 THEN 'gis_only'
                       WHEN civic_count + gis_count = 2 THEN 'one_to_one'
                       ELSE 'duplicated' END"""
    return (
        combined.filter("address_key <> ''")
        .groupBy("address_key")
        .agg(
            count("address_id").alias("civic_count"),
            count("object_id").alias("gis_count"),
            F.min("address_id").alias("first_address_id"),
            F.min("object_id").alias("first_object_id"),
        )
        .withColumn("relation", expr(relation_sql))
    )


def find_road_mismatches(
    civic: DataFrame, gis: DataFrame, roads: DataFrame
) -> DataFrame:
    """Return civic addresses whose road differs from the road of their matching GIS address."""
    first_point = F.min(struct("object_id", build_match_key("road").alias("gis_road")))
    points = gis.groupBy(build_match_key("address").alias("key")).agg(
        first_point.alias("point")
    )
    keyed_civic = civic.select(
        "address_id",
        civic_key().alias("key"),
        build_match_key("part3").alias("civic_road"),
    )
    # Equal road names have equal ids, so only the few name mismatches need an id lookup.
    candidates = (
        skew_join(keyed_civic, points.filter("key <> ''"), "key")
        .select("address_id", "civic_road", "point.*")
        .filter("NOT civic_road <=> gis_road")
    )
    road_ids = first_id_by_key(
        roads, null_if_empty(build_match_key("road_name")), "row_id"
    )
    for road_col in ("civic_road", "gis_road"):
        road_lookup = road_ids.selectExpr(
            f"key AS {road_col}", f"row_id AS {road_col}_id"
        )
        candidates = skew_join(candidates, road_lookup, road_col, "left")
    return candidates.filter("NOT civic_road_id <=> gis_road_id").select(
        "address_id", "object_id", "civic_road_id", "gis_road_id"
    )


def cluster_addresses(civic: DataFrame, gis: DataFrame) -> DataFrame:
    """Cluster civic and GIS records that are connected by equal keys or stored links.

    Records with the same key are first collapsed into one node, so the graph contains only the
    stored links between different keys.
    """
    records = _union_address_records(civic, gis)
    representatives = (
        records.filter("key <> ''").groupBy("key").agg(F.min("record").alias("first"))
    )
    records = materialize(
        skew_join(records, representatives, "key", "left").selectExpr(
            "record", "link", "coalesce(first, record) AS node"
        )
    )
    link_sources = records.selectExpr("link", "node AS src")
    link_targets = records.filter("record.side = 'gis'").selectExpr(
        "record.id AS link", "node AS dst"
    )
    return with_clusters(
        records, skew_join(link_sources, link_targets, "link")
    ).selectExpr(
        "record.*",
        "first_node.side AS cluster_side",
        "first_node.id AS cluster_id",
        "cluster_size",
    )


def estimate_overlap(civic: DataFrame, gis: DataFrame, roads: DataFrame) -> DataFrame:
    """Estimate the number of distinct address and road keys in each system and in their intersection.

    Each task aggregates its keys into theta sketches, so only the sketches are shuffled.
    """
    sources = [
        ("address", True, civic, civic_key()),
        ("address", False, gis, build_match_key("address")),
        ("road", True, roads, build_match_key("road_name")),
        ("road", False, gis, build_match_key("road")),
    ]
    # Seed each link type with a blank key so that both output rows appear even for empty inputs.
    keys = civic.sparkSession.sql(
        "VALUES ('address', true, ''), ('road', true, '') AS t(link, is_local, key)"
    )
    for link_type, is_local, df, key in sources:
        keys = keys.union(df.select(lit(link_type), lit(is_local), key))
    key = null_if_empty("key")
    is_local = col("is_local")
    sketches = keys.groupBy("link").agg(
        theta_sketch_agg(when(is_local, key), _SKETCH_LOG2).alias("local"),
        theta_sketch_agg(when(~is_local, key), _SKETCH_LOG2).alias("gis"),
    )
    return sketches.select(
        "link",
        theta_sketch_estimate("local").alias("local_keys"),
        theta_sketch_estimate("gis").alias("gis_keys"),
        theta_sketch_estimate(theta_intersection("local", "gis")).alias("shared_keys"),
    )


def _union_address_records(civic: DataFrame, gis: DataFrame) -> DataFrame:
    """Union civic and GIS addresses. ``record`` is a (side, id) struct that sorts civic addresses first."""
    civic_records = civic.select(
        expr("('civic' AS side, address_id AS id)").alias("record"),
        civic_key().alias("key"),
        col("gis_object_id").alias("link"),
    )
    gis_records = gis.select(
        expr("('gis' AS side, object_id AS id)"), build_match_key("address"), lit(None)
    )
    return civic_records.union(gis_records)
