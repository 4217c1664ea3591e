"""Address jobs and reports that run on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from keymend.plans.addresses import audit, fuzzy, match_model
from keymend.sources.jobs import Job
from keymend.sources.tables import read_extract, read_extracts

_BOTH = "civic_addresses", "gis_addresses"


def address_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which civic addresses have a unique match, an ambiguous match or no match."""
    return audit.preview_links(*read_extracts(spark, folder, *_BOTH))


def address_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses that are missing or duplicated in either system."""
    return audit.reconcile_keys(*read_extracts(spark, folder, *_BOTH))


def address_road_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find civic addresses linked to a GIS address on a different road."""
    return audit.find_road_mismatches(*read_extracts(spark, folder, *_BOTH, "roads"))


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster address records connected by matching text or stored links."""
    return audit.cluster_addresses(*read_extracts(spark, folder, *_BOTH))


def address_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many addresses and roads the two systems share."""
    return audit.estimate_overlap(*read_extracts(spark, folder, *_BOTH, "roads"))


def road_fuzzy_match(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """Match each unknown GIS road name to the closest known road by edit distance."""
    return fuzzy.fuzzy_match_roads(
        *read_extracts(spark, folder, "gis_addresses", "roads"), max_edits
    )


def address_fuzzy_match(
    spark: SparkSession, folder: str, max_edits: int = 2
) -> DataFrame:
    """Match each misspelt civic address to the closest GIS address by edit distance."""
    return fuzzy.fuzzy_match_addresses(*read_extracts(spark, folder, *_BOTH), max_edits)


def similar_road_names(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Find likely duplicates in the roads table by name similarity."""
    return fuzzy.find_similar_road_names(
        read_extract(spark, folder, "roads"), threshold
    )


def address_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted match and confidence score for each civic address."""
    return match_model.match_addresses(
        *read_extracts(spark, folder, *_BOTH)
    ).predictions
