"""Joins, subqueries and grouping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from keymend.functions.text import normalize_name, build_match_key
from keymend.operators.joins import (
    enrich,
    link,
    not_in,
    scalar_lookup,
    semi_join,
    skew_join,
)
from keymend.operators.reachability import transitive_closure
from keymend.plans.addresses.keys import CIVIC_PARTS
from keymend.plans.addresses.linking import first_id_by_key
from keymend.plans.groups.membership import get_nesting_edges
from keymend.plans.logins.catalog import LOGIN_KEYS, classify_logins, view
from keymend.plans.logins.database_users import explode_login_databases
from keymend.sources.tables import read_extract, read_extracts


def dated_asset_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join asset lines to their headers to add the posting timestamp."""
    assets, headers = read_extracts(spark, folder, "asset_lines", "ledger_headers")
    return skew_join(assets, headers, "doc_id").select(
        "asset_id", "doc_id", "amount", "posted_at"
    )


def principals_with_access(spark: SparkSession, folder: str) -> DataFrame:
    """Left join principals to their access flags, which are null if no access row matches."""
    catalog = classify_logins(read_extract(spark, folder, "login_catalog"))
    access = (
        view(catalog, "access")
        .select(*LOGIN_KEYS, "has_access", "deny_login")
        .distinct()
    )
    return skew_join(
        view(catalog, "principals").select(LOGIN_KEYS), access, LOGIN_KEYS, "left"
    )


def sql_logins_with_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich modern SQL logins with both password policy flags in a single lookup."""
    catalog = classify_logins(read_extract(spark, folder, "login_catalog"))
    logins = catalog.filter("is_modern AND is_sql").select(LOGIN_KEYS)
    flag_columns = ["is_policy_checked", "is_expiration_checked"]
    return enrich(logins, view(catalog, "policy"), LOGIN_KEYS, flag_columns)


def points_on_listed_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Return GIS addresses whose road is in the roads table, ignoring case and spaces."""
    gis, roads = read_extracts(spark, folder, "gis_addresses", "roads")
    road_lookup = first_id_by_key(roads, build_match_key("road_name"), "row_id")
    return link(gis, road_lookup, ["road"], ["key"], skip_blank=True).select(
        "object_id", "road", "row_id"
    )


def addresses_on_the_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return civic addresses whose three concatenated parts match a GIS address."""
    civic, gis = read_extracts(spark, folder, "civic_addresses", "gis_addresses")
    gis_lookup = first_id_by_key(gis, build_match_key("address"), "object_id")
    return link(civic, gis_lookup, CIVIC_PARTS, ["key"], skip_blank=True).select(
        "address_id", "object_id"
    )


def capital_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger lines of documents that have asset lines."""
    lines, assets = read_extracts(spark, folder, "ledger_lines", "asset_lines")
    return semi_join(lines, assets, "doc_id").select("line_id", "doc_id", "amount")


def lines_without_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines with no matching header, using SQL ``NOT IN`` semantics for a null ``doc_id``."""
    lines, headers = read_extracts(spark, folder, "ledger_lines", "ledger_headers")
    return not_in(lines, "doc_id", headers).select("line_id", "doc_id", "amount")


def lines_posted_apart(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines whose posting timestamp differs from their header's. Fails on duplicate headers."""
    lines, headers = read_extracts(spark, folder, "ledger_lines", "ledger_headers")
    enriched = scalar_lookup(lines, headers, "doc_id", "posted_at", "header_posted_at")
    mismatched = enriched.filter("posted_at <> header_posted_at")
    return mismatched.select("line_id", "posted_at", "header_posted_at")


def relink_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each SQL login with each non-system database on its server, to check for orphaned users."""
    servers, catalog = read_extracts(spark, folder, "servers", "login_catalog")
    logins = (
        classify_logins(catalog).filter("is_sql").select(LOGIN_KEYS).dropna().distinct()
    )
    return explode_login_databases(logins, servers)


def nested_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (group, ancestor) pair with its minimum nesting depth."""
    paths = transitive_closure(
        get_nesting_edges(read_extract(spark, folder, "directory_entries"))
    )
    return paths.toDF("group_dn", "ancestor_dn", "depth")


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return account names used by more than one directory entry."""
    entries = read_extract(spark, folder, "directory_entries")
    counts = entries.groupBy(normalize_name("account").alias("login")).agg(
        count("account").alias("entries")
    )
    return counts.filter("entries > 1")
