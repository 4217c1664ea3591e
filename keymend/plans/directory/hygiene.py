"""Data quality checks for stale accounts, dangling references and duplicate identities."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    isnull,
    lit,
    lower,
    posexplode,
    when,
)

from keymend.functions.text import normalize_name
from keymend.functions.times import filetime_to_timestamp
from keymend.operators.components import with_clusters
from keymend.operators.joins import skew_join
from keymend.plans.directory.entries import is_disabled, is_person, is_user

IDENTIFYING_ATTRIBUTES = ("account", "mail", "employee_id")


def classify_account_activity(
    entries: DataFrame, as_of_date: date, max_idle_days: int
) -> DataFrame:
    """Classify each user as disabled, never used, dormant (idle over ``max_idle_days``) or active."""
    state = (
        when(is_disabled(), "disabled")
        .when(isnull("idle_days"), "never")
        .when(col("idle_days") > max_idle_days, "dormant")
        .otherwise("active")
    )
    return (
        entries.filter(is_user())
        .withColumn("last_logon_at", filetime_to_timestamp("last_logon"))
        .withColumn(
            "idle_days", date_diff(lit(as_of_date), col("last_logon_at").cast("date"))
        )
        .select("dn", "account", "last_logon_at", "idle_days", state.alias("state"))
    )


def find_dangling_references(entries: DataFrame) -> DataFrame:
    """Return manager and member references to nonexistent entries, with occurrence counts."""
    # Prepend the manager to the members so that position 0 identifies it after the explode.
    exploded = entries.selectExpr(
        "dn",
        "posexplode(concat(array(manager), coalesce(members, array()))) AS (place, target)",
    )
    references = exploded.filter("target IS NOT NULL").selectExpr(
        "lower(dn) AS dn",
        "if(place = 0, 'manager', 'members') AS attribute",
        "lower(target) AS target_dn",
    )
    existing_dns = entries.selectExpr("lower(dn) AS target_dn")
    return (
        skew_join(references, existing_dns, "target_dn", "left_anti")
        .groupBy("dn", "attribute", "target_dn")
        .agg(count("*").alias("occurrences"))
    )


def cluster_identities(entries: DataFrame) -> DataFrame:
    """Cluster person entries that share an account, mail or employee id, directly or transitively.

    Each entry is linked only to the lowest DN with the same value, so a frequent value produces
    a star graph rather than an edge for every pair.
    """
    people = entries.filter(is_person()).withColumn("node", lower("dn"))
    exploded_values = posexplode(
        array([normalize_name(name) for name in IDENTIFYING_ATTRIBUTES])
    )
    identifiers = people.select(
        col("node").alias("src"), exploded_values.alias("attribute", "value")
    )
    shared_identifiers = (
        identifiers.filter("value <> ''")
        .groupBy("attribute", "value")
        .agg(F.min("src").alias("dst"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(identifiers, shared_identifiers, ["attribute", "value"])
    return with_clusters(people.select("node"), edges).selectExpr(
        "node AS dn", "first_node AS identity_dn", "cluster_size AS entries"
    )
