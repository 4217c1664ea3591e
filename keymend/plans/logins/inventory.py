"""Inventory and audit reports for server logins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
)

from keymend.functions.binary import hex_literal, parse_sid
from keymend.functions.predicates import has_flag
from keymend.functions.text import normalize_name, extract_version_number
from keymend.operators.joins import force_shuffle_join, skew_join
from keymend.plans.logins.catalog import (
    DENIED_MASK,
    LOGIN_KEYS,
    classify_logins,
    database_names,
)


def get_login_states(catalog: DataFrame) -> DataFrame:
    """Return one row per login with its state, preferring the modern catalog over the legacy one.

    The catalog views are already unioned, so a single aggregation replaces joining them.
    """
    login_flags = (
        classify_logins(catalog)
        .filter(
            "login_name IS NOT NULL AND (is_sql OR is_windows OR catalog_view = 'access')"
        )
        .withColumns(
            {
                "in_access": expr("NOT is_login"),
                "deny_mask": has_flag("xstatus", DENIED_MASK),
            }
        )
        .groupBy(LOGIN_KEYS)
        .agg(
            expr("any(is_login) AS exists"),
            expr("any(is_modern) AS modern"),
            expr("any(is_modern AND is_windows) AS modern_windows"),
            expr("any(is_windows) AS any_windows"),
            expr("any(in_access AND deny_login = 1) AS denied"),
            expr("any(in_access AND has_access = 0) AS revoked"),
            expr("any(is_modern AND is_disabled = 1) AS disabled"),
            expr("any(is_windows AND deny_mask) AS legacy_denied"),
        )
    )
    state_expr = """CASE WHEN NOT modern THEN if(legacy_denied, 'denied', 'active')
                    WHEN denied THEN 'denied'
                    WHEN revoked THEN 'revoked'
                    WHEN disabled THEN 'disabled'
                    ELSE 'active' END"""
    return login_flags.filter(col("exists")).selectExpr(
        *LOGIN_KEYS,
        "if(modern, 'principals', 'legacy') AS source",
        "if(modern, modern_windows, any_windows) AS is_windows",
        f"{state_expr} AS state",
    )


def decode_sids(catalog: DataFrame) -> DataFrame:
    """Decode each security identifier (SID) to text and count the servers it appears on."""
    sid_counts = (
        catalog.filter("sid IS NOT NULL")
        .groupBy("sid")
        .agg(count_distinct("server_name"))
    )
    return (
        sid_counts.toDF("sid", "servers")
        .withColumn("numbers", parse_sid("sid"))
        .select(
            hex_literal("sid").alias("sid_hex"),
            octet_length("sid").alias("byte_length"),
            "servers",
            expr("'S-1-' || array_join(CAST(numbers AS array<string>), '-')").alias(
                "sid_text"
            ),
            element_at("numbers", -1).alias("relative_id"),
        )
    )


def audit_servers(
    servers: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Return each server's version and counts of the logins to review before migration."""
    classified = classify_logins(catalog).filter("login_name IS NOT NULL")
    used_sids = users.groupBy("server_name", "sid").agg(lit(True).alias("used"))
    databases = servers.select(
        "server_name", explode(database_names()).alias("db_name")
    )
    databases = force_shuffle_join(databases.withColumn("present", lit(True)))
    logins = classified.filter("is_sql OR is_windows").withColumn(
        "db_name", normalize_name("default_database")
    )
    logins = skew_join(logins, used_sids, ["server_name", "sid"], "left")
    logins = skew_join(
        logins, databases, ["server_name", "db_name"], "left"
    ).selectExpr(
        *LOGIN_KEYS,
        "used",
        "is_modern AND db_name IS NOT NULL AND present IS NULL AS homeless",
    )
    policy_off = classified.filter("catalog_view = 'policy' AND is_policy_checked = 0")

    counts = (
        logins.unionByName(
            policy_off.selectExpr(*LOGIN_KEYS, "true AS lax"), allowMissingColumns=True
        )
        .groupBy(LOGIN_KEYS)
        .agg(*[bool_or(flag).alias(flag) for flag in ("used", "homeless", "lax")])
        .filter("homeless IS NOT NULL")
        .groupBy("server_name")
        .agg(
            count("*").alias("logins"),
            count_if("lax").alias("policy_off"),
            count_if("homeless").alias("missing_default_db"),
            count_if(isnull("used")).alias("unused"),
        )
    )
    versions = servers.select(
        "server_name", extract_version_number("version_banner").alias("version")
    )
    return versions.join(counts, "server_name", "left").fillna(0, counts.columns[1:])
