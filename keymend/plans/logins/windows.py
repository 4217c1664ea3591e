"""Resolve Windows logins to directory accounts and groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    substr,
    when,
)

from keymend.functions.text import normalize_name
from keymend.operators.joins import fan_out_join, semi_join, skew_join
from keymend.plans.directory.entries import is_disabled, is_user
from keymend.plans.groups.membership import (
    groups,
    get_nesting_edges,
    compute_reachability_to,
    get_user_memberships,
)
from keymend.plans.logins.catalog import LOGIN_KEYS, classify_logins
from keymend.sources.workspace import materialize

LOGON_DOMAIN = "example"


def check_accounts(catalog: DataFrame, entries: DataFrame, domain: str) -> DataFrame:
    """Classify each Windows login's account as ``foreign``, ``missing``, ``disabled`` or ``ok``."""
    logins = (
        classify_logins(catalog)
        .filter("is_windows")
        .select(LOGIN_KEYS)
        .dropna()
        .distinct()
    )
    accounts = entries.groupBy(normalize_name("account").alias("account")).agg(
        count("*").alias("matches"), bool_and(is_disabled()).alias("disabled")
    )
    status_expr = """CASE WHEN account IS NULL THEN 'foreign'
                     WHEN matches IS NULL THEN 'missing'
                     WHEN disabled THEN 'disabled'
                     ELSE 'ok' END"""
    joined = skew_join(
        logins.withColumn("account", _extract_account(domain)),
        accounts,
        "account",
        "left",
    )
    return joined.selectExpr(
        *LOGIN_KEYS, "coalesce(matches, 0) AS matches", f"{status_expr} AS status"
    )


def compute_effective_access(
    catalog: DataFrame, entries: DataFrame, domain: str
) -> DataFrame:
    """Resolve each server's Windows logins to users, directly or through nested groups.

    A deny on any of a user's logins overrides the access granted by the others.
    """
    logins = (
        classify_logins(catalog)
        .filter(
            "(is_modern AND is_windows) OR (catalog_view = 'access' AND deny_login = 1)"
        )
        .groupBy("server_name", _extract_account(domain).alias("account"))
        .agg(expr("any(is_login) AS defined"), expr("any(NOT is_login) AS denied"))
        .filter("defined")
    )
    return (
        fan_out_join(_expand_logins_to_users(entries, logins), logins, "account")
        .groupBy("server_name", "user_dn")
        .agg(
            count("*").alias("logins"),
            bool_or("own").alias("own_login"),
            bool_or("denied").alias("denied"),
        )
    )


def find_stale_access(access: DataFrame, activity: DataFrame) -> DataFrame:
    """Return inactive accounts that still have server access and should be deprovisioned first.

    ``access`` is the output of ``compute_effective_access``; ``activity`` holds each account's state.
    """
    access_counts = (
        access.filter("NOT denied")
        .groupBy("user_dn")
        .agg(count("*").alias("servers"), count_if("own_login").alias("own_logins"))
    )
    inactive = activity.filter("state IN ('dormant', 'never')").withColumn(
        "user_dn", lower("dn")
    )
    return inactive.select("user_dn", "state", "idle_days").join(
        access_counts, "user_dn"
    )


def _expand_logins_to_users(entries: DataFrame, logins: DataFrame) -> DataFrame:
    """Return distinct (``account``, ``user_dn``) pairs. Only groups with a login are expanded."""
    account = normalize_name("account").alias("account")
    login_groups = materialize(semi_join(groups(entries, account), logins, "account"))
    reachability = compute_reachability_to(
        materialize(get_nesting_edges(entries)), login_groups
    )
    reachability = skew_join(
        reachability,
        login_groups.withColumnRenamed("group_dn", "reached_dn"),
        "reached_dn",
    )
    members = fan_out_join(get_user_memberships(entries), reachability, "group_dn")
    direct_users = entries.filter(is_user()).select(account, lower("dn"), lit(True))
    account_users = members.selectExpr("account", "user_dn", "false AS own").union(
        direct_users
    )
    return account_users.groupBy("account", "user_dn").agg(bool_or("own").alias("own"))


def _extract_account(domain: str) -> Column:
    """Strip the ``domain\\`` prefix from a normalized login name, or return null if it is absent."""
    prefix = domain.lower() + "\\"
    login_name = col("login_name")
    return when(login_name.startswith(prefix), substr(login_name, lit(len(prefix) + 1)))
