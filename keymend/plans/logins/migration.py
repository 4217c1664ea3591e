"""Pre-migration checks for moving SQL logins and their databases to another server."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from keymend.operators.joins import skew_join
from keymend.plans.logins.catalog import ADMIN_LOGIN, LOGIN_KEYS, classify_logins


def find_sid_drift(catalog: DataFrame) -> DataFrame:
    """Return the SQL logins whose SID differs across servers, with the most common SID for each."""
    login_sids = (
        classify_logins(catalog)
        .filter("is_sql")
        .select(*LOGIN_KEYS, "sid")
        .dropna()
        .distinct()
    )
    per_server = login_sids.groupBy(LOGIN_KEYS).agg(
        F.min("sid").alias("sid"), count("*").alias("sids")
    )
    # `holders` counts a server under each of its SIDs; `servers` counts it once, under its minimum SID.
    sid_counts = (
        login_sids.unionByName(per_server, allowMissingColumns=True)
        .groupBy("login_name", "sid")
        .agg(
            expr("count_if(sids IS NULL) AS holders"),
            expr("count(sids) AS servers"),
            expr("count_if(sids = 1) AS sole_holders"),
        )
    )
    return (
        sid_counts.groupBy("login_name")
        .agg(
            F.sum("servers").alias("server_count"),
            count("*").alias("sid_count"),
            expr("min_by((sid, sole_holders), (-holders, sid)) AS common"),
        )
        .filter("sid_count > 1")
        .selectExpr(
            "login_name",
            "server_count",
            "sid_count",
            "hex(common.sid) AS common_sid_hex",
            "server_count - common.sole_holders AS deviating_servers",
        )
    )


def run_preflight_checks(servers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check whether each SQL login can be recreated on its server's migration target.

    A login may conflict with an existing login on the target, or be ``contested`` by another
    candidate with the same name or SID. Candidates are aggregated by name and by SID rather than
    self-joined, so the cost stays linear in the number of logins when many servers share a target.
    """
    logins = classify_logins(catalog).filter("is_login")
    known_targets = servers.selectExpr("server_name AS target_server", "true AS known")
    server_mapping = skew_join(
        servers.select("server_name", "target_server"),
        known_targets,
        "target_server",
        "left",
    )
    source_logins = logins.filter(col("is_sql") & (col("login_name") != ADMIN_LOGIN))
    candidates = skew_join(
        source_logins.select(*LOGIN_KEYS, "sid").dropna().distinct(),
        server_mapping.filter("target_server IS NOT NULL"),
        "server_name",
    )

    join_keys = ["target_server", "login_name", "sid"]
    existing = logins.withColumnRenamed("server_name", "target_server").select(
        join_keys
    )
    combined = candidates.selectExpr(*join_keys, "true AS moves").union(
        existing.selectExpr("*", "false")
    )
    checked = skew_join(
        candidates,
        existing.distinct().selectExpr("*", "true AS present"),
        join_keys,
        "left",
    )
    for key_col, other_col in (("login_name", "sid"), ("sid", "login_name")):
        candidate_expr = f"if(moves, {other_col}, NULL)"
        conflict_flags = combined.groupBy("target_server", key_col).agg(
            expr(f"any(NOT moves) AS {key_col}_taken"),
            expr(
                f"min({candidate_expr}) < max({candidate_expr}) AS {key_col}_contested"
            ),
        )
        checked = skew_join(checked, conflict_flags, ["target_server", key_col])

    verdict_expr = """CASE WHEN known IS NULL THEN 'unknown_target'
                      WHEN present THEN 'present'
                      WHEN login_name_taken THEN 'name_taken'
                      WHEN sid_taken THEN 'sid_taken'
                      WHEN login_name_contested OR sid_contested THEN 'contested'
                      ELSE 'create' END"""
    return checked.selectExpr(
        *LOGIN_KEYS,
        "hex(sid) AS sid_hex",
        "target_server",
        f"{verdict_expr} AS verdict",
    )
