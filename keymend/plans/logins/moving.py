"""Server migration: recreate logins on the target servers and relink database users there.

All servers migrate simultaneously and by a single hop, so a target that is also a source
migrates only its original logins.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit

from keymend.functions.predicates import name_in
from keymend.operators.joins import semi_join, skew_join
from keymend.plans.logins.catalog import ADMIN_LOGIN, SYSTEM_DATABASES, classify_logins
from keymend.plans.logins.database_users import LoginIndex, relink_users
from keymend.session import apply_defaults
from keymend.sources.jobs import Job
from keymend.sources.schemas import SCHEMAS
from keymend.sources.snapshots import publishing, write_tables
from keymend.sources.tables import extract_path, read_table
from keymend.sources.workspace import materialize

_CANDIDATE_KEYS = ["target_server", "login_name", "sid"]


class MigrationResult(NamedTuple):
    """Each target's final ``logins``, the rejected candidates (``not_created``), and the migrated ``users``."""

    logins: DataFrame
    not_created: DataFrame
    users: DataFrame


def migrate_servers(
    servers: DataFrame, catalog: DataFrame, users: DataFrame
) -> MigrationResult:
    """Migrate each server whose target is another known server.

    SQL and Windows logins are candidates, except the administrator. A user is ``broken`` if its
    SID matched a login before migration, but afterwards it has no match and cannot be relinked.
    """
    server_mapping = servers.filter("target_server <> server_name").select(
        "server_name", "target_server"
    )
    server_mapping = semi_join(
        server_mapping,
        servers.selectExpr("server_name AS target_server"),
        "target_server",
    )
    logins = classify_logins(catalog).filter("is_login")
    existing = semi_join(
        logins.withColumnRenamed("server_name", "target_server"),
        server_mapping,
        "target_server",
    )
    existing = existing.groupBy(_CANDIDATE_KEYS).agg(bool_or("is_sql").alias("is_sql"))

    is_eligible = (col("is_sql") | col("is_windows")) & (
        col("login_name") != ADMIN_LOGIN
    )
    eligible = skew_join(
        logins.filter(is_eligible & isnotnull("sid")), server_mapping, "server_name"
    )
    candidates = eligible.groupBy(_CANDIDATE_KEYS).agg(
        bool_or("is_sql").alias("is_sql")
    )
    candidates = materialize(_with_rejection_reason(candidates, existing))
    final_logins = existing.withColumn("created", lit(False)).unionByName(
        candidates.filter("reason IS NULL")
        .drop("reason")
        .withColumn("created", lit(True))
    )
    rejected = skew_join(
        eligible.select("server_name", *_CANDIDATE_KEYS).distinct(),
        candidates.dropna(),
        _CANDIDATE_KEYS,
    )

    source_users = skew_join(
        users.filter(~name_in("db_name", SYSTEM_DATABASES)),
        server_mapping,
        "server_name",
    )
    return MigrationResult(
        final_logins,
        rejected.select("server_name", *_CANDIDATE_KEYS, "reason"),
        _migrate_users(
            source_users,
            logins,
            final_logins.withColumnRenamed("target_server", "server_name"),
        ),
    )


def publish_migration(
    spark: SparkSession,
    servers_location: str,
    catalog_location: str,
    users_location: str,
    output: str | None,
) -> MigrationResult:
    """Publish the three migration tables to ``output`` atomically, using a single rename."""
    apply_defaults(spark)
    inputs = {
        "servers": servers_location,
        "login_catalog": catalog_location,
        "db_users": users_location,
    }
    job = Job(spark, "server_migration", output, list(inputs.values()))
    if not job.is_done():
        result = migrate_servers(
            *(
                read_table(spark, location, SCHEMAS[name])
                for name, location in inputs.items()
            )
        )
        with publishing(spark, job.path, job.origin) as staging_path:
            write_tables(spark, result._asdict(), staging_path)
    return MigrationResult(
        *(
            read_table(spark, extract_path(job.path, name))
            for name in MigrationResult._fields
        )
    )


def _with_rejection_reason(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each deduplicated candidate, or null if it can be created.

    Conflicts between candidates are detected by aggregation to avoid a self-join.
    """
    combined = candidates.withColumn("offered", lit(True)).union(
        existing.withColumn("offered", lit(False))
    )
    checked = skew_join(
        candidates,
        existing.selectExpr(*_CANDIDATE_KEYS, "true AS present"),
        _CANDIDATE_KEYS,
        "left",
    )
    for key_col in ("login_name", "sid"):
        conflict_flags = combined.groupBy("target_server", key_col).agg(
            expr(f"any(NOT offered) AS {key_col}_taken"),
            expr(f"count_if(offered) > 1 AS {key_col}_contested"),
        )
        checked = skew_join(checked, conflict_flags, ["target_server", key_col])
    reason_expr = """CASE WHEN present THEN 'present'
                     WHEN login_name_taken THEN 'name_taken'
                     WHEN sid_taken THEN 'sid_taken'
                     WHEN login_name_contested OR sid_contested THEN 'contested' END"""
    return checked.selectExpr(*candidates.columns, f"{reason_expr} AS reason")


def _migrate_users(
    users: DataFrame, logins_before: DataFrame, logins_after: DataFrame
) -> DataFrame:
    migrated_users = (
        LoginIndex.of(logins_before)
        .with_orphan(users)
        .selectExpr(
            "server_name AS origin",
            "target_server AS server_name",
            "db_name",
            "user_name",
            "sid",
            "NOT orphan AS worked",
        )
    )
    return relink_users(migrated_users, LoginIndex.of(logins_after)).selectExpr(
        "origin AS server_name",
        "server_name AS target_server",
        "db_name",
        "user_name",
        "sid",
        "action",
        "worked AND action NOT IN ('ok', 'relink') AS broken",
    )
