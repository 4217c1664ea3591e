"""Match database users to server logins and relink orphaned users.

A restored database keeps its users' security IDs (SIDs), which do not match the new server's logins.
These orphaned users can be relinked if a SQL login with the same name exists.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnull, lit, when

from keymend.functions.predicates import name_in
from keymend.functions.text import normalize_name
from keymend.operators.joins import skew_join
from keymend.plans.logins.catalog import (
    LOGIN_KEYS,
    SYSTEM_DATABASES,
    classify_logins,
    database_names,
)
from keymend.session import apply_defaults
from keymend.sources.jobs import Job
from keymend.sources.schemas import SCHEMAS
from keymend.sources.tables import read_table


class LoginIndex(NamedTuple):
    """Lookup tables of each server's logins, one keyed by SID and one by name."""

    by_sid: DataFrame
    by_name: DataFrame

    @classmethod
    def of(cls, logins: DataFrame) -> "LoginIndex":
        """Index rows that have ``server_name``, a normalized ``login_name``, ``sid`` and ``is_sql``."""
        new_sid = expr("min(if(is_sql, sid, NULL))").alias("new_sid")
        return cls(
            logins.groupBy("server_name", "sid").agg(lit(False).alias("orphan")),
            logins.groupBy(LOGIN_KEYS).agg(lit(True).alias("named"), new_sid),
        )

    @classmethod
    def of_catalog(cls, catalog: DataFrame) -> "LoginIndex":
        """Index the logins in a combined catalog."""
        return cls.of(classify_logins(catalog).filter("is_login"))

    def with_orphan(self, users: DataFrame) -> DataFrame:
        """Add an ``orphan`` flag that is true when no login on the user's server has the user's SID."""
        return skew_join(users, self.by_sid, ["server_name", "sid"], "left").fillna(
            {"orphan": True}
        )

    def match(self, users: DataFrame) -> DataFrame:
        """Add ``orphan``, ``named`` (a login has the user's name) and ``new_sid`` (its SID, if a SQL login)."""
        flagged_users = self.with_orphan(users).withColumn(
            "login_name", normalize_name("user_name")
        )
        return (
            skew_join(flagged_users, self.by_name, LOGIN_KEYS, "left")
            .drop("login_name")
            .fillna({"named": False})
        )


def reconcile_users(
    users: DataFrame,
    catalog: DataFrame,
    skip_databases: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Relink orphaned users to the catalog's logins and record the ``action`` taken for each user."""
    return relink_users(users, LoginIndex.of_catalog(catalog), skip_databases)


def relink_users(
    users: DataFrame,
    login_index: LoginIndex,
    skip_databases: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Relink orphaned users as in ``reconcile_users``, using the given login index."""
    action = (
        when(name_in("db_name", skip_databases), "skipped")
        .when(~col("orphan"), "ok")
        .when(~col("named"), "no_login")
        .when(isnull("new_sid"), "skipped")
        .otherwise("relink")
    )
    return (
        login_index.match(users)
        .withColumn("action", action)
        .withColumn("sid", expr("if(action = 'relink', new_sid, sid)"))
        .select(*users.columns, "action")
    )


def relink_orphans(
    spark: SparkSession,
    users_location: str,
    catalog_location: str,
    output: str | None,
    skip_databases: Sequence[str] = SYSTEM_DATABASES,
) -> DataFrame:
    """Relink orphaned users and publish the result to ``output``."""
    apply_defaults(spark)
    parameters = {"skip_databases": sorted(skip_databases)}
    job = Job(
        spark,
        "orphan_users",
        output,
        [users_location, catalog_location],
        parameters=parameters,
    )
    users = read_table(spark, users_location, SCHEMAS["db_users"])
    catalog = read_table(spark, catalog_location, SCHEMAS["login_catalog"])
    return job.publish(reconcile_users(users, catalog, skip_databases))


def explode_login_databases(logins: DataFrame, servers: DataFrame) -> DataFrame:
    """Return one row per login and non-system ``db_name`` on its server.

    The database array is exploded after the join, so the join itself does not fan out.
    """
    server_databases = servers.select("server_name", database_names().alias("db_names"))
    joined = skew_join(logins, server_databases, "server_name")
    exploded = joined.select(*logins.columns, explode("db_names").alias("db_name"))
    return exploded.filter(~col("db_name").isin(*SYSTEM_DATABASES))


def build_login_database_matrix(
    servers: DataFrame, catalog: DataFrame, users: DataFrame
) -> DataFrame:
    """Report whether each login matches a user, by SID or by name only, in each database on its server."""
    logins = classify_logins(catalog).filter("is_login AND login_name IS NOT NULL")
    login_databases = explode_login_databases(
        logins.select(LOGIN_KEYS).distinct(), servers
    )

    join_keys = [*LOGIN_KEYS, "db_name"]
    users = users.withColumns(
        {
            "db_name": normalize_name("db_name"),
            "login_name": normalize_name("user_name"),
        }
    )
    sid_matches = skew_join(
        users.select("server_name", "db_name", "sid").distinct(),
        logins.select(*LOGIN_KEYS, "sid").distinct(),
        ["server_name", "sid"],
    )
    candidate_matches = sid_matches.selectExpr(*join_keys, "true AS by_sid").union(
        users.selectExpr(*join_keys, "false")
    )
    match_states = candidate_matches.groupBy(join_keys).agg(
        expr("if(any(by_sid), 'mapped', 'name_only') AS state")
    )
    return login_databases.join(match_states, join_keys, "left").fillna(
        {"state": "absent"}
    )
