"""Incrementally count orphaned database users as user records arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.functions.predicates import name_in
from keymend.functions.text import normalize_name
from keymend.plans.logins.catalog import SYSTEM_DATABASES
from keymend.plans.logins.database_users import LoginIndex
from keymend.sources.stored_table import StoredTable
from keymend.sources.workspace import materialize
from keymend.streaming.runner import (
    RunningStream,
    Target,
    deduplicate_stream,
    process_batches,
)

_DATABASE_KEY_COLUMNS = ["server_name", "db_name"]
_COUNT_COLUMNS = ["users", "orphans", "repairable"]


def count_orphans(
    users_df: DataFrame,
    catalog_df: DataFrame,
    target: Target,
    skip_databases: Sequence[str] = SYSTEM_DATABASES,
) -> RunningStream:
    """Maintain per-database counts of distinct users, orphaned users and repairable orphans.

    The login catalog is aggregated once, when the stream starts.
    """
    login_index = LoginIndex(*map(materialize, LoginIndex.of_catalog(catalog_df)))
    table = StoredTable(
        users_df.sparkSession,
        target.path("orphan_counts"),
        "server_name string, db_name string, users bigint, orphans bigint, repairable bigint",
        key=_DATABASE_KEY_COLUMNS,
    )

    def process_batch(new_users_df: DataFrame, batch_id: int) -> None:
        increments_df = login_index.match(new_users_df).selectExpr(
            *_DATABASE_KEY_COLUMNS,
            "1L AS users",
            "bigint(orphan) AS orphans",
            "bigint(orphan AND new_sid IS NOT NULL) AS repairable",
        )
        previous_df = table.read(
            batch_id, matching=new_users_df.select(_DATABASE_KEY_COLUMNS)
        )
        totals = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
        table.apply(
            batch_id,
            increments_df.unionByName(previous_df)
            .groupBy(_DATABASE_KEY_COLUMNS)
            .agg(*totals),
        )

    normalized_df = users_df.filter(~name_in("db_name", skip_databases)).select(
        "server_name",
        normalize_name("db_name").alias("db_name"),
        normalize_name("user_name").alias("user_name"),
        "sid",
    )
    query = target.start(
        users_df.sparkSession,
        process_batches(deduplicate_stream(normalized_df), process_batch),
    )
    return RunningStream(query, table.read)
