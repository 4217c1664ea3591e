"""Maintain each employee's current position from a personnel feed with late and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.operators.joins import skew_join
from keymend.plans.directory.entries import is_user
from keymend.plans.directory.positions import current_positions, login_key
from keymend.sources.stored_table import StoredTable
from keymend.sources.workspace import materialize
from keymend.streaming.runner import RunningStream, Target, process_batches


def maintain_positions(
    positions_df: DataFrame, entries_df: DataFrame, target: Target
) -> RunningStream:
    """Maintain the latest record for each employee, joined to its directory entry by login."""
    table = StoredTable(
        positions_df.sparkSession,
        target.path("current_positions"),
        """emp_no string, login_name string, position_code string, effective_at timestamp_ntz,
           dn string""",
        key="emp_no",
    )
    users_by_login = entries_df.filter(is_user()).groupBy(login_key("account"))
    accounts_df = materialize(users_by_login.agg(F.min("dn").alias("dn")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = batch_df.select("*", login_key("login_name"))
        table.apply(batch_id, skew_join(keyed_df, accounts_df, "login", "left"))

    query = target.start(
        positions_df.sparkSession,
        process_batches(current_positions(positions_df), process_batch),
    )
    return RunningStream(query, table.read)
