"""Streaming jobs for ledger distribution lines.

There is no watermark because lines can arrive months late and must still be counted. State is kept
only for accounts in the mapping, so a stream must be resumed with the mapping it started with.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from keymend.functions.numbers import strict_sum, total
from keymend.operators.joins import skew_join
from keymend.operators.remap import with_destination
from keymend.plans.ledger.correction import LINE_MERGE, remap_accounts
from keymend.sources.stored_table import StoredTable
from keymend.streaming.runner import RunningStream, Target, upsert_into


def remap_lines(
    lines_df: DataFrame, mapping_df: DataFrame, target: Target
) -> RunningStream:
    """Append each line with its remapped account, keeping the original account as ``old_index``."""
    path = target.path("ledger_lines")
    remapped_df = remap_accounts(
        lines_df.withColumn("old_index", col("account_index")), mapping_df
    )
    query = target.start(
        lines_df.sparkSession,
        remapped_df.writeStream.format("parquet").option("path", path),
    )
    return RunningStream(
        query,
        lambda: lines_df.sparkSession.read.schema(remapped_df.schema).parquet(path),
    )


def merge_totals(
    lines_df: DataFrame, mapping_df: DataFrame, target: Target
) -> RunningStream:
    """Maintain totals for each document and target account with at least one remapped line.

    Lines already on a target account are also tracked, since a remapped line may merge with them later.
    """
    totals_df = (
        with_destination(lines_df, mapping_df, LINE_MERGE)
        .filter("_may_merge")
        .groupBy("doc_id", col("_destination").alias("account_index"))
        .agg(
            strict_sum("amount").alias("amount"),
            count("*").alias("line_count"),
            F.max("loaded_at").alias("last_loaded_at"),
            bool_or("_moves").alias("landed_on"),
        )
        .filter("landed_on")
    )
    table = StoredTable(
        lines_df.sparkSession,
        target.path("totals"),
        """doc_id bigint, account_index bigint, amount decimal(38,5), line_count bigint,
           last_loaded_at timestamp_ntz""",
        key=["doc_id", "account_index"],
    )
    query = target.start(lines_df.sparkSession, upsert_into(totals_df, table))
    return RunningStream(query, table.read)


def watch_retired_accounts(
    lines_df: DataFrame, mapping_df: DataFrame, target: Target
) -> RunningStream:
    """Maintain daily aggregates of postings to retired accounts."""
    posted_df = lines_df.filter("posted_at IS NOT NULL").withColumnRenamed(
        "account_index", "old_index"
    )
    daily_df = (
        skew_join(posted_df, mapping_df, "old_index")
        .groupBy(col("posted_at").cast("date").alias("day"), "old_index", "new_index")
        .agg(
            count("*").alias("line_count"),
            total(F.abs("amount")).alias("gross_amount"),
            expr("count_if(loaded_at > posted_at + INTERVAL 24 HOURS)").alias(
                "late_lines"
            ),
        )
    )
    table = StoredTable(
        lines_df.sparkSession,
        target.path("daily_postings"),
        """day date, old_index bigint, new_index bigint, line_count bigint,
           gross_amount decimal(38,5), late_lines bigint""",
        key=["day", "old_index"],
    )
    query = target.start(lines_df.sparkSession, upsert_into(daily_df, table))
    return RunningStream(query, table.read)
