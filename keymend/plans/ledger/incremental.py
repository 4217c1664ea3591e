"""Incrementally merge late-arriving lines into the corrected ledger."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_set,
    date_format,
    last_day,
    lit,
    when,
)

from keymend.functions.numbers import cast_or_fail, strict_sum
from keymend.operators.joins import skew_join
from keymend.operators.remap import with_destination
from keymend.plans.ledger.correction import LINE_MERGE, LedgerCheckError
from keymend.sources.stored_table import LayerSubset, StoredTable
from keymend.sources.workspace import materialize

# ``remapped`` flags rows that contain a remapped line. Rows with the same merge keys merge with them.
# ``checksum`` covers only the lines from the batch that wrote the row.
# Amounts use a wider decimal because an intermediate total may overflow the line amount type.
_SCHEMA = """first_line_id bigint, doc_id bigint, account_index bigint, amount decimal(38,5),
             source_lines bigint, remapped boolean, checksum bigint"""
_MERGE_KEYS = ["doc_id", "account_index"]


@dataclass(frozen=True)
class Batches:
    """Incoming rows as ``numbered`` batches, plus all ``later`` months in one DataFrame with a ``batch`` column."""

    numbered: list[tuple[int, DataFrame]]
    later: DataFrame

    def __iter__(self) -> Iterator[tuple[int, DataFrame]]:
        return iter(self.numbered)


def open_corrected_ledger(spark: SparkSession, path: str) -> StoredTable:
    """Open the target table for incremental loads."""
    return StoredTable(spark, path, _SCHEMA, "first_line_id", lookup_by=_MERGE_KEYS)


def load_incrementally(
    lines: DataFrame, mapping: DataFrame, path: str, cutoff: date
) -> DataFrame:
    """Correct the lines loaded before ``cutoff``, then merge the rest in monthly batches.

    The result matches a single correction of all lines. Previously applied batches are skipped;
    if the cutoff or an applied batch has changed, the run fails before loading any more data.
    """
    ledger = open_corrected_ledger(lines.sparkSession, path)
    if not ledger.is_new() and not ledger.has(_initial_batch_id(cutoff)):
        raise LedgerCheckError(
            f"the ledger at {path} was begun with another cutoff than {cutoff}"
        )
    batches = split_monthly_batches(
        prepare_incoming_lines(lines, mapping), cutoff, resumed=not ledger.is_new()
    )
    initial_batch, *monthly_batches = batches
    merge_batch(ledger, *initial_batch)
    # Look up the merge keys of all pending batches together to scan the bulk of the ledger only once.
    pending_ids = [
        batch_id for batch_id, _ in monthly_batches if not ledger.has(batch_id)
    ]
    pending_keys = batches.later.filter(
        col("batch").isin(pending_ids) & col("may_merge")
    ).select(_MERGE_KEYS)
    ledger_subset = (
        ledger.excerpt(pending_keys, without="checksum")
        if len(pending_ids) > 1
        else None
    )
    for batch_id, incoming in monthly_batches:
        merge_batch(ledger, batch_id, incoming, ledger_subset)
    amount = cast_or_fail("amount", lines.schema["amount"].dataType)
    return ledger.read().drop("remapped", "checksum").withColumn("amount", amount)


def prepare_incoming_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Convert lines to corrected ledger rows and flag merge candidates with ``may_merge``."""
    return with_destination(lines, mapping, LINE_MERGE).selectExpr(
        "line_id AS first_line_id",
        "doc_id",
        "_destination AS account_index",
        "amount",
        "1L AS source_lines",
        "_moves AS remapped",
        "xxhash64(line_id, doc_id, account_index, _destination, amount) AS checksum",
        "_may_merge AS may_merge",
        "loaded_at",
    )


def split_monthly_batches(
    incoming: DataFrame, cutoff: date, resumed: bool = False
) -> Batches:
    """Split rows by ``loaded_at`` into initial and monthly batches, keyed by end date (YYYYMMDD).

    The input is scanned twice. One scan materializes the reused rows: the monthly batches and the
    initial load's merge candidates. The other reads the rest of the initial load directly.
    A ``resumed`` run only validates the initial load, so it materializes none of it.
    """
    batch_col = col("batch")
    may_merge = col("may_merge")
    initial_id = _initial_batch_id(cutoff)
    is_incremental = col("loaded_at").cast("date") >= cutoff
    month_id = date_format(last_day("loaded_at"), "yyyyMMdd").cast("int")
    df = incoming.withColumn(
        "batch", when(is_incremental, month_id).when(~is_incremental, initial_id)
    ).drop("loaded_at")
    initial_rows = df.filter(batch_col == initial_id)
    if not resumed:
        df = materialize(df.filter(may_merge | (batch_col != initial_id)))
        # With ``may_merge`` a literal in each union branch, a filter on it prunes the other branch.
        insert_only = initial_rows.filter(~may_merge).withColumn(
            "may_merge", lit(False)
        )
        initial_rows = insert_only.unionByName(
            df.filter(batch_col == initial_id).withColumn("may_merge", lit(True))
        )
    observation = Observation()
    incremental_rows = df.filter(batch_col != initial_id).observe(
        observation, collect_set(batch_col).alias("months")
    )
    incremental_rows = materialize(incremental_rows, partition_by="batch")
    monthly_batches = [
        (batch_id, incremental_rows.filter(batch_col == batch_id))
        for batch_id in sorted(observation.get["months"])
    ]
    return Batches([(initial_id, initial_rows), *monthly_batches], incremental_rows)


def merge_batch(
    ledger: StoredTable,
    batch_id: int,
    incoming: DataFrame,
    ledger_subset: LayerSubset | None = None,
) -> None:
    """Merge one incoming batch into the ledger using inserts, updates and deletes.

    Only existing rows that share a document and account with the batch are regrouped or rewritten.
    If provided, ``ledger_subset`` must cover all of those rows.
    """
    if ledger.has(batch_id):
        _check_batch_unchanged(ledger, batch_id, incoming)
        return
    insert_only = incoming.filter("NOT may_merge").selectExpr(
        *ledger.columns, "false AS gone"
    )
    candidates = incoming.filter("may_merge").selectExpr(
        *ledger.columns, "true AS arrived"
    )
    if not ledger.is_new():
        existing = ledger.read(
            matching=candidates.select(_MERGE_KEYS), excerpt=ledger_subset
        )
        existing = existing.withColumns({"checksum": lit(0), "arrived": lit(False)})
        candidates = materialize(candidates.unionByName(existing))
    ledger.apply(
        batch_id, _compute_changes(candidates).unionByName(insert_only), deleted="gone"
    )


def _initial_batch_id(cutoff: date) -> int:
    return int(f"{cutoff - timedelta(days=1):%Y%m%d}")


def _check_batch_unchanged(
    ledger: StoredTable, batch_id: int, incoming: DataFrame
) -> None:
    """Raise if a replayed batch's checksum differs from the stored one. An empty batch passes."""
    checksum = bit_xor("checksum")
    incoming_checksum = incoming.agg(checksum).first()[0]
    if (
        incoming_checksum is not None
        and incoming_checksum != ledger.upserted_by(batch_id).agg(checksum).first()[0]
    ):
        raise LedgerCheckError(f"batch {batch_id} has changed since it was applied")


def _compute_changes(candidates: DataFrame) -> DataFrame:
    """Compute upserts and deletes (flagged ``gone``) from incoming and existing merge candidates."""
    merged = (
        candidates.groupBy(_MERGE_KEYS)
        .agg(
            F.min("first_line_id").alias("first_line_id"),
            strict_sum("amount").alias("amount"),
            F.sum("source_lines").alias("source_lines"),
            bool_or("remapped").alias("remapped"),
            bit_xor("checksum").alias("checksum"),
            lit(False).alias("gone"),
        )
        .filter("remapped")
    )
    survivors = merged.select(*_MERGE_KEYS, col("first_line_id").alias("survivor"))
    joined = skew_join(
        candidates.filter("NOT (arrived AND remapped)"), survivors, _MERGE_KEYS, "left"
    )
    # Insert incoming rows that are not part of a merge. Delete existing rows merged into another row.
    inserts_and_deletes = joined.filter(
        "if(arrived, survivor IS NULL, survivor <> first_line_id)"
    )
    return merged.unionByName(
        inserts_and_deletes.withColumn("gone", ~col("arrived")).select(merged.columns)
    )
