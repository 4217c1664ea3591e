"""Replay the correction as a sequence of SQL-style steps: add, delete, guarded remap.

Use this only to reproduce a ledger that was corrected that way. Unless a document has at most one
line on each merged account, these steps drop or double-count amounts; ``correction`` never does.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from keymend.functions.numbers import cast_or_fail, total
from keymend.operators.joins import mark_not_in, skew_join
from keymend.operators.mutate import delete_where, update_where
from keymend.operators.remap import remap
from keymend.sources.snapshots import publish_tables
from keymend.sources.workspace import materialize


class ReplayResult(NamedTuple):
    """The replayed lines, with reports of ambiguous collisions and unmapped documents."""

    ledger_lines: DataFrame
    ambiguous_collisions: DataFrame
    unmapped_documents: DataFrame


def replay_correction(lines: DataFrame, mapping: DataFrame) -> ReplayResult:
    """Run the three steps for every target that has exactly two old accounts.

    When a document has multiple lines on such a pair, the amount of the line on the higher account
    is added to each line on the lower account, and the higher line is deleted. Only documents with
    no remaining collisions are remapped. That guard has ``NOT IN`` null semantics: if lines with a
    null ``doc_id`` collide, no rows are remapped.
    """
    collisions = materialize(_find_pair_collisions(lines, mapping))
    blocked_docs = collisions.filter("NOT settled OR survivors > 1").select("doc_id")

    old_accounts = mapping.selectExpr("old_index AS account_index")
    matched = skew_join(lines, old_accounts, "account_index", "left_semi")
    unmatched = skew_join(lines, old_accounts, "account_index", "left_anti")

    merged = _merge_colliding_lines(matched, collisions.filter("settled"))
    remapped = remap(merged, mapping, "account_index", skip=blocked_docs)
    return ReplayResult(
        remapped.unionByName(unmatched).select(lines.columns),
        collisions.filter("ambiguous").select(
            "doc_id", "new_index", "survivors", "absorbed"
        ),
        _find_unmapped_documents(merged, blocked_docs),
    )


def publish_replay(lines: DataFrame, mapping: DataFrame, output: str) -> ReplayResult:
    """Publish the replayed lines and both reports under ``output``."""
    tables = replay_correction(lines, mapping)._asdict()
    return ReplayResult(*publish_tables(lines.sparkSession, tables, output))


def compute_replay_discrepancies(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return documents whose amounts the replay would change, to help repair an affected ledger.

    ``difference`` is the net change in non-null amounts, and ``amounts_blanked`` is the increase in
    the number of lines with a null amount.
    """
    replayed = replay_correction(lines, mapping).ledger_lines
    combined = lines.selectExpr("doc_id", "amount", "false AS replayed").union(
        replayed.selectExpr("doc_id", "amount", "true")
    )
    return (
        combined.groupBy("doc_id")
        .agg(
            total(expr("if(replayed, NULL, amount)")).alias("total_before"),
            total(expr("if(replayed, amount, -amount)")).alias("difference"),
            expr("sum(if(amount IS NOT NULL, 0, if(replayed, 1, -1)))").alias(
                "amounts_blanked"
            ),
        )
        .filter("difference <> 0 OR amounts_blanked > 0")
    )


def _find_pair_collisions(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find documents with multiple lines on an account pair; ``settled`` means add and delete apply."""
    account_pairs = (
        mapping.groupBy("new_index")
        .agg(
            F.min("old_index").alias("low"),
            F.max("old_index").alias("high"),
            count("*").alias("sources"),
        )
        .filter("sources = 2")
        .selectExpr(
            "new_index", "low", "high", "explode(array(low, high)) AS account_index"
        )
    )
    return (
        skew_join(lines, account_pairs, "account_index")
        .groupBy("doc_id", "new_index", "low", "high")
        .agg(
            expr("count_if(account_index = low) AS survivors"),
            expr("count_if(account_index = high) AS absorbed"),
            expr("max(if(account_index = high, amount, NULL)) AS sibling_amount"),
        )
        .filter("survivors + absorbed > 1")
        .withColumn(
            "ambiguous", expr("doc_id IS NOT NULL AND survivors > 0 AND absorbed > 1")
        )
        .withColumn("settled", expr("doc_id IS NOT NULL AND NOT ambiguous"))
    )


def _merge_colliding_lines(lines: DataFrame, collisions: DataFrame) -> DataFrame:
    colliding_accounts = collisions.selectExpr(
        "doc_id",
        "sibling_amount",
        "stack(2, low, true, high, false) AS (account_index, survives)",
    )
    flagged = skew_join(lines, colliding_accounts, ["doc_id", "account_index"], "left")
    merged_amount = cast_or_fail(
        expr("amount + sibling_amount"), lines.schema["amount"].dataType
    )
    updated = update_where(flagged, col("survives"), {"amount": merged_amount})
    return delete_where(updated, ~col("survives")).select(lines.columns)


def _find_unmapped_documents(lines: DataFrame, blocked_docs: DataFrame) -> DataFrame:
    documents = lines.groupBy("doc_id").agg(count("*").alias("lines_on_old_accounts"))
    return (
        mark_not_in(documents, "doc_id", blocked_docs, "moved")
        .filter("NOT moved")
        .drop("moved")
    )
