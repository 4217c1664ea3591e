"""Reconcile headers, distribution lines and asset lines after the account remap.

The tables are unioned and aggregated rather than joined, so a very large document is summed across
many tasks and does not cause join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from keymend.functions.numbers import TOTAL_TYPE, total
from keymend.operators.joins import semi_join
from keymend.operators.remap import remap
from keymend.plans.ledger.correction import remap_accounts

_JOIN_KEYS = ["doc_id", "account_index"]


def reconcile_documents(
    headers: DataFrame, lines: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Check that each document has a header and lines, is balanced, and posts to its header's accounts."""
    line_accounts = remap_accounts(
        lines.filter("doc_id IS NOT NULL"), mapping
    ).selectExpr(*_JOIN_KEYS, "amount", "true AS is_line")
    header_accounts = remap(
        headers, mapping, ["debit_index", "credit_index"]
    ).selectExpr("doc_id", "explode(array(debit_index, credit_index))", "NULL", "false")
    account_totals = (
        line_accounts.union(header_accounts)
        .groupBy(_JOIN_KEYS)
        .agg(
            count_if("is_line").alias("lines"),
            count("amount").alias("amounts"),
            F.sum("amount").alias("total"),
            expr("bool_or(NOT is_line)").alias("in_header"),
        )
    )
    status_expr = """CASE WHEN NOT bool_or(in_header) THEN 'no_header'
                     WHEN sum(lines) = 0 THEN 'no_lines'
                     WHEN sum(amounts) < sum(lines) THEN 'null_amount'
                     WHEN sum(total) <> 0 THEN 'unbalanced'
                     WHEN bool_or(account_index IS NOT NULL AND lines = 0) THEN 'account_mismatch'
                     ELSE 'ok' END"""
    return account_totals.groupBy("doc_id").agg(
        F.sum("lines").alias("line_count"),
        total("total").alias("total"),
        expr(status_expr).alias("status"),
    )


def tie_out_assets(
    assets: DataFrame, lines: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Return the accounts in each capital document whose asset costing and ledger totals differ."""
    assets = assets.dropna(subset=_JOIN_KEYS)
    lines = semi_join(lines.dropna(subset=_JOIN_KEYS), assets, "doc_id")
    combined = assets.selectExpr(
        *_JOIN_KEYS, "coalesce(amount, 0) AS asset", "NULL AS ledger"
    ).union(lines.selectExpr(*_JOIN_KEYS, "NULL", "coalesce(amount, 0)"))
    return (
        remap_accounts(combined, mapping)
        .groupBy(_JOIN_KEYS)
        .agg(
            F.sum("asset").cast(TOTAL_TYPE).alias("asset_total"),
            F.sum("ledger").cast(TOTAL_TYPE).alias("ledger_total"),
        )
        .filter("NOT asset_total <=> ledger_total")
        .withColumn(
            "difference", expr("coalesce(asset_total, 0) - coalesce(ledger_total, 0)")
        )
    )


def find_double_postings(lines: DataFrame) -> DataFrame:
    """Return groups of duplicate lines, ignoring line ID and load time, with the overstated amount.

    Run this before the correction, which would hide duplicates by merging them into one total.
    """
    posting_columns = [*_JOIN_KEYS, "amount"]
    excess_expr = (
        f"CAST(amount * CAST(copies - 1 AS decimal(18,0)) AS {TOTAL_TYPE}) AS excess"
    )
    return (
        lines.dropna(subset=posting_columns)
        .groupBy(*posting_columns, "memo", "posted_at")
        .agg(F.min("line_id").alias("first_line_id"), count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr("first_line_id", *posting_columns, "copies", excess_expr)
    )
