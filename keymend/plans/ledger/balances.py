"""Balance reports for the account remap. Lines are aggregated by account before any join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, regexp_extract, trunc

from keymend.functions.numbers import TOTAL_TYPE, total
from keymend.functions.text import null_if_empty
from keymend.operators.joins import semi_join
from keymend.operators.remap import with_target
from keymend.plans.ledger.correction import remap_accounts
from keymend.plans.ledger.crosswalk import PAIR_COLUMNS, get_valid_pairs

# An account code is fund-division-department-programme-object, padded with spaces.
_DIVISION_PATTERN = r"\A[0-9]+-([0-9]+)-[0-9]+-[0-9]+-[0-9]+ *\z"


def build_balance_bridge(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return each account's balance before and after the remap, with the amounts moved out and in."""
    balances = (
        lines.filter("account_index IS NOT NULL")
        .groupBy("account_index")
        .agg(F.sum("amount").alias("balance"))
    )
    movements = with_target(balances, mapping, "account_index", "target").selectExpr(
        """stack(2, account_index, balance, if(target IS NULL, NULL, balance), NULL,
                    target, NULL, NULL, balance) AS (account_index, held, leaving, arriving)"""
    )
    return (
        movements.filter("account_index IS NOT NULL")
        .groupBy("account_index")
        .agg(
            total("held").alias("balance_before"),
            total("leaving").alias("moved_out"),
            total("arriving").alias("moved_in"),
        )
        .withColumn("balance_after", expr("balance_before - moved_out + moved_in"))
    )


def compute_monthly_balances(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute debits, credits and running balance by account and posting month after the remap.

    The window runs over monthly aggregates, so even a hot account has only one row per month.
    """
    complete_lines = lines.dropna(subset=["account_index", "amount", "posted_at"])
    month = trunc(col("posted_at").cast("date"), "month")
    monthly_totals = (
        remap_accounts(complete_lines, mapping)
        .groupBy("account_index", month.alias("month"))
        .agg(
            total(expr("if(amount > 0, amount, NULL)")).alias("debits"),
            total(expr("if(amount < 0, -amount, NULL)")).alias("credits"),
        )
    )
    running_window = Window.partitionBy("account_index").orderBy("month")
    closing_balance = F.sum(col("debits") - col("credits")).over(running_window)
    return monthly_totals.withColumn(
        "closing_balance", closing_balance.cast(TOTAL_TYPE)
    )


def compute_division_movements(lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """Aggregate the accounts, lines and amounts remapped between or within divisions."""
    divisions = account_map.groupBy(PAIR_COLUMNS).agg(
        _min_division("old_account").alias("old_division"),
        _min_division("new_account").alias("new_division"),
    )
    activity = lines.groupBy(col("account_index").alias("old_index")).agg(
        count("*").alias("line_count"), F.sum("amount").alias("amount")
    )
    return (
        activity.join(
            divisions.join(get_valid_pairs(account_map), PAIR_COLUMNS), "old_index"
        )
        .groupBy("old_division", "new_division")
        .agg(
            count("*").alias("accounts"),
            F.sum("line_count").alias("line_count"),
            total("amount").alias("amount"),
        )
    )


def count_retired_account_usage(
    headers: DataFrame, lines: DataFrame, assets: DataFrame, account_map: DataFrame
) -> DataFrame:
    """Count references to each retired account per source column, before and after one remap.

    References remain when a crosswalk entry is invalid or maps to another retired account.
    """
    header_refs = headers.selectExpr(
        """stack(3, 'debit', debit_index, 'credit', credit_index, 'overhead', overhead_index)
           AS (place, account_index)"""
    )
    usage = (
        header_refs.union(lines.selectExpr("'line'", "account_index"))
        .union(assets.selectExpr("'asset'", "account_index"))
        .groupBy("place", "account_index")
        .count()
    )
    before_and_after = with_target(
        usage, get_valid_pairs(account_map), "account_index", "target"
    ).selectExpr(
        "place",
        """stack(2, account_index, count, 0L, coalesce(target, account_index), 0L, count)
           AS (account_index, rows_before, rows_after)""",
    )
    retired_accounts = account_map.selectExpr("old_index AS account_index")
    return (
        semi_join(before_and_after, retired_accounts, "account_index")
        .groupBy("place", "account_index")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
    )


def _min_division(code_column: str) -> Column:
    """Aggregate to the minimum division among well-formed account codes, or ``unknown`` if none."""
    division = null_if_empty(regexp_extract(code_column, _DIVISION_PATTERN, 1))
    return coalesce(F.min(division), lit("unknown"))
