"""Ledger correction job: remap headers, distribution lines and asset lines to the new accounts."""

from dataclasses import astuple, dataclass, fields
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from keymend.operators.joins import broadcast_if_small
from keymend.operators.remap import MergeRule, merge_collisions, remap
from keymend.plans.ledger.crosswalk import (
    get_or_create_crosswalk_snapshot,
    load_mapping,
    resolve_chains,
    with_invalid_reason,
)
from keymend.session import apply_defaults
from keymend.sources.jobs import Job
from keymend.sources.schemas import SCHEMAS
from keymend.sources.snapshots import publish_tables
from keymend.sources.tables import extract_path, read_table

HEADER_ACCOUNTS = ("debit_index", "credit_index", "overhead_index")
LINE_MERGE = MergeRule(
    group="doc_id", key="account_index", amount="amount", identity="line_id"
)


class LedgerCheckError(RuntimeError):
    """A corrected table failed reconciliation against its source, so nothing was published."""


@dataclass(frozen=True)
class LedgerLocations:
    """Locations of the four input tables, as Parquet paths or catalog names."""

    account_map: str
    ledger_headers: str
    ledger_lines: str
    asset_lines: str

    @classmethod
    def in_folder(cls, folder: str) -> "LedgerLocations":
        """Return the default table paths in an extract folder."""
        return cls(*(extract_path(folder, field.name) for field in fields(cls)))


class CorrectedLedger(NamedTuple):
    """Snapshots published by a ledger correction."""

    headers: DataFrame
    lines: DataFrame
    assets: DataFrame
    quarantine: DataFrame


def remap_headers(headers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap each header's debit, credit and overhead accounts independently."""
    return remap(headers, mapping, HEADER_ACCOUNTS)


def remap_accounts(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap asset or distribution lines without merging rows."""
    return remap(df, mapping, "account_index")


def remap_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap distribution lines, merging those that collide on document and target account."""
    return merge_collisions(lines, mapping, LINE_MERGE)


def correct_ledger(
    spark: SparkSession, inputs: LedgerLocations, output: str | None
) -> CorrectedLedger:
    """Publish the three corrected tables and the quarantined crosswalk rows under ``output``.

    All corrected tables are validated against their sources before any is published, and the
    folder is marked complete last. Repeating the call resumes an interrupted run, using the
    crosswalk snapshot from the first attempt.
    """
    apply_defaults(spark)
    crosswalk_location, *ledger_locations = astuple(inputs)
    folder = Job(
        spark, "ledger_remap", output, ledger_locations, [crosswalk_location]
    ).begin()
    account_map, headers, lines, assets = (
        read_table(spark, getattr(inputs, field.name), SCHEMAS[field.name])
        for field in fields(inputs)
    )
    account_map = get_or_create_crosswalk_snapshot(account_map, output)
    mapping = load_mapping(account_map)
    tables = {
        "ledger_headers": remap_headers(headers, mapping),
        "ledger_lines": remap_lines(lines, mapping),
        "asset_lines": remap_accounts(assets, mapping),
        "quarantine": with_invalid_reason(account_map).filter("reason IS NOT NULL"),
    }
    checks = {
        "ledger_headers": partial(check_row_count, headers),
        "ledger_lines": partial(check_document_totals, lines),
        "asset_lines": partial(check_row_count, assets),
    }
    return CorrectedLedger(*publish_tables(spark, tables, folder, checks))


def correct_lines_transitively(
    lines: DataFrame, account_map: DataFrame, output: str
) -> DataFrame:
    """Remap lines transitively to their final accounts and publish the result.

    Old indexes that lead into a cycle have no final account. Their lines are not remapped,
    and the indexes are published as ``cycles``.
    """
    chains = resolve_chains(account_map)
    cycles = chains.filter("status = 'cycle'").select("old_index")
    resolved = chains.filter("status = 'resolved'").selectExpr(
        "old_index", "final_index AS new_index"
    )
    corrected = remap_lines(lines, broadcast_if_small(resolved))
    return publish_tables(
        lines.sparkSession, {"ledger_lines": corrected, "cycles": cycles}, output
    )[0]


def check_row_count(before: DataFrame, after: DataFrame) -> None:
    """Raise ``LedgerCheckError`` if the row counts differ."""
    expected, actual = before.count(), after.count()
    if actual != expected:
        raise LedgerCheckError(f"{actual} rows were written instead of {expected}")


def check_document_totals(before: DataFrame, after: DataFrame) -> None:
    """Raise ``LedgerCheckError`` unless both tables have the same documents and document totals.

    A document with a null amount has no total to compare, but must contain a null in both tables.
    """
    combined = before.selectExpr("doc_id", "amount", "true AS old").union(
        after.selectExpr("doc_id", "-amount", "false")
    )
    is_intact = """bool_or(old) AND bool_or(NOT old)
                AND bool_or(old AND amount IS NULL) = bool_or(NOT old AND amount IS NULL)
                AND (bool_or(amount IS NULL) OR sum(amount) = 0)"""
    documents = combined.groupBy("doc_id").agg(expr(is_intact).alias("intact"))
    mismatch_count, sample_doc_id = (
        documents.filter("NOT intact").agg(count("*"), F.min("doc_id")).first()
    )
    if mismatch_count:
        raise LedgerCheckError(
            f"the total of {mismatch_count} document(s) changed, such as {sample_doc_id}"
        )
