"""Streaming queries over a folder of extracts. Each blocks until termination and returns its result.

Without a target, a query processes the available input and writes to a new workspace folder. With
a target, it resumes from that target's checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from keymend.plans.ledger.crosswalk import read_with_mapping
from keymend.sources.tables import read_extract
from keymend.sources.workspace import new_folder
from keymend.streaming import addresses, groups, ledger, orphans, positions
from keymend.streaming.runner import Target, stream_extract


def stream_ledger_remap(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Remap distribution lines to their new accounts as they arrive."""
    lines_df = ledger.remap_lines(
        *_read_lines_and_mapping(spark, folder, target),
        _get_or_create_target(spark, target)
    ).finish()
    return lines_df.select("line_id", "doc_id", "old_index", "account_index", "amount")


def stream_ledger_merge(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Maintain merged totals per document and target account."""
    return ledger.merge_totals(
        *_read_lines_and_mapping(spark, folder, target),
        _get_or_create_target(spark, target)
    ).finish()


def stream_retired_postings(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Maintain daily aggregates of postings to retired accounts."""
    lines_df, mapping_df = _read_lines_and_mapping(spark, folder, target)
    return ledger.watch_retired_accounts(
        lines_df, mapping_df, _get_or_create_target(spark, target)
    ).finish()


def stream_address_links(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Maintain address links as civic and GIS addresses arrive."""
    civic_df = stream_extract(spark, folder, "civic_addresses")
    gis_df = stream_extract(spark, folder, "gis_addresses")
    return addresses.maintain_links(
        civic_df, gis_df, _get_or_create_target(spark, target)
    ).finish()


def stream_position_directory(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Maintain each employee's current position and directory entry."""
    positions_df = stream_extract(spark, folder, "positions")
    entries_df = read_extract(spark, folder, "directory_entries")
    return positions.maintain_positions(
        positions_df, entries_df, _get_or_create_target(spark, target)
    ).finish()


def stream_orphan_users(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Maintain per-database counts of orphaned and repairable users."""
    users_df = stream_extract(spark, folder, "db_users")
    catalog_df = read_extract(spark, folder, "login_catalog")
    return orphans.count_orphans(
        users_df, catalog_df, _get_or_create_target(spark, target)
    ).finish()


def stream_group_memberships(
    spark: SparkSession, folder: str, target: Target | None = None
) -> DataFrame:
    """Maintain each user's nested group memberships as directory entries arrive."""
    entries_df = stream_extract(spark, folder, "directory_entries")
    return groups.maintain_memberships(
        entries_df, _get_or_create_target(spark, target)
    ).finish()


def _read_lines_and_mapping(
    spark: SparkSession, folder: str, target: Target | None
) -> tuple[DataFrame, DataFrame]:
    (mapping_df,) = read_with_mapping(
        spark, folder, resume_in=target.folder if target else None
    )
    return stream_extract(spark, folder, "ledger_lines"), mapping_df


def _get_or_create_target(spark: SparkSession, target: Target | None) -> Target:
    return target or Target(new_folder(spark, "stream"))
