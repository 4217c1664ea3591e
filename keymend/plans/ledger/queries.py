"""Ledger jobs and reports that read from a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keymend.plans.ledger import (
    balances,
    correction,
    crosswalk,
    incremental,
    miscoding,
    profile,
    reconciliation,
    stepwise,
    suggestions,
    undo,
)
from keymend.plans.ledger.crosswalk import read_with_mapping
from keymend.sources.jobs import Job
from keymend.sources.tables import read_extract, read_extracts

_POSTING = ["line_id", "doc_id", "account_index", "amount"]


def ledger_remap(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Correct headers, lines and asset lines, and return the published lines."""
    inputs = correction.LedgerLocations.in_folder(folder)
    corrected = correction.correct_ledger(spark, inputs, output)
    return corrected.lines.drop("loaded_at")


def ledger_remap_headers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remap document headers to their new accounts and publish the result."""
    job = Job.on_extracts(
        spark, "ledger_remap_headers", folder, output, ["ledger_headers", "account_map"]
    )
    return job.publish(
        correction.remap_headers(*read_with_mapping(spark, folder, "ledger_headers"))
    )


def ledger_remap_assets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remap asset lines to their new accounts and publish the result."""
    job = Job.on_extracts(
        spark, "ledger_remap_assets", folder, output, ["asset_lines", "account_map"]
    )
    return job.publish(
        correction.remap_accounts(*read_with_mapping(spark, folder, "asset_lines"))
    )


def ledger_remap_stepwise(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Replay the stepwise correction (add, delete, guarded remap) and publish the resulting lines."""
    replay = stepwise.publish_replay(
        *_start_lines_job(spark, "ledger_remap_stepwise", folder, output)
    )
    return replay.ledger_lines.select(_POSTING)


def ledger_stepwise_damage(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents whose amounts the stepwise correction drops or double-counts."""
    return stepwise.compute_replay_discrepancies(
        *read_with_mapping(spark, folder, "ledger_lines")
    )


def ledger_remap_transitive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Remap lines transitively to their final accounts and publish the result."""
    lines, account_map = read_extracts(spark, folder, "ledger_lines", "account_map")
    job = Job.on_extracts(
        spark,
        "ledger_remap_transitive",
        folder,
        output,
        ["ledger_lines"],
        ["account_map"],
    )
    output_path = job.begin()
    account_map = crosswalk.get_or_create_crosswalk_snapshot(account_map, output)
    return correction.correct_lines_transitively(
        lines, account_map, output_path
    ).select(_POSTING)


def ledger_remap_incremental(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2024, 10, 1),
    output: str | None = None,
) -> DataFrame:
    """Correct the lines loaded before the cutoff, then merge each later month incrementally."""
    job_args = _start_lines_job(
        spark, "ledger_remap_incremental", folder, output, lines_grow=True
    )
    return incremental.load_incrementally(*job_args, cutoff)


def ledger_remap_rollback(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Test a rollback by correcting the lines, then restoring them from the undo log."""
    corrected, undo_log = undo.correct_with_undo_log(
        *_start_lines_job(spark, "ledger_remap_rollback", folder, output)
    )
    return undo.roll_back(corrected, undo_log).select(*_POSTING, "memo", "undo")


def ledger_remap_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that the correction would update or delete."""
    return undo.preview_changes(*read_with_mapping(spark, folder, "ledger_lines"))


def remap_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents in which multiple lines would map to the same account."""
    return undo.preview_collisions(*read_with_mapping(spark, folder, "ledger_lines"))


def ledger_double_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that were posted more than once."""
    return reconciliation.find_double_postings(
        read_extract(spark, folder, "ledger_lines")
    )


def crosswalk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status of each crosswalk entry and the lines it affects."""
    return crosswalk.audit_crosswalk(
        *read_extracts(spark, folder, "account_map", "ledger_lines")
    )


def crosswalk_resolve_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return a crosswalk that maps each old account directly to its final account."""
    return crosswalk.resolve_chains(read_extract(spark, folder, "account_map"))


def crosswalk_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a target for each account whose crosswalk entry is incomplete or conflicting."""
    return suggestions.suggest_targets(
        *read_extracts(spark, folder, "account_map", "ledger_lines")
    )


def ledger_miscoding_review(spark: SparkSession, folder: str) -> DataFrame:
    """Rank remapped lines by how anomalous they are for their new account."""
    return miscoding.rank_anomalous_lines(
        *read_with_mapping(spark, folder, "ledger_lines")
    )


def journal_crosswalk_review(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the journal's draft crosswalk entries by how poorly their lines fit the target account."""
    lines, draft_map = read_extracts(spark, folder, "journal_lines", "journal_map")
    return miscoding.rank_crosswalk_entries(lines, crosswalk.load_mapping(draft_map))


def retired_account_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count references to retired accounts before and after a single remap."""
    table_names = "ledger_headers", "ledger_lines", "asset_lines", "account_map"
    return balances.count_retired_account_usage(
        *read_extracts(spark, folder, *table_names)
    )


def account_balance_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's balance before and after the remap, with the amounts transferred."""
    return balances.build_balance_bridge(
        *read_with_mapping(spark, folder, "ledger_lines")
    )


def restated_monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly activity and running balances under the new chart of accounts."""
    return balances.compute_monthly_balances(
        *read_with_mapping(spark, folder, "ledger_lines")
    )


def segment_reclassification(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amounts that the remap reclassifies between divisions."""
    return balances.compute_division_movements(
        *read_extracts(spark, folder, "ledger_lines", "account_map")
    )


def document_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each document is complete and balanced after the remap."""
    tables = read_with_mapping(spark, folder, "ledger_headers", "ledger_lines")
    return reconciliation.reconcile_documents(*tables)


def asset_ledger_tieout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reconciliation breaks between asset costing and the project ledger."""
    tables = read_with_mapping(spark, folder, "asset_lines", "ledger_lines")
    return reconciliation.tie_out_assets(*tables)


def account_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate document counts and line amount statistics for each new account."""
    return profile.profile_accounts(*read_with_mapping(spark, folder, "ledger_lines"))


def _start_lines_job(
    spark: SparkSession,
    name: str,
    folder: str,
    output: str | None,
    lines_grow: bool = False,
) -> tuple[DataFrame, DataFrame, str]:
    """Start a job and return the lines, the mapping from its first attempt, and its output path."""
    fixed_inputs, mutable_inputs = (
        ([], ["ledger_lines"]) if lines_grow else (["ledger_lines"], [])
    )
    output_path = Job.on_extracts(
        spark, name, folder, output, fixed_inputs, [*mutable_inputs, "account_map"]
    ).begin()
    lines, mapping = read_with_mapping(spark, folder, "ledger_lines", resume_in=output)
    return lines, mapping, output_path
