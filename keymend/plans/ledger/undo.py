"""Preview and roll back corrections to the distribution lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from keymend.functions.numbers import TOTAL_TYPE
from keymend.operators.remap import find_collisions, merge_changes
from keymend.plans.ledger.correction import LINE_MERGE, remap_lines
from keymend.sources.jobs import Job
from keymend.sources.snapshots import publish_tables
from keymend.sources.tables import extract_path, read_table


def preview_collisions(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the documents and accounts in which multiple lines would be merged."""
    return find_collisions(lines, mapping, LINE_MERGE).select(
        "doc_id",
        "new_index",
        col("row_count").alias("line_count"),
        col("source_keys").alias("source_accounts"),
        "already_there",
        col("total").cast(TOTAL_TYPE),
    )


def preview_changes(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the lines that the correction would update or delete, without writing anything."""
    return merge_changes(lines, mapping, LINE_MERGE).selectExpr(
        "line_id",
        "doc_id",
        "change",
        "account_index AS old_index",
        "new_index",
        "amount AS old_amount",
        "new_amount",
    )


def correct_with_undo_log(
    lines: DataFrame, mapping: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Publish the corrected lines and an undo log with the originals of updated and deleted lines."""
    undo_log = merge_changes(lines, mapping, LINE_MERGE).select(
        *lines.columns, "change"
    )
    tables = {"ledger_lines": remap_lines(lines, mapping), "undo_log": undo_log}
    corrected, undo_log = publish_tables(lines.sparkSession, tables, output)
    return corrected, undo_log


def roll_back(corrected: DataFrame, undo_log: DataFrame) -> DataFrame:
    """Rebuild the original lines from the corrected lines and undo log; ``undo`` holds the action taken."""
    unchanged = corrected.join(undo_log, "line_id", "left_anti").withColumn(
        "undo", lit("none")
    )
    undo_action = expr("if(change = 'delete', 'reinserted', 'reverted')")
    return unchanged.unionByName(
        undo_log.withColumn("undo", undo_action).drop("change")
    )


def restore(spark: SparkSession, correction_path: str, output: str) -> DataFrame:
    """Restore and publish the original lines from a folder written by ``correct_with_undo_log``."""
    job = Job(spark, "undo_correction", output, [f"{correction_path}/"])
    corrected = read_table(spark, extract_path(correction_path, "ledger_lines"))
    undo_log = read_table(spark, extract_path(correction_path, "undo_log"))
    return job.publish(roll_back(corrected, undo_log).select(corrected.columns))
