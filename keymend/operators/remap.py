"""Remap keys through a mapping table and merge the rows whose keys then collide.

A mapping has the columns ``old_index`` and ``new_index`` and one row for each old index. It is
not applied transitively: a target that is itself an old index is not remapped again.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from keymend.functions.columns import Names, as_names
from keymend.functions.numbers import cast_or_fail, strict_sum
from keymend.operators.joins import mark_not_in, skew_join
from keymend.sources.workspace import materialize


@dataclass(frozen=True)
class MergeRule:
    """The columns that control how colliding rows are merged.

    Rows with the same non-null ``group`` and resulting ``key`` are merged if at least one of them
    was remapped. The survivor is the row with the lowest original key, then the lowest
    ``identity``. It receives the total ``amount``, which is null if any amount is null.
    """

    group: str
    key: str
    amount: str
    identity: str


def with_target(
    df: DataFrame, mapping: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the mapped value of ``key_col``, or null if it has no mapping."""
    targets = mapping.select(
        col("old_index").alias(key_col), col("new_index").alias(output_col)
    )
    return skew_join(df, targets, key_col, "left")


def remap(
    df: DataFrame, mapping: DataFrame, columns: Names, skip: DataFrame | None = None
) -> DataFrame:
    """Apply the mapping to each of ``columns`` in one scan, leaving unmapped values unchanged.

    ``skip`` is an optional single-column DataFrame. If given, a row is remapped only if its value
    in the column of the same name is ``NOT IN`` ``skip``.
    """
    result = df
    if skip is not None:
        result = mark_not_in(df, skip.columns[0], skip, "_allowed")
    target = col("_target") if skip is None else when(col("_allowed"), col("_target"))
    for column in as_names(columns):
        result = with_target(result, mapping, column, "_target")
        result = result.withColumn(column, coalesce(target, column)).drop("_target")
    return result.select(df.columns)


def find_collisions(df: DataFrame, mapping: DataFrame, rule: MergeRule) -> DataFrame:
    """Return one row for each group and ``new_index`` where multiple rows would be merged."""
    return (
        with_destination(df, mapping, rule)
        .filter("_may_merge")
        .groupBy(rule.group, col("_destination").alias("new_index"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(rule.key).alias("source_keys"),
            count_if(~col("_moves")).alias("already_there"),
            strict_sum(rule.amount).alias("total"),
        )
        .filter("row_count > 1 AND already_there < row_count")
    )


def merge_collisions(df: DataFrame, mapping: DataFrame, rule: MergeRule) -> DataFrame:
    """Remap the key and merge colliding rows, preserving each group's total.

    The input is scanned twice. One scan passes through rows whose keys are absent from the mapping.
    The other materializes the merge candidates, which are partially aggregated before the shuffle,
    so even a very large group shuffles only one row per task and key.
    """
    mapped_df = with_destination(df, mapping, rule)
    candidates = materialize(mapped_df.filter("_may_merge"))
    merge_keys = [rule.group, "_destination"]

    survivor_cols = [
        name for name in df.columns if name not in (rule.group, rule.key, rule.amount)
    ]
    merged_df = _aggregate_merge_groups(
        candidates, rule, struct(*survivor_cols)
    ).select(*merge_keys, "_survivor.*", col("_total").alias(rule.amount))
    remap_targets = candidates.filter("_moves").select(merge_keys).distinct()
    unaffected_df = skew_join(
        candidates.filter("NOT _moves"), remap_targets, merge_keys, "left_anti"
    )
    unmerged_df = mapped_df.filter("NOT _may_merge").unionByName(unaffected_df)

    result = merged_df.unionByName(unmerged_df.select(merged_df.columns))
    return result.withColumnRenamed("_destination", rule.key).select(df.columns)


def merge_changes(df: DataFrame, mapping: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the rows that ``merge_collisions`` would change, with their current values.

    Adds ``change`` (update or delete), and ``new_index`` and ``new_amount`` for an update.
    """
    mapped_df = with_destination(df, mapping, rule).filter("_moves OR _may_merge")
    collisions = _aggregate_merge_groups(
        mapped_df.filter("_may_merge"), rule, col(rule.identity)
    ).filter("_rows > 1")
    joined = skew_join(mapped_df, collisions, [rule.group, "_destination"], "left")

    is_merged = isnotnull("_rows")
    is_deleted = is_merged & (col("_survivor") != col(rule.identity))
    new_amount = when(is_merged, col("_total")).otherwise(col(rule.amount))
    return joined.filter(
        is_deleted | col("_moves") | ~new_amount.eqNullSafe(col(rule.amount))
    ).select(
        *df.columns,
        when(is_deleted, "delete").otherwise("update").alias("change"),
        when(~is_deleted, col("_destination")).alias("new_index"),
        when(~is_deleted, new_amount).alias("new_amount"),
    )


def with_destination(df: DataFrame, mapping: DataFrame, rule: MergeRule) -> DataFrame:
    """Add each row's resulting key (``_destination``) and two flags: ``_moves`` if it is remapped,
    and ``_may_merge`` if its group is non-null and its key appears on either side of the mapping.
    """
    unpivot_sql = (
        "inline(array((old_index AS k, new_index AS t), (new_index AS k, NULL AS t)))"
    )
    key_lookup = (
        mapping.selectExpr(unpivot_sql)
        .groupBy(col("k").alias(rule.key))
        .agg(F.max("t").alias("_target"), lit(True).alias("_mentioned"))
    )
    return skew_join(df, key_lookup, rule.key, "left").select(
        *df.columns,
        coalesce("_target", rule.key).alias("_destination"),
        isnotnull("_target").alias("_moves"),
        (isnotnull("_mentioned") & isnotnull(rule.group)).alias("_may_merge"),
    )


def _aggregate_merge_groups(
    candidates: DataFrame, rule: MergeRule, survivor_expr: Column
) -> DataFrame:
    """Compute the total and survivor for each group and resulting key with at least one remapped row."""
    amount_type = candidates.schema[rule.amount].dataType
    return (
        candidates.groupBy(rule.group, "_destination")
        .agg(
            min_by(survivor_expr, struct(rule.key, rule.identity)).alias("_survivor"),
            strict_sum(rule.amount).alias("_total"),
            count("*").alias("_rows"),
            bool_or("_moves").alias("_landed_on"),
        )
        .filter("_landed_on")
        .withColumn("_total", cast_or_fail("_total", amount_type))
    )
