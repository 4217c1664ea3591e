"""Ordering operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from keymend.functions.columns import ColumnOrName, Names, as_names
from keymend.operators.joins import skew_join
from keymend.sources.workspace import materialize


class RangePartitions(NamedTuple):
    """Materialized, range-partitioned rows with a partition id (``_slice``) and position (``_place``)."""

    placed: DataFrame
    groups: list[str]

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group. The window runs only over partition row counts."""
        partition_stats = self.placed.groupBy(*self.groups, "_slice").agg(
            count("*").alias("_rows"), F.max("_place").alias("_last_place")
        )
        running_count = F.sum("_rows").over(
            Window.partitionBy(*self.groups).orderBy("_slice")
        )
        offsets = partition_stats.select(
            *self.groups, "_slice", (running_count - col("_last_place")).alias("_shift")
        )
        row_number = (col("_place") + col("_shift")).alias(output_col)
        columns = self.placed.drop("_slice", "_place").columns
        return skew_join(self.placed, offsets, [*self.groups, "_slice"]).select(
            *columns, row_number
        )

    def in_order(self, tasks: int, *leading_cols: ColumnOrName) -> DataFrame:
        """Restore the ``tasks`` range partitions and sort each by ``leading_cols``, then by position."""
        partitioned_df = self.placed.repartitionById(tasks, "_slice")
        return partitioned_df.sortWithinPartitions(*leading_cols, "_place").drop(
            "_slice", "_place"
        )


def top(df: DataFrame, n: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``n`` rows in sort order. Each task keeps a local top ``n``, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def range_partition_and_sort(
    df: DataFrame,
    group_by: Names,
    order_by: Sequence[ColumnOrName],
    keep: Sequence[str] | None = None,
    tasks: int | None = None,
) -> RangePartitions:
    """Range-partition and sort by ``group_by``, then ``order_by``.

    Uses at most ``tasks`` partitions. If omitted, the partition count depends on the data size.
    """
    group_cols = as_names(group_by)
    sort_cols = [*group_cols, *order_by]
    partitioned_df = (
        df.repartitionByRange(tasks, *sort_cols)
        if tasks
        else df.repartitionByRange(*sort_cols)
    )
    # Materialize so that all consumers see the same partitions, even after a task retry.
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols)
        .select(df.columns if keep is None else [*group_cols, *keep])
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    return RangePartitions(sorted_df, group_cols)


def number_rows(
    df: DataFrame,
    group_by: Names,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` but without one task handling a whole group.

    Range partitioning splits large groups across partitions. A window over the partition row
    counts then gives each partition its starting offset. Group keys must not be null. ``keep``
    limits the other columns returned, which avoids writing a large sort key.
    """
    return range_partition_and_sort(df, group_by, order_by, keep).numbered(output_col)


def to_periods(
    df: DataFrame, key_col: str, time_col: str, value_col: str, time_slice: Column
) -> DataFrame:
    """Collapse each key's consecutive rows with equal values into ``valid_from``/``valid_to`` periods.

    Requires at most one row per key and time, and no nulls. ``time_slice`` must be non-decreasing
    in time, such as the timestamp's date. Periods are built within each slice, and only a slice's
    first and last periods are compared across slices, so no task processes a key's full history.
    """
    slice_window = Window.partitionBy(key_col, "_slice").orderBy("valid_from")
    local_periods = (
        df.select(
            key_col,
            value_col,
            col(time_col).alias("valid_from"),
            time_slice.alias("_slice"),
        )
        .withColumn("_previous", lag(value_col).over(slice_window))
        .filter(~col("_previous").eqNullSafe(col(value_col)))
        .withColumn("_local_end", lead("valid_from").over(slice_window))
    )

    inner_slice = when(isnotnull("_previous") & isnotnull("_local_end"), col("_slice"))
    desc_window = Window.partitionBy(key_col, "_inner").orderBy(desc("valid_from"))
    prev_value = lead(value_col).over(desc_window)
    next_value = lag(value_col).over(desc_window)
    is_continuation = isnull("_previous") & prev_value.eqNullSafe(col(value_col))
    replaced_at = when(
        next_value != col(value_col), lag("valid_from").over(desc_window)
    )
    return (
        local_periods.withColumn("_inner", inner_slice)
        .withColumns(
            {"_continues": is_continuation, "_end": coalesce("_local_end", replaced_at)}
        )
        .withColumn("valid_to", last("_end", ignorenulls=True).over(desc_window))
        .filter("NOT _continues")
        .select(key_col, "valid_from", "valid_to", value_col)
    )
