"""Join operators that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from keymend.functions.columns import ColumnOrName, Names, as_names
from keymend.functions.text import null_if_empty, build_match_key
from keymend.sources.workspace import materialize

BROADCAST_ROWS = 200_000

# Keys with over MAX_UNSALTED_PARTNERS right-side rows are salted into groups of about PARTNERS_PER_SALT.
MAX_UNSALTED_PARTNERS = 500
PARTNERS_PER_SALT = 32


def skew_join(
    left: DataFrame, right: DataFrame, on: Names, how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. An aggregation on the same key, before or after,
    silently disables this, and most joins here have one. Adding the key's hash as a join key
    does not change the result but forces a dedicated shuffle. Small sides are still broadcast.

    Inner joins are split on both sides; left, semi and anti joins on the left side only.
    """
    keys = as_names(on)
    key_hash = F.hash(*_cast_keys_to_common_types(left, right, keys))
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def fan_out_join(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Perform a many-to-many inner join, salting keys with a high fan-out.

    AQE detects skew from input size, so it misses keys whose join output is huge. The right rows
    of such a key are salted into small groups, and its left rows are replicated for each salt.
    This keeps each task's output proportional to its input, which is what tasks are sized by.
    """
    keys = as_names(on)
    hot_keys = right.groupBy(keys).count().filter(col("count") > MAX_UNSALTED_PARTNERS)
    num_salts = ceil(col("count") / PARTNERS_PER_SALT).alias("_salts")
    salt_counts = broadcast_if_small(hot_keys.dropna().select(*keys, num_salts))
    if salt_counts.isEmpty():
        return skew_join(left, right, keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = skew_join(df, salt_counts, keys, "left").fillna(
            {"_salts": 1}
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    exploded_salts = expr("explode(sequence(0, _salts - 1))")
    hashed_salt = pmod(xxhash64(*right.columns), col("_salts"))
    replicated_left = force_shuffle_join(add_salt(left, exploded_salts))
    return skew_join(
        replicated_left, add_salt(right, hashed_salt), [*keys, "_salt"]
    ).drop("_salt")


def semi_join(df: DataFrame, keys: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose join key appears in ``keys``, which may contain duplicates."""
    return skew_join(df, keys.select(as_names(on)).distinct(), on, "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Collect and broadcast a narrow lookup table, or materialize it if it exceeds ``max_rows``."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(df)
    local_df = df.sparkSession.createDataFrame(head, df.schema)
    return broadcast(local_df) if head.num_rows else local_df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge for the next join. The optimizer estimates an exploded array as one row."""
    return df.hint("merge")


def shuffle_unless_small(df: DataFrame, count: int) -> DataFrame:
    """Force a shuffle join if the row count ``count`` exceeds ``BROADCAST_ROWS``.

    Otherwise Spark may broadcast a large table because its compressed files look small. The hint
    applies to the next join but does not propagate through a union.
    """
    return force_shuffle_join(df) if count > BROADCAST_ROWS else df


def enrich(df: DataFrame, side: DataFrame, on: Names, columns: Names) -> DataFrame:
    """Add ``columns`` from the lookup table ``side`` in one left join; unmatched rows get nulls.

    Duplicate lookup rows are dropped, but conflicting rows for a key each produce an output row.
    """
    return skew_join(
        df, side.select(*as_names(on), *as_names(columns)).distinct(), on, "left"
    )


def scalar_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Names, value: ColumnOrName, name: str
) -> DataFrame:
    """Add the matching row's ``value`` as ``name``, or null if unmatched. Multiple matches raise."""
    values_by_key = lookup_df.groupBy(as_names(on)).agg(
        F.max(value).alias(name), F.count("*").alias("_rows")
    )
    multiple_matches_error = raise_error(f"several rows match in the lookup of {name}")
    checked_value = when(col("_rows") > 1, multiple_matches_error).otherwise(col(name))
    return skew_join(df, values_by_key, on, "left").select(
        *df.columns, checked_value.alias(name)
    )


def mark_not_in(df: DataFrame, column: str, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that is true exactly where SQL's ``column NOT IN keys`` is.

    An empty key set passes every row, including nulls, and a set containing null passes none.
    Spark's native ``NOT IN`` implements this by broadcasting the set regardless of its size.
    """
    distinct_keys = keys.select(column).distinct().withColumn("_listed", lit(True))
    # Null if the key set is empty, otherwise whether it contains a null.
    has_null_key = keys.select(bool_or(isnull(column))).scalar()
    is_unmatched = isnotnull(column) & isnull("_listed")
    not_in_condition = has_null_key.isNull() | (is_unmatched & ~has_null_key)
    return skew_join(df, distinct_keys, column, "left").select(
        *df.columns, not_in_condition.alias(name)
    )


def not_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows where ``column NOT IN keys`` is true under SQL null semantics."""
    return mark_not_in(df, column, keys, "_passes").filter("_passes").drop("_passes")


def link(
    left: DataFrame,
    right: DataFrame,
    left_key_cols: Sequence[ColumnOrName],
    right_key_cols: Sequence[ColumnOrName],
    skip_blank: bool = False,
) -> DataFrame:
    """Join on a text match key built from each side's columns, normalized for case and whitespace."""
    left_key = build_match_key(*left_key_cols)
    right_key = build_match_key(*right_key_cols)
    right = right.withColumn(
        "_text", null_if_empty(right_key) if skip_blank else right_key
    )
    return fan_out_join(left.withColumn("_text", left_key), right, "_text").drop(
        "_text"
    )


def _cast_keys_to_common_types(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> list[Column | str]:
    """Cast the join keys to common types, since equal int and bigint values hash differently."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        return list(keys)
    common_schema = left.select(keys).union(right.select(keys)).schema
    return [col(field.name).cast(field.dataType) for field in common_schema]
