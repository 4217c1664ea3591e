"""Mix corpus sources to target weights with exact word budgets.

Each document is keyed by a hash, and each source is read in key order for as many epochs as its
budget allows. The key space is split into equal ranges, so a source of any size is aggregated across
many tasks. Prefix sums over the ranges resolve all of them except the one containing the budget
cutoff. Only that range's documents are shuffled and sorted to compute a running total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from keymend.llm.frames import unused_column_names
from keymend.llm.words import first_words, word_count
from keymend.operators.joins import broadcast_if_small
from keymend.operators.ordering import number_rows
from keymend.sources.workspace import materialize

RANGE_BITS = 12
PLAN_COLUMNS = ("size", "source_size", "target", "taken")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    ranked = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "rank"
    )
    weight = get(
        lit([float(value) for value in weight_cycle]),
        ((col("rank") - 1) % len(weight_cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    scale_factor: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add the word counts ``size``, ``source_size``, ``target`` and ``taken`` to each document.

    A budget of ``scale_factor`` times the corpus size is split across sources in proportion to
    ``weight``. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed. Per source, ``taken`` includes repeats and sums to the target, rounded to a whole word.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Null
    and blank texts have size 0; long texts are counted in full. Rows with null or duplicate ids are
    separate documents. Results are deterministic under any partitioning. Empty input gives empty output.
    """
    temp_cols = unused_column_names(
        docs, "source", "key", "range", "last_range", "start"
    )
    source_col, key_col, range_col, cutoff_range_col, offset_col = temp_cols
    # Wrap the source in a struct to make the join key null-safe.
    key_exprs = {
        source_col: struct("source"),
        key_col: xxhash64(lit(seed), "doc_id", "text"),
    }
    keyed_docs = docs.drop(*PLAN_COLUMNS).withColumns(key_exprs)
    keyed_docs = keyed_docs.withColumn(range_col, shiftright(key_col, 64 - RANGE_BITS))

    range_sizes = materialize(
        keyed_docs.groupBy(source_col, range_col).agg(
            F.sum(word_count("text")).alias("size")
        )
    )
    weights = weights.groupBy(struct("source").alias(source_col)).agg(
        F.max("weight").alias("weight")
    )
    sources = (
        range_sizes.groupBy(source_col)
        .agg(F.sum("size").alias("source_size"))
        .join(weights, source_col, "left")
    )
    range_offset = F.sum("size").over(
        Window.partitionBy(source_col).orderBy(range_col)
    ) - col("size")
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    cutoffs = (
        range_sizes.select(source_col, range_col, range_offset.alias(offset_col))
        .join(_with_targets(materialize(sources), scale_factor, max_epochs), source_col)
        .filter(col(offset_col) <= budget % epoch_size)
        .groupBy(source_col, "source_size", "target")
        .agg(
            F.max(range_col).alias(cutoff_range_col),
            F.max(offset_col).alias(offset_col),
        )
    )
    docs_with_cutoffs = keyed_docs.join(
        broadcast_if_small(materialize(cutoffs)), source_col
    ).withColumn("size", word_count("text"))

    def build_plan(condition: Column, last_epoch_words: Column) -> DataFrame:
        words_taken = (
            call_function("div", budget, epoch_size) * col("size") + last_epoch_words
        )
        return (
            docs_with_cutoffs.filter(condition)
            .withColumn("taken", words_taken)
            .drop(*temp_cols)
        )

    cumulative_window = (
        Window.partitionBy(source_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doc_offset = col(offset_col) + F.sum("size").over(cumulative_window) - col("size")
    cutoff_range_words = greatest(
        lit(0), least("size", budget % epoch_size - doc_offset)
    )
    other_range_words = when(
        col(range_col) < col(cutoff_range_col), col("size")
    ).otherwise(0)
    in_cutoff_range = col(range_col) == col(cutoff_range_col)
    return build_plan(~in_cutoff_range, other_range_words).union(
        build_plan(in_cutoff_range, cutoff_range_words)
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a mix plan to one row per document and zero-based ``epoch`` in which it is read.

    The document that crosses a source's budget is truncated at a word boundary and flagged as ``cut``.
    """
    epochs = sequence(lit(0), expr("(taken - 1) div size"))
    remaining_words = col("taken") - col("epoch") * col("size")
    return (
        plan.filter("taken > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("cut", remaining_words < col("size"))
        .withColumn(
            "text",
            when(col("cut"), first_words("text", remaining_words)).otherwise(
                col("text")
            ),
        )
        .drop(*PLAN_COLUMNS)
    )


def _with_targets(
    sources: DataFrame, scale_factor: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until no more sources hit their cap."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    level = 0.0
    while True:
        is_capped = max_words <= weight * level
        remaining_budget = scale_factor * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        [next_level] = sources.select(
            remaining_budget / F.sum(when(~is_capped, weight))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(max_words, weight * level)).drop(
                "weight"
            )
        level = next_level
