"""Lightweight account profiling using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from keymend.plans.ledger.correction import remap_accounts

# 2^13 HLL registers give about 1% distinct-count error; this KLL size gives about 0.2% rank error.
_DISTINCT_LOG2 = 13
_QUANTILE_SKETCH_SIZE = 1500

# Absolute amounts are sketched as scaled integers because a double cannot represent them all exactly.
# The offset keeps the largest scaled values within the bigint range.
_AMOUNT_SCALE_FACTOR = 100_000
_OFFSET = 5 * 10**18


def profile_accounts(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute line count, approximate document count, and median and p99 absolute amount per new account.

    Uses a single scan. Sketches are merged within each task, so hot accounts do not skew the
    shuffle. Both quantiles are actual values from the data, not interpolations.
    """
    scaled_amount = expr(f"bigint(abs(amount) * {_AMOUNT_SCALE_FACTOR} - {_OFFSET})")
    sketches = (
        remap_accounts(lines.filter("account_index IS NOT NULL"), mapping)
        .groupBy("account_index")
        .agg(
            count("*").alias("line_count"),
            count("amount").alias("amounts"),
            hll_sketch_agg("doc_id", _DISTINCT_LOG2).alias("documents"),
            kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias("sizes"),
        )
    )
    return sketches.select(
        "account_index",
        "line_count",
        hll_sketch_estimate("documents").alias("documents"),
        _amount_quantile(0.5).alias("median_size"),
        _amount_quantile(0.99).alias("p99_size"),
    )


def _amount_quantile(rank: float) -> Column:
    scaled_amount = kll_sketch_get_quantile_bigint("sizes", lit(rank)).cast(
        "decimal(20,0)"
    )
    return when(
        col("amounts") > 0, (scaled_amount + _OFFSET) / _AMOUNT_SCALE_FACTOR
    ).cast("decimal(19,5)")
