"""Adaptive blocking that keeps similarity join buckets small without losing matches.

A similarity join assigns records to buckets so that similar records share at least one. Any fixed
blocking scheme is eventually quadratic, because some buckets (e.g. names ending in "road") grow
with the data. Oversized buckets are therefore split again on the parts not yet used for blocking.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from keymend.operators.joins import skew_join
from keymend.sources.workspace import materialize, materialize_with_metrics

# Comparing this many pairs inside a join costs about as much as shuffling one more row.
PAIRS_PER_ROW = 16
MAX_LEVELS = 12


def split_crowded_buckets(
    df: DataFrame,
    refine: Callable[[DataFrame], DataFrame],
    pairs_per_row: float = PAIRS_PER_ROW,
) -> DataFrame:
    """Split oversized buckets while doing so is cheaper than comparing their candidate pairs.

    ``df`` must have a ``bucket`` column, the join-side flags ``probes`` and ``indexed``, and
    ``fanout``, the number of rows that ``refine`` would produce from each row. If similar
    records that share a bucket also share one after ``refine``, they share one in the result.

    Refinement cannot separate records that are all similar to each other, so the level with the
    fewest comparisons is returned, even if deeper levels were tried.
    """
    finalized_dfs: list[DataFrame] = []
    finalized_pairs = 0.0
    best_dfs, best_pairs = [df], float("inf")
    for _ in range(MAX_LEVELS):
        oversized_buckets, total_pairs, oversized_metrics = _find_oversized_buckets(
            df, pairs_per_row
        )
        if finalized_pairs + total_pairs < best_pairs:
            best_dfs = [*finalized_dfs, df]
            best_pairs = finalized_pairs + total_pairs
        if not oversized_metrics["pairs"]:
            break
        finalized_pairs += total_pairs - oversized_metrics["pairs"]
        if finalized_pairs + pairs_per_row * oversized_metrics["fanout"] >= best_pairs:
            break
        finalized_dfs.append(skew_join(df, oversized_buckets, "bucket", "left_anti"))
        df = refine(
            materialize(skew_join(df, oversized_buckets, "bucket", "left_semi"))
        )
    return reduce(DataFrame.unionByName, best_dfs)


def _find_oversized_buckets(
    df: DataFrame, pairs_per_row: float
) -> tuple[DataFrame, float, dict]:
    """Return the oversized buckets, the total pair count, and the oversized buckets' pairs and fanout."""
    pair_count = count_if("probes").cast("double") * count_if("indexed")
    bucket_stats = df.groupBy("bucket").agg(
        pair_count.alias("pairs"), F.sum("fanout").alias("fanout")
    )
    observation = Observation()
    bucket_stats = bucket_stats.observe(observation, F.sum("pairs").alias("pairs"))
    oversized_buckets, oversized_metrics = materialize_with_metrics(
        bucket_stats.filter(col("pairs") > pairs_per_row * col("fanout")),
        pairs=F.sum("pairs"),
        fanout=F.sum("fanout"),
    )
    return (
        oversized_buckets.select("bucket"),
        observation.get["pairs"] or 0.0,
        oversized_metrics,
    )
