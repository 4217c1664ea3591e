"""An exact self-join on the Jaccard similarity of sets.

Uses prefix filtering, with each set's elements sorted by ascending frequency. Two similar sets
differ in only a few elements, so their first common element lies in a short prefix of both (Xiao,
Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Sets are
therefore bucketed by their prefix elements. The same holds for the next common element, which is
used to split oversized buckets.

Sets stay exploded to one row per element, so a very large set is never collected or replicated.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, size

from keymend.operators.blocking import PAIRS_PER_ROW, split_crowded_buckets
from keymend.operators.joins import fan_out_join, force_shuffle_join, skew_join
from keymend.operators.ordering import number_rows
from keymend.sources.workspace import materialize


def find_similar_sets(
    sets: DataFrame, threshold: float, pairs_per_row: float = PAIRS_PER_ROW
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique ``id`` and ``elements``, an array without duplicates or nulls. Returns
    ``id_a`` and ``id_b`` (``id_a < id_b``), the intersection size ``shared``, and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator()
    ranked_df = materialize(_rank_elements_by_frequency(sets))

    def refine(df: DataFrame) -> DataFrame:
        return _bucket_by_next_element(df, ranked_df, min_jaccard)

    seed_df = ranked_df.filter("next = 1").selectExpr(
        "id", "size", "0L AS bucket", "0 AS place", "0 AS matched"
    )
    pairs = _find_candidate_pairs(
        split_crowded_buckets(materialize(refine(seed_df)), refine, pairs_per_row),
        min_jaccard,
    )

    elements = ranked_df.select("id", "element")
    probe_df = fan_out_join(pairs, elements.toDF("smaller", "element"), "smaller")
    return (
        skew_join(
            probe_df,
            elements.toDF("larger", "element"),
            ["larger", "element"],
            "left_semi",
        )
        .groupBy(pairs.columns)
        .agg(count("*").alias("shared"))
        .filter(_jaccard_threshold_sql("shared", "sizes", min_jaccard))
        .selectExpr(
            "least(smaller, larger) AS id_a",
            "greatest(smaller, larger) AS id_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def _rank_elements_by_frequency(sets: DataFrame) -> DataFrame:
    """Return one row per set ``element`` with the set's ``size`` and its rank, rarest first, as ``next``."""
    exploded_df = sets.select(
        "id", size("elements").alias("size"), explode("elements").alias("element")
    )
    frequencies = exploded_df.groupBy("element").agg(count("*").alias("holders"))
    joined = skew_join(force_shuffle_join(exploded_df), frequencies, "element")
    return number_rows(
        joined, "id", ["holders", "element"], "next", keep=["size", "element"]
    )


def _bucket_by_next_element(
    df: DataFrame, ranked_df: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Bucket each row by every element that could be the next one shared with a similar set.

    Up to position ``place``, ``matched`` elements are shared and the rest count as mismatches.
    All sets are padded at the end with the same placeholders, so a next element always exists.
    """
    max_mismatches = f"int(bigint(size) * {min_jaccard.denominator - min_jaccard.numerator} div {min_jaccard.denominator})"
    prefix_end = f"{max_mismatches} + matched + 1"
    # Only the smaller set of a pair is indexed, and it tolerates fewer mismatches against a larger set.
    in_index_prefix = _jaccard_threshold_sql(
        "size - next + matched + 1", "2 * size", min_jaccard
    )
    positions = force_shuffle_join(
        df.selectExpr("*", f"explode(sequence(place + 1, {prefix_end})) AS next")
    )
    return skew_join(
        positions, ranked_df.drop("size"), ["id", "next"], "left"
    ).selectExpr(
        "id",
        "size",
        "xxhash64(bucket, element, greatest(next - size, 0)) AS bucket",
        "next AS place",
        "matched + 1 AS matched",
        "true AS probes",
        f"{in_index_prefix} AS indexed",
        f"{prefix_end} + 1 - next AS fanout",
    )


def _find_candidate_pairs(df: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return distinct same-bucket pairs whose maximum possible overlap satisfies ``min_jaccard``."""
    set_stats_sql = "struct(size, id, matched + size - place AS at_most)"
    larger_sets = df.selectExpr("bucket", f"{set_stats_sql} AS l")
    smaller_sets = df.filter("indexed").selectExpr("bucket", f"{set_stats_sql} AS s")
    return (
        skew_join(force_shuffle_join(larger_sets), smaller_sets, "bucket")
        .filter("s.size < l.size OR (s.size = l.size AND s.id < l.id)")
        .filter(
            _jaccard_threshold_sql(
                "least(s.at_most, l.at_most)", "s.size + l.size", min_jaccard
            )
        )
        .selectExpr("s.id AS smaller", "l.id AS larger", "s.size + l.size AS sizes")
        .distinct()
    )


def _jaccard_threshold_sql(overlap: str, size_sum: str, min_jaccard: Fraction) -> str:
    """Build SQL for ``overlap / (size_sum - overlap) >= min_jaccard``, using integers so ties are exact."""
    return f"({overlap}) * {min_jaccard.numerator + min_jaccard.denominator}L >= ({size_sum}) * {min_jaccard.numerator}L"
