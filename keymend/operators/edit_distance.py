"""An exact edit-distance similarity join.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged, with a bounded
shift (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are therefore bucketed by segment. Two
matching strings are still within k edits after removing the shared segment, so an oversized bucket is
split by applying the same rule to the remainders.

Bucketing shuffles a string once per possible segment alignment. For a small block it is cheaper
to shuffle each string once and prefilter its pairs for a shared segment inside the join.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    count,
    count_if,
    endswith,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    startswith,
    substr,
    when,
    xxhash64,
)

from keymend.functions.columns import Names, as_names
from keymend.operators.blocking import PAIRS_PER_ROW, split_crowded_buckets
from keymend.operators.joins import force_shuffle_join, skew_join
from keymend.sources.workspace import materialize_with_metrics

# Prefiltering this many pairs costs about as much as computing one edit distance.
SCREENS_PER_PAIR = 3
# A join buffers all strings for one key in memory, so larger blocks are always bucketed.
MAX_SCREENED_TEXTS = 10_000


def find_fuzzy_matches(
    wanted: DataFrame,
    known: DataFrame,
    text: str,
    max_edits: int,
    within: Names = (),
    pairs_per_row: float = PAIRS_PER_ROW,
    carry: Names = (),
) -> DataFrame:
    """Match query strings (``wanted``) to all reference strings (``known``) within ``max_edits``.

    Only rows with equal ``within`` blocking keys are compared. Returns the ``within`` columns, the
    query ``text``, the reference string as ``match``, their ``distance`` in code points, and the
    ``carry`` columns of the reference row. Both inputs are read several times and should be
    deduplicated.
    """
    block, carry = as_names(within), as_names(carry)
    match_all_pairs = partial(
        _match_all_pairs, text=text, max_edits=max_edits, block=block, carry=carry
    )

    def match_bucketed(wanted: DataFrame, known: DataFrame) -> DataFrame:
        matches = _match_bucketed_pairs(
            wanted, known, text, max_edits, block, pairs_per_row
        )
        if not carry:
            return matches
        # Join the carry columns afterwards to keep the exploded rows narrow.
        carry_lookup = known.select(*block, col(text).alias("match"), *carry)
        return skew_join(matches, carry_lookup, [*block, "match"]).select(
            *matches.columns, *carry
        )

    if not block:
        return match_bucketed(wanted, known)
    large_blocks, metrics = materialize_with_metrics(
        _find_large_blocks(wanted, known, max_edits, block, pairs_per_row),
        blocks=count("*"),
    )
    if not metrics["blocks"]:
        return match_all_pairs(wanted, known)
    small_block_dfs = (
        skew_join(df, large_blocks, block, "left_anti") for df in (wanted, known)
    )
    large_block_dfs = (
        skew_join(df, large_blocks, block, "left_semi") for df in (wanted, known)
    )
    return match_all_pairs(*small_block_dfs).unionByName(
        match_bucketed(*large_block_dfs)
    )


def _find_large_blocks(
    wanted: DataFrame,
    known: DataFrame,
    max_edits: int,
    block: list[str],
    pairs_per_row: float,
) -> DataFrame:
    """Return the blocks that are cheaper to bucket than to prefilter, or too large for one join key."""
    combined_df = wanted.select(*block, lit(True).alias("probes")).union(
        known.select(*block, lit(False))
    )
    probe_count = count_if("probes").cast("double")
    index_count = count_if(~col("probes"))
    bucket_row_count = probe_count * len(
        _segment_alignments(max_edits)
    ) + index_count * (max_edits + 1)
    is_bucketing_cheaper = (
        probe_count * index_count > SCREENS_PER_PAIR * pairs_per_row * bucket_row_count
    )
    is_large = is_bucketing_cheaper | (probe_count + index_count > MAX_SCREENED_TEXTS)
    return (
        combined_df.groupBy(block)
        .agg(is_large.alias("large"))
        .filter("large")
        .select(block)
    )


def _match_all_pairs(
    wanted: DataFrame,
    known: DataFrame,
    text: str,
    max_edits: int,
    block: list[str],
    carry: list[str],
) -> DataFrame:
    """Find matches among all pairs in a block, computing distances only for pairs sharing a segment."""
    segment_names = [f"segment{n}" for n in range(max_edits + 1)]
    offsets = [
        floor(length(text) * n / len(segment_names))
        for n in range(len(segment_names) + 1)
    ]
    segments = [
        substr(text, offsets[n] + 1, offsets[n + 1] - offsets[n]).alias(name)
        for n, name in enumerate(segment_names)
    ]
    index_df = known.select(*block, *carry, length(text).alias("match_size"), *segments)
    probe_df = wanted.select(*block, text, length(text).alias("size"))

    has_similar_length = F.abs(col("size") - col("match_size")) <= max_edits
    # As in ``_segment_alignments``, the first segment need only be checked as a prefix and the last as a suffix.
    shares_affix = startswith(text, segment_names[0]) | endswith(
        text, segment_names[-1]
    )
    shares_segment = reduce(
        or_, (contains(text, name) for name in segment_names[1:-1]), shares_affix
    )
    match = concat(*segment_names)
    distance = when(
        has_similar_length & shares_segment, levenshtein(text, match, max_edits)
    )
    return (
        skew_join(force_shuffle_join(probe_df), index_df, block)
        .select(*block, text, match.alias("match"), distance.alias("distance"), *carry)
        .filter("distance >= 0")
        .distinct()
    )


def _match_bucketed_pairs(
    wanted: DataFrame,
    known: DataFrame,
    text: str,
    max_edits: int,
    block: list[str],
    pairs_per_row: float,
) -> DataFrame:
    """Find matches among the candidate pairs that share a bucket."""

    def prepare_side(rows: DataFrame, is_probe: bool) -> DataFrame:
        bucket = xxhash64(lit(0), *block)
        initial_cols = {"probes": lit(is_probe), "bucket": bucket, "rest": col(text)}
        return rows.select(*block, text).withColumns(initial_cols)

    refine = partial(_bucket_by_segment, carried=[*block, text], max_edits=max_edits)
    bucketed_df = refine(
        prepare_side(wanted, True).unionByName(prepare_side(known, False))
    )
    refined_df = split_crowded_buckets(bucketed_df, refine, pairs_per_row)

    probe_df = refined_df.filter("probes").select("bucket", *block, text)
    index_df = refined_df.filter("indexed").select(
        "bucket", *block, col(text).alias("match")
    )
    return (
        skew_join(force_shuffle_join(probe_df), index_df, ["bucket", *block])
        .select(
            *block,
            text,
            "match",
            levenshtein(text, "match", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def _bucket_by_segment(
    rows: DataFrame, carried: list[str], max_edits: int
) -> DataFrame:
    """Explode each row into one bucket per segment alignment, removing that segment from ``rest``."""
    num_segments = max_edits + 1
    index_alignments = [(segment, 0, 0) for segment in range(num_segments)]
    probe_alignments = _segment_alignments(max_edits)
    is_probe = col("probes")
    exploded_df = rows.select(
        *carried,
        "probes",
        "bucket",
        "rest",
        length("rest").alias("size"),
        inline(
            when(is_probe, _alignments_to_array(probe_alignments)).otherwise(
                _alignments_to_array(index_alignments)
            )
        ),
    )
    bounds = {
        "start": expr(f"int(segment * (size - longer) div {num_segments} + shift)"),
        "stop": expr(
            f"int((segment + 1) * (size - longer) div {num_segments} + shift)"
        ),
    }
    segment_expr = "substr(rest, start + 1, stop - start)"
    return (
        exploded_df.withColumns(bounds)
        .filter("size >= longer AND start >= 0 AND stop <= size")
        .select(
            *carried,
            "probes",
            (~is_probe).alias("indexed"),
            expr(f"xxhash64(bucket, size - longer, segment, {segment_expr})").alias(
                "bucket"
            ),
            expr("concat(substr(rest, 1, start), substr(rest, stop + 1))").alias(
                "rest"
            ),
            when(is_probe, len(probe_alignments))
            .otherwise(len(index_alignments))
            .alias("fanout"),
        )
    )


def _segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List the alignments of reference segments in a query string as (segment, length difference, shift).

    Some unchanged segment i has at most i edits before it and the remaining edits after it.
    """
    return [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _alignments_to_array(alignments: list[tuple[int, int, int]]) -> Column:
    structs = (
        "({} AS segment, {} AS longer, {} AS shift)".format(*alignment)
        for alignment in alignments
    )
    return expr(f"array({', '.join(structs)})")
