"""Corpus-wide line deduplication by exact match and edit distance.

Near-duplicates are found with a partition-based similarity join (Pass-Join; Li, Deng, Wang and Feng,
2011). Each line is split into ``max_edits + 1`` segments, so any near-duplicate contains at least one
segment unchanged at a nearby offset. Segments are indexed by line length and segment number. Each
line probes the index with the few substrings that could be a segment of an equally long or slightly
shorter line. Only hashes are shuffled until a line is known to have a candidate match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    expr,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from keymend.llm.banded_distance import banded_distance
from keymend.llm.bloom import BloomFilter
from keymend.llm.frames import (
    join_results,
    document_key,
    unused_column_names,
    materialize_and_clean_shuffles,
)
from keymend.operators.joins import fan_out_join, skew_join


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Remove lines from ``text`` that are within ``max_edits`` of an earlier line in the corpus.

    Adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and ordered by ``doc_id`` (nulls
    last), then by line number. An earlier line counts as a match even if it is itself removed. Lines
    shorter than ``min_length`` characters are removed only as exact duplicates, since a few edits can
    change their meaning. Blank lines are always kept, and long lines are compared without truncation.

    A null text stays null and has no lines. Rows with the same id and text are treated as one document
    and get the same result; other ties on id are broken by text hash. Empty input gives empty output.
    """
    if min_length <= max_edits:
        raise ValueError("a line needs more characters than there may be edits")
    lines = _explode_lines(docs)
    occurrences = materialize_and_clean_shuffles(
        lines.select("key", "number", "place", _digest("line").alias("digest"))
    )
    line_stats = occurrences.groupBy("digest").agg(
        F.min("place").alias("first"), count("*").alias("copies")
    )
    line_stats = materialize_and_clean_shuffles(line_stats)

    candidates = _find_candidate_lines(
        lines.filter(F.length("line") >= min_length).select("line"), max_edits
    )
    candidates = materialize_and_clean_shuffles(
        candidates.withColumn("digest", _digest("line")).join(line_stats, "digest")
    )
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits).withColumn(
        "echo", lit(True)
    )

    duplicates = line_stats.join(near_duplicates, "digest", "left").filter(
        "echo OR copies > 1"
    )
    lines_to_remove = skew_join(occurrences, duplicates, "digest").filter(
        "echo OR place <> first"
    )
    [removed_indices_col] = unused_column_names(docs, "numbers")
    removals = materialize_and_clean_shuffles(
        lines_to_remove.groupBy("key").agg(
            collect_set("number").alias(removed_indices_col)
        )
    )
    return _remove_lines(
        join_results(docs, document_key(), removals), removed_indices_col
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with document ``key``, line ``number`` and sort key ``place``."""
    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    lines = keyed_docs.select(
        "doc_id", "key", posexplode(_split_lines("text")).alias("number", "line")
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key", "number")
    return lines.filter(col("line").rlike(r"\S")).withColumn("place", sort_key)


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _digest(line_col: str) -> Column:
    return unhex(md5(line_col))


def _segment_key(
    max_edits: int, segment_idx: int, length_diff: int = 0, shift: int = 0
) -> Column:
    """Return the index key for a segment of a line ``length_diff`` characters shorter, offset by ``shift``."""
    length = col("length") - length_diff
    start, end = (
        call_function("div", length * n, lit(max_edits + 1)).cast("int")
        for n in (segment_idx, segment_idx + 1)
    )
    return xxhash64(
        length, lit(segment_idx), substring("line", start + shift + 1, end - start)
    )


def _index_keys(max_edits: int) -> list[Column]:
    return [
        _segment_key(max_edits, segment_idx) for segment_idx in range(max_edits + 1)
    ]


def _shifted_probe_keys(max_edits: int) -> list[Column]:
    """Return a line's probe keys, excluding its own index keys.

    At least one unchanged segment has no more edits than segments on either side of it. This bounds
    its shift relative to both the start and the end of the line.
    """
    return [
        _segment_key(max_edits, segment_idx, length_diff, shift)
        for length_diff in range(max_edits + 1)
        for segment_idx in range(max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(shift - length_diff) <= max_edits - segment_idx
        and (shift or length_diff)
    ]


def _explode_segment_keys(
    lines: DataFrame, keys: list[Column], *columns: str
) -> DataFrame:
    with_length = lines.withColumn("length", F.length("line").cast("long"))
    return with_length.select(
        *columns, explode(array(keys).cast("array<long>")).alias("segment")
    )


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct lines that have a segment match with another line, without generating pairs."""
    lines = lines.withColumn("hash", xxhash64("line"))
    index = materialize_and_clean_shuffles(
        _explode_segment_keys(lines, _index_keys(max_edits), "hash")
    )
    buckets = index.groupBy("segment").agg(
        (F.min("hash") != F.max("hash")).alias("shared")
    )
    probes = _explode_segment_keys(lines, _shifted_probe_keys(max_edits), "hash")
    hits = materialize_and_clean_shuffles(
        skew_join(probes, buckets.select("segment"), "segment", "left_semi").distinct()
    )
    matched_segments = (
        buckets.filter("shared")
        .select("segment")
        .union(hits.select("segment"))
        .distinct()
    )
    candidate_hashes = (
        skew_join(index, matched_segments, "segment", "left_semi")
        .select("hash")
        .union(hits.select("hash"))
    )
    candidate_hashes = materialize_and_clean_shuffles(candidate_hashes.distinct())
    prefiltered = BloomFilter(candidate_hashes).screen(lines, col("hash"))
    return (
        prefiltered.join(candidate_hashes, "hash", "left_semi")
        .select("line")
        .distinct()
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``digest`` of each line within ``max_edits`` of one with an earlier ``first`` occurrence."""
    lines = materialize_and_clean_shuffles(
        lines.join(_compute_sketches(lines), "digest")
    )
    index = _explode_segment_keys(
        lines, _index_keys(max_edits), "digest", "sketch"
    ).toDF("other", "other_sketch", "segment")
    probes = _explode_segment_keys(
        lines,
        _index_keys(max_edits) + _shifted_probe_keys(max_edits),
        "digest",
        "sketch",
    )
    hamming_distance = bit_count(col("sketch").bitwiseXOR(col("other_sketch")))
    candidates = fan_out_join(probes, index, "segment").filter(
        (hamming_distance <= 4 * max_edits) & expr("digest <> other")
    )

    pair_exprs = "least(digest, other) AS left", "greatest(digest, other) AS right"
    pairs = candidates.selectExpr(*pair_exprs).distinct()
    for side in ("left", "right"):
        pairs = skew_join(
            pairs,
            lines.selectExpr(f"digest AS {side}", f"(line, first) AS of_{side}"),
            side,
        )
    similar_pairs = pairs.filter(
        banded_distance(col("of_left.line"), col("of_right.line"), max_edits)
        <= max_edits
    )
    return similar_pairs.selectExpr(
        "if(of_left.first > of_right.first, left, right) AS digest"
    ).distinct()


def _compute_sketches(lines: DataFrame) -> DataFrame:
    """Compute a 64-bit sketch per line. Each character bigram flips one bit, so an edit flips at most four."""
    # UTF-32 is fixed-width, so a bigram can be read by offset without scanning the line.
    encoded = lines.select("digest", encode("line", "UTF-32").alias("wide"))
    bigram_offsets = encoded.selectExpr(
        "digest", "wide", "explode(sequence(1, length(wide) - 3, 4)) AS start"
    )
    bigram_bit = expr("shiftleft(1L, hash(substring(wide, start, 8)) & 63)")
    return bigram_offsets.groupBy("digest").agg(bit_xor(bigram_bit).alias("sketch"))


def _remove_lines(docs: DataFrame, removed_indices_col: str) -> DataFrame:
    [lines_col] = unused_column_names(docs, "lines")
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), removed_indices_col
    )
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    output_columns = {
        "text": when(isnull(removed_indices_col), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": coalesce(array_size(lines_col), lit(0)),
        "n_removed": coalesce(array_size(removed_indices_col), lit(0)),
    }
    return (
        docs.withColumn(lines_col, _split_lines("text"))
        .withColumns(output_columns)
        .drop(lines_col, removed_indices_col)
    )
