"""Detect incorrect crosswalk entries from lines that are anomalous for their target account.

A line's features are its debit/credit side, order of magnitude, memo tokens and its document's
main offsetting account. An account's baseline is computed leave-one-out: it excludes the lines
remapped by the entry being scored, so an incorrect entry cannot bias its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from keymend.operators.joins import force_shuffle_join, skew_join
from keymend.operators.ordering import number_rows
from keymend.operators.remap import remap
from keymend.sources.workspace import materialize, materialize_with_metrics

_LINE_COLUMNS = ["line_id", "doc_id", "old_index", "new_index", "amount"]


def rank_anomalous_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rank remapped lines by how anomalous they are for their target account.

    The anomaly score, ``surprise``, is the mean of log(expected / observed on the target account)
    over the line's features. It is positive for an outlier, and 0 if the account has no
    ``peer_lines`` to compare with. A single outlier suggests an unusual posting; a high
    ``entry_surprise`` (the mean over the old account's lines) suggests a crosswalk error.
    """
    scored = materialize(_score_remapped_lines(lines, mapping))
    entry_scores = scored.groupBy("old_index").agg(
        avg("surprise").alias("entry_surprise")
    )
    ranked = number_rows(scored, [], [desc("surprise"), "line_id"], "rank")
    return skew_join(ranked, entry_scores, "old_index").select(
        "rank",
        *_LINE_COLUMNS,
        col("surprise").cast("double"),
        "oddest_trait",
        col("entry_surprise").cast("double"),
        "peer_lines",
    )


def rank_crosswalk_entries(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rank entries that remap at least one line by mean anomaly score, to prioritize review."""
    entry_scores = (
        _score_remapped_lines(lines, mapping)
        .groupBy("old_index", "new_index")
        .agg(
            count("*").alias("lines"),
            F.max("peer_lines").alias("peer_lines"),
            avg("surprise").cast("double").alias("surprise"),
        )
    )
    ranked = number_rows(
        materialize(entry_scores), [], [desc("surprise"), "old_index"], "rank"
    )
    return ranked.select("rank", *entry_scores.columns)


def _score_remapped_lines(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    line_features, metrics = materialize_with_metrics(
        _extract_features(lines, mapping), lines=count("*")
    )
    return _aggregate_line_scores(
        line_features.filter("old_index <> new_index"),
        _score_features(line_features, metrics["lines"]),
    )


def _extract_features(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the lines on a target account after the remap, with their features in ``traits``."""
    account = col("account_index")
    lines = lines.filter(account.isNotNull()).withColumns(
        {"old_index": account, "new_index": account}
    )
    lines = remap(lines, mapping, "new_index")
    # Represent each document by its largest debit and largest credit, regardless of its line count.
    posting = struct("amount", "old_index", "new_index")
    documents = (
        lines.dropna(subset=["doc_id", "amount"])
        .groupBy("doc_id")
        .agg(F.max(posting).alias("debit"), F.min(posting).alias("credit"))
    )
    target_lines = skew_join(lines, mapping, "new_index", "left_semi")
    return skew_join(target_lines, documents, "doc_id", "left").select(
        *_LINE_COLUMNS, _feature_array().alias("traits")
    )


def _feature_array() -> Column:
    side = "CASE WHEN amount < 0 THEN 'credit' WHEN amount >= 0 THEN 'debit' ELSE 'no amount' END"
    magnitude = "'size 1e' || floor(log10(abs(amount)))"
    offset_account = """'against ' || CASE WHEN amount < 0 AND debit.old_index <> old_index THEN debit.new_index
                                        WHEN credit.old_index <> old_index THEN credit.new_index END"""
    tokens = regexp_extract_all(lower(coalesce("memo", lit(""))), lit(r"\p{L}+"), 0)
    return concat(
        expr(f"array_compact(array({side}, {magnitude}, {offset_account}))"),
        transform(array_distinct(tokens), lambda token: concat(lit("memo "), token)),
    )


def _explode_hashed_features(line_features: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per line and feature, hashing the feature to reduce shuffle size."""
    exploded = line_features.select(
        *columns, posexplode("traits").alias("place", "trait")
    )
    return exploded.withColumn("trait", xxhash64("trait"))


def _score_features(line_features: DataFrame, line_count: int) -> DataFrame:
    """Score each feature of a remapped account against the other lines on its target account."""
    entry_keys = ["old_index", "new_index"]
    counts = materialize(
        _explode_hashed_features(line_features, *entry_keys)
        .groupBy(*entry_keys, "trait")
        .count()
    )
    frequencies = counts.groupBy("trait").agg(
        (F.sum("count") / max(line_count, 1)).alias("share")
    )
    observed_counts = _count_leave_one_out(counts, ["trait"], "found")
    peer_counts = _count_leave_one_out(
        line_features.groupBy(entry_keys).count(), [], "peer_lines"
    )

    # Add-one smoothing prevents globally rare features from scoring as anomalies.
    # Decimal sums are order-independent, which keeps the means and the ranking deterministic.
    score_expr = (
        "CAST(ln((peer_lines * share + 1) / (found + 1)) AS decimal(8,6)) AS surprise"
    )
    feature_stats = skew_join(
        skew_join(observed_counts, peer_counts, "old_index"), frequencies, "trait"
    )
    return feature_stats.selectExpr("old_index", "trait", "peer_lines", score_expr)


def _count_leave_one_out(
    counts: DataFrame, group_columns: list[str], output_column: str
) -> DataFrame:
    """Return the total ``count`` on each remapped account's target, excluding its own contribution."""
    totals = counts.groupBy("new_index", *group_columns).agg(
        F.sum("count").alias("total")
    )
    remapped = skew_join(
        counts.filter("old_index <> new_index"), totals, ["new_index", *group_columns]
    )
    return remapped.selectExpr(
        "old_index", *group_columns, f"total - count AS {output_column}"
    )


def _aggregate_line_scores(
    line_features: DataFrame, feature_scores: DataFrame
) -> DataFrame:
    """Return each line's mean anomaly score and its highest-scoring feature."""
    exploded = force_shuffle_join(
        _explode_hashed_features(line_features, "line_id", "old_index")
    )
    line_scores = (
        skew_join(exploded, feature_scores, ["old_index", "trait"])
        .groupBy("line_id")
        .agg(
            expr("CAST(sum(surprise) / count(*) AS decimal(12,6)) AS surprise"),
            # Scores have six decimal places, so subtracting the scaled array position only breaks ties.
            expr("max_by(place, double(surprise) - place * 1e-12) AS oddest"),
            expr("max(peer_lines) AS peer_lines"),
        )
    )
    return line_features.join(line_scores, "line_id").selectExpr(
        *_LINE_COLUMNS, "surprise", "traits[oddest] AS oddest_trait", "peer_lines"
    )
