"""Suggest targets for retired accounts that the crosswalk leaves unresolved.

Accounts that are merged into one tend to appear in the same documents, so the best target for an
unresolved account is the one that co-occurs with it far more often than expected by chance.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from keymend.operators.joins import semi_join, skew_join
from keymend.plans.ledger.correction import remap_accounts
from keymend.plans.ledger.crosswalk import load_mapping
from keymend.sources.workspace import materialize_with_metrics

# Documents with more co-occurring accounts than this are down-weighted, as they carry little signal.
TYPICAL_COOCCURRING_ACCOUNTS = 8

# Score boosts, in units of evidence, for a target that the crosswalk lists for this specific account
# and for one that it lists for any account.
LISTED_TARGET_BOOST = 8
NAMED_TARGET_BOOST = 2

_PAIR_COLUMNS = ["old_index", "suggested_index"]


def find_unresolved_accounts(account_map: DataFrame) -> DataFrame:
    """Return old indexes with multiple targets (``conflict``) or only a null target (``incomplete``)."""
    target_expr = "nullif(new_index, old_index)"
    problem_expr = f"""CASE WHEN min({target_expr}) < max({target_expr}) THEN 'conflict'
                       WHEN count({target_expr}) = 0 AND any(new_index IS NULL) THEN 'incomplete' END"""
    return (
        account_map.groupBy("old_index")
        .agg(expr(problem_expr).alias("problem"))
        .dropna()
    )


def suggest_targets(account_map: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per unresolved account with its most likely target, or null if there is none.

    ``lift`` is the ratio of observed to expected co-occurrences, and ``evidence`` is the
    log-likelihood ratio of that excess. With thousands of accounts, ``evidence`` reaches about 7
    by chance alone. ``listed`` indicates whether the crosswalk contains this exact pair.

    ``basis`` is ``documents`` when shared documents support the target. It is ``tie`` when multiple
    targets are equally likely, such as two listed targets without any lines, and ``none`` when there
    is no candidate; the suggestion is null in both cases.
    """
    unresolved = find_unresolved_accounts(account_map)
    entries = account_map.filter("NOT new_index <=> old_index").withColumnRenamed(
        "new_index", "suggested_index"
    )
    listed_pairs = (
        entries.dropna(subset=_PAIR_COLUMNS)
        .groupBy(_PAIR_COLUMNS)
        .agg(lit(True).alias("listed"))
    )
    named_targets = entries.groupBy("suggested_index").agg(lit(True).alias("named"))

    candidates = _compute_affinities(lines, load_mapping(account_map), unresolved).join(
        listed_pairs, _PAIR_COLUMNS, "full"
    )
    candidates = skew_join(candidates, named_targets, "suggested_index", "left").fillna(
        {"listed": False, "named": False, "shared_documents": 0, "evidence": 0.0}
    )
    score_expr = f"evidence + {LISTED_TARGET_BOOST} * int(listed) + {NAMED_TARGET_BOOST} * int(named)"
    output_columns = "suggested_index, listed, shared_documents, lift, evidence"
    top_candidates = candidates.groupBy("old_index").agg(
        expr(f"max_by(({output_columns}), ({score_expr}, -suggested_index)) AS best"),
        expr(
            f"max_by(suggested_index, ({score_expr}, suggested_index)) AS equally_good"
        ),
    )
    basis_expr = """CASE WHEN best IS NULL THEN 'none'
                    WHEN best.suggested_index <> equally_good THEN 'tie' ELSE 'documents' END"""
    return (
        unresolved.join(top_candidates, "old_index", "left")
        .withColumn("basis", expr(basis_expr))
        .withColumn("best", expr("if(basis = 'documents', best, NULL)"))
        .select("old_index", "problem", "basis", "best.*")
    )


def _compute_affinities(
    lines: DataFrame, mapping: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """Score co-occurrence between unresolved and resolved accounts, keeping pairs with lift above 1."""
    doc_accounts = remap_accounts(
        lines.select("doc_id", "account_index").dropna(), mapping
    ).distinct()
    documents = doc_accounts.groupBy("doc_id").agg(expr("count(*) - 1 AS companions"))
    doc_accounts, metrics = materialize_with_metrics(
        skew_join(doc_accounts, documents.filter("companions > 0"), "doc_id"),
        uses=count("*"),
    )
    unresolved_usage = semi_join(
        doc_accounts.withColumnRenamed("account_index", "old_index"),
        unresolved,
        "old_index",
    )
    candidate_usage = skew_join(
        doc_accounts.selectExpr("doc_id", "account_index AS suggested_index"),
        unresolved.selectExpr("old_index AS suggested_index"),
        "suggested_index",
        "left_anti",
    )

    # Decimal sums do not depend on row order, which keeps the suggestion deterministic.
    weight_expr = (
        f"CAST(least(1, {TYPICAL_COOCCURRING_ACCOUNTS} / companions) AS decimal(18,12))"
    )
    # Join fan-out is small: each row matches only its document's unresolved accounts, which are few.
    cooccurrences = (
        skew_join(candidate_usage, unresolved_usage, "doc_id")
        .groupBy(_PAIR_COLUMNS)
        .agg(
            count("*").alias("shared_documents"),
            expr(f"double(sum({weight_expr})) AS seen"),
        )
    )
    cooccurrence_totals = unresolved_usage.groupBy("old_index").agg(
        expr(f"sum(least(companions, {TYPICAL_COOCCURRING_ACCOUNTS})) AS meetings")
    )
    base_rates = candidate_usage.groupBy("suggested_index").agg(
        (count("*") / max(metrics["uses"], 1)).alias("popularity")
    )
    return (
        skew_join(
            skew_join(cooccurrences, cooccurrence_totals, "old_index"),
            base_rates,
            "suggested_index",
        )
        .withColumn("lift", expr("seen / (meetings * popularity)"))
        .filter("lift > 1")
        .withColumn("evidence", expr("seen * (ln(lift) - 1 + 1 / lift)"))
    )
