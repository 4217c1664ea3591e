"""Recommendations for groups that a user is likely missing.

The model is a table of association rules, each giving the fraction of one group's members who also
belong to another. Co-occurrences are counted over all pairs of each user's groups, and a group's
score for a user is the highest confidence of any rule that recommends it. Users with the same
groups are deduplicated into one *profile* and processed once.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    md5,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from keymend.operators.joins import fan_out_join, force_shuffle_join, skew_join
from keymend.operators.ordering import number_rows
from keymend.plans.groups.membership import get_user_memberships
from keymend.sources.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Pseudocount added to the confidence denominator to discount rules from very small groups.
SHRINKAGE = 2


@dataclass(frozen=True)
class Recommendations:
    """Ranked groups for each user, with counts of the memberships held out and recovered."""

    ranked: DataFrame
    held_out: int
    found: int


def recommend_groups(
    entries: DataFrame, per_user: int = 5, hold_out: bool = True
) -> Recommendations:
    """Rank the top ``per_user`` new groups for each user, breaking ties by name.

    With ``hold_out``, one membership of each user with three or more is excluded from training,
    and the model is evaluated by its recall on those memberships.
    """
    memberships, split_metrics = materialize_with_metrics(
        _split_holdout(get_user_memberships(entries), hold_out),
        held_out=count_if("hidden"),
    )
    training = memberships.filter("NOT hidden")
    # A 128-bit digest identifies a set of groups without collecting it into an array.
    digest = struct(*[bit_xor(xxhash64(lit(seed), "group_dn")) for seed in range(2)])
    users = materialize(
        training.groupBy("user_dn").agg(
            digest.alias("profile"), count("*").alias("groups")
        )
    )
    representatives = users.groupBy("profile", "groups").agg(
        F.min("user_dn").alias("user_dn"), count("*").alias("users")
    )
    profiles = materialize(
        skew_join(training, representatives, "user_dn").drop("user_dn", "hidden")
    )

    ranked = skew_join(
        users,
        _select_top_groups(profiles, _mine_association_rules(profiles), per_user),
        "profile",
    )
    ranked, eval_metrics = materialize_with_metrics(
        ranked.join(memberships.filter("hidden"), ["user_dn", "group_dn"], "left"),
        found=count("hidden"),
    )
    if split_metrics["held_out"]:
        recall = eval_metrics["found"] / split_metrics["held_out"]
        logger.info(
            "%.1f%% of %d held-out memberships were found",
            100 * recall,
            split_metrics["held_out"],
        )
    return Recommendations(
        ranked.select("user_dn", "rank", "group_dn", "score"),
        **split_metrics,
        **eval_metrics
    )


def _split_holdout(memberships: DataFrame, hold_out: bool) -> DataFrame:
    """Flag held-out memberships as ``hidden``. Sampling is hash-based, so it is deterministic."""
    if not hold_out:
        return memberships.withColumn("hidden", lit(False))
    memberships = memberships.withColumn(
        "lot", md5(concat_ws("|", "user_dn", "group_dn"))
    )
    holdout_hashes = memberships.groupBy("user_dn").agg(
        expr("if(count(*) >= 3, min(lot), NULL) AS drawn")
    )
    return skew_join(memberships, holdout_hashes, "user_dn").selectExpr(
        "user_dn", "group_dn", "lot <=> drawn AS hidden"
    )


def _mine_association_rules(profiles: DataFrame) -> DataFrame:
    """Return each rule ``given`` -> ``group_dn`` with its ``confidence`` and rank within ``given`` (``place``)."""
    antecedents = profiles.selectExpr("profile", "group_dn AS given", "users")
    cooccurrences = (
        fan_out_join(antecedents, profiles.select("profile", "group_dn"), "profile")
        .filter("given <> group_dn")
        .groupBy("given", "group_dn")
        .agg(F.sum("users").alias("both"))
    )
    ranked_rules = number_rows(
        cooccurrences, "given", [desc("both"), "group_dn"], "place"
    )
    antecedent_counts = antecedents.groupBy("given").agg(
        F.sum("users").alias("holders")
    )
    confidence = col("both") / (col("holders") + SHRINKAGE)
    return skew_join(ranked_rules, antecedent_counts, "given").select(
        "given", "place", "group_dn", confidence.alias("confidence")
    )


def _select_top_groups(
    profiles: DataFrame, rules: DataFrame, per_user: int
) -> DataFrame:
    """Return each profile's highest-scoring groups, excluding those it already has.

    At most ``groups - 1`` of a group's top rules point to groups already in the profile. Reading that many
    beyond ``per_user`` is therefore exact, and avoids joining an all-staff group's users to all its rules.
    """
    rule_ranks = explode(sequence(lit(1), col("groups") - 1 + per_user)).alias("place")
    rule_lookups = force_shuffle_join(
        profiles.select("profile", col("group_dn").alias("given"), rule_ranks)
    )
    grouped_rules = skew_join(rule_lookups, rules, ["given", "place"]).groupBy(
        "profile", "group_dn"
    )
    candidates = grouped_rules.agg(F.max("confidence").alias("score")).join(
        profiles, ["profile", "group_dn"], "left_anti"
    )
    # Spark applies the rank limit per task before this window, so a profile's full list is never shuffled to one task.
    rank_window = Window.partitionBy("profile").orderBy(desc("score"), "group_dn")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= per_user
    )
