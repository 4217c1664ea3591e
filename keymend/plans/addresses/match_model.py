"""Address matching with a model trained on clerk-verified links.

The candidates for a civic address are the GIS addresses within a small edit distance of its loose
form, including its currently linked address if that is equally close. Each candidate pair is
described by a few boolean features, and a logistic regression estimates the probability that it is
a true match. There are few distinct feature vectors, so Spark aggregates any number of labelled
pairs into a small table of counts, and the weights are fitted on the driver.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    max_by,
    struct,
    when,
)

from keymend.functions.text import build_match_key
from keymend.operators.edit_distance import find_fuzzy_matches
from keymend.operators.joins import skew_join
from keymend.plans.addresses.keys import (
    civic_key,
    civic_text,
    house_number,
    loose_form,
    unit,
)
from keymend.plans.addresses.linking import first_id_by_key
from keymend.sources.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

MAX_EDITS = 2
MIN_SCORE = 0.5

# Feature name -> (SQL predicate, prior weight).
_COMPARISONS = {
    "intercept": ("true", 2.0),
    "same_key": ("object_id = exact_id", 2.0),
    "another_has_key": ("object_id <> exact_id", -3.0),
    "one_edit": ("distance = 1", -0.5),
    "more_edits": ("distance > 1", -1.5),
    "letters_swapped": ("swapped", 1.0),
    "another_is_closer": ("distance > nearest", -3.0),
    "other_unit": ("unit <> map_unit", -2.0),
    "no_house_number": ("house = ''", -4.5),
    "stored_link": ("object_id = gis_object_id", 1.0),
}


@dataclass(frozen=True)
class MatchResult:
    """Predictions for each civic address, with the model weights and holdout metrics."""

    predictions: DataFrame
    weights: dict[str, float]
    held_out: int
    model_misses: int
    exact_misses: int


def match_addresses(
    civic: DataFrame, gis: DataFrame, hold_out_every: int = 5
) -> MatchResult:
    """Train on the verified links and predict a GIS address for each civic address.

    Labelled rows whose id is a multiple of ``hold_out_every`` form the holdout set, which is
    excluded from training and used to evaluate the model against the exact-match baseline.
    """
    addresses = materialize(_prepare_addresses(civic, gis, hold_out_every))
    pairs = materialize(_compare(addresses, gis))
    weights = _fit_weights(pairs.filter("label IS NOT NULL AND NOT held_out"))

    best_candidate = max_by(
        struct("object_id", "score"), struct("score", -col("object_id"))
    )
    best_matches = (
        pairs.withColumn("score", _score(weights))
        .filter(col("score") >= MIN_SCORE)
        .groupBy("address_id")
        .agg(best_candidate.alias("best"))
    )
    predictions, metrics = materialize_with_metrics(
        addresses.join(best_matches, "address_id", "left").select(
            "address_id", "best.*", "held_out", "label", "exact_id"
        ),
        held_out=count_if("held_out"),
        model_misses=expr("count_if(held_out AND NOT object_id <=> label)"),
        exact_misses=expr("count_if(held_out AND NOT exact_id <=> label)"),
    )
    logger.info(
        "of %(held_out)d held-out addresses the model misses %(model_misses)d"
        " and exact linking %(exact_misses)d",
        metrics,
    )
    return MatchResult(predictions.drop("label", "exact_id"), weights, **metrics)


def _prepare_addresses(
    civic: DataFrame, gis: DataFrame, hold_out_every: int
) -> DataFrame:
    """Return each civic address with its loose form and, where they exist, its exact match and label."""
    exact_lookup = first_id_by_key(gis, build_match_key("address"), "object_id")
    labels = gis.selectExpr("object_id AS verified_object_id", "object_id AS label")
    with_exact_match = skew_join(
        civic.withColumn("key", civic_key()), exact_lookup, "key", "left"
    )
    return skew_join(with_exact_match, labels, "verified_object_id", "left").select(
        "address_id",
        "gis_object_id",
        col("object_id").alias("exact_id"),
        loose_form(civic_text()).alias("form"),
        unit(civic_text()).alias("unit"),
        "label",
        (isnotnull("label") & (col("address_id") % hold_out_every == 0)).alias(
            "held_out"
        ),
    )


def _compare(addresses: DataFrame, gis: DataFrame) -> DataFrame:
    """Pair each address with its candidates and compute the comparison features."""
    addresses = addresses.filter("form IS NOT NULL").withColumn(
        "house", house_number("form")
    )
    form_pairs = skew_join(addresses, _generate_candidates(addresses, gis), "form")
    # GIS addresses are deduplicated by loose form, so add back any duplicate that a stored link references.
    link_targets = gis.select(
        col("object_id").alias("gis_object_id"),
        loose_form("address").alias("match"),
        unit("address").alias("map_unit"),
    )
    link_pairs = skew_join(
        form_pairs.filter("object_id <> gis_object_id").drop("map_unit"),
        link_targets,
        ["gis_object_id", "match"],
    )
    form_pairs = form_pairs.unionByName(
        link_pairs.withColumn("object_id", col("gis_object_id"))
    )
    exact_pairs = addresses.filter("exact_id IS NOT NULL").withColumn(
        "object_id", col("exact_id")
    )
    pairs = form_pairs.filter("NOT object_id <=> exact_id").unionByName(
        exact_pairs, allowMissingColumns=True
    )
    feature_exprs = [
        f"({predicate}) <=> true AS {name}"
        for name, (predicate, _) in _COMPARISONS.items()
    ]
    return pairs.selectExpr(
        "address_id", "object_id", "label", "held_out", *feature_exprs
    )


def _generate_candidates(addresses: DataFrame, gis: DataFrame) -> DataFrame:
    """Match each civic ``form`` to an identical GIS form, falling back to fuzzy matches.

    Each GIS form is represented by the address with the lowest ``object_id``.
    """
    gis_points = gis.select(
        loose_form("address").alias("form"),
        struct("object_id", unit("address").alias("map_unit")).alias("point"),
    )
    forms = materialize(
        gis_points.unionByName(addresses.select("form"), allowMissingColumns=True)
        .groupBy("form")
        .agg(F.min("point").alias("point"))
        .withColumn("house", house_number("form"))
    )
    gis_forms = forms.filter("point IS NOT NULL")
    fuzzy_matches = find_fuzzy_matches(
        forms.filter("point IS NULL"), gis_forms, "form", MAX_EDITS, within="house"
    )
    fuzzy_matches = skew_join(
        fuzzy_matches, gis_forms.selectExpr("form AS match", "point"), "match"
    ).selectExpr(
        "form",
        "match",
        "point.*",
        "distance",
        "min(distance) OVER (PARTITION BY form) AS nearest",
        "sort_array(split(form, '')) = sort_array(split(match, '')) AS swapped",
    )
    return fuzzy_matches.unionByName(
        gis_forms.selectExpr("form", "form AS match", "point.*"),
        allowMissingColumns=True,
    )


def _fit_weights(labelled_pairs: DataFrame) -> dict[str, float]:
    """Fit a logistic regression, regularized towards prior weights that dominate when labels are scarce."""
    positive_count = count_if(col("object_id") == col("label"))
    pattern_counts = labelled_pairs.groupBy(*_COMPARISONS).agg(
        positive_count, count("*")
    )
    # Collects at most 2^9 rows, sorted to keep the floating-point summation order deterministic.
    counts = np.array(sorted(pattern_counts.collect()), dtype=float).reshape(
        -1, len(_COMPARISONS) + 2
    )
    features = counts[:, :-2]
    positives = counts[:, -2]
    totals = counts[:, -1]
    prior = np.array([weight for _, weight in _COMPARISONS.values()])

    weights = np.zeros_like(prior)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (positives - totals * probs) - (weights - prior)
        hessian = (features.T * totals * probs * (1 - probs)) @ features + np.eye(
            len(prior)
        )
        weights += np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return dict(zip(_COMPARISONS, weights.round(6).tolist()))


def _score(weights: dict[str, float]) -> Column:
    logit = sum(
        when(col(name), weight).otherwise(0.0) for name, weight in weights.items()
    )
    return F.round(1 / (1 + exp(-logit)), 9)
