"""Unsupervised matcher estimation from the agreement patterns of candidate pairs.

Each field of a pair is assigned an agreement level (grade). Pairs are modelled as a mixture of
matches and non-matches, with fields conditionally independent given the class (Fellegi and Sunter,
"A theory for record linkage", JASA 1969). The parameters are estimated by expectation-maximisation
(Winkler, 1988). Spark counts agreement patterns in the tasks that generate the pairs, and EM runs
on those counts. The number of possible patterns depends only on the fields.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.block_rules import BlockRule
from twinfold.functions.comparison import Feature
from twinfold.functions.quoting import identifier
from twinfold.operators.blocking import with_keys
from twinfold.operators.components import NotConvergedError
from twinfold.operators.copies import (
    PROFILE_PAIR_CONDITION,
    RECORD_PAIR_COUNT_SQL,
    select_representatives,
    with_profiles,
)
from twinfold.operators.matching import with_features
from twinfold.operators.pairing import pairs_sharing_keys
from twinfold.settings import (
    Field,
    AgreementLevelProbabilities,
    Matcher,
    MixtureModel,
    Settings,
)

# Minimum edit similarity for the middle and top agreement levels of a text field.
GRADE_THRESHOLDS = {"middle": 0.5, "top": 0.9}
TOLERANCE = 1e-9
MAX_ITERATIONS = 100_000
MAX_PATTERNS = 1_000_000
UNGRADED = -1


def estimate_settings(
    records: DataFrame,
    fields: Sequence[Field],
    rules: Sequence[BlockRule],
    scoped: bool = False,
) -> Settings:
    """Return settings with ``rules``, the fitted mixture and a matcher that scores its posterior."""
    patterns = (
        count_patterns(records, fields, rules, scoped).limit(MAX_PATTERNS + 1).toArrow()
    )
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"The pairs show over {MAX_PATTERNS} patterns. Declare fewer fields."
        )
    *levels, counts = (column.to_numpy() for column in patterns.columns)
    mixture = fit_mixture(fields, np.column_stack(levels), counts)
    matcher = mixture_to_matcher(mixture, fields)
    return Settings(tuple(rules), scoped, matcher, tuple(fields), mixture=mixture)


def build_grade_features(field: Field) -> list[Feature]:
    """Build one indicator per agreement level, set when the field reaches at least that level."""
    input_cols = (field.name,)
    is_present = Feature(f"{field.name}_graded", "present", input_cols)
    if field.kind == "exact":
        return [is_present, Feature(f"{field.name}_top", "equal", input_cols)]
    return [is_present] + [
        Feature(f"{field.name}_{level}", "edit", input_cols, at_least=threshold)
        for level, threshold in GRADE_THRESHOLDS.items()
    ]


def count_patterns(
    records: DataFrame,
    fields: Sequence[Field],
    rules: Sequence[BlockRule],
    scoped: bool = False,
) -> DataFrame:
    """Count ``n_pairs`` per agreement pattern. Each field's level is 0-based or ``UNGRADED``."""
    input_cols = {*Settings(tuple(rules)).fields, *(field.name for field in fields)}
    profiles = select_representatives(with_profiles(records, sorted(input_cols)))
    pairs = pairs_sharing_keys(
        with_keys(profiles, rules, scoped), PROFILE_PAIR_CONDITION
    )
    field_features = {field.name: build_grade_features(field) for field in fields}
    levels = [
        sum(
            (F.col(identifier(feature.name)) for feature in features), F.lit(UNGRADED)
        ).alias(name)
        for name, features in field_features.items()
    ]
    compared = with_features(
        pairs, [feature for features in field_features.values() for feature in features]
    )
    return compared.groupBy(*levels).agg(
        F.expr(f"sum({RECORD_PAIR_COUNT_SQL}) AS n_pairs")
    )


def fit_mixture(
    fields: Sequence[Field], patterns: np.ndarray, counts: np.ndarray
) -> MixtureModel:
    """Run EM to convergence, seeding the matches with patterns that have two top-level fields."""
    top_levels = np.array([len(build_grade_features(field)) - 1 for field in fields])
    scores = (np.sum(patterns == top_levels, axis=1) >= min(2, len(fields))).astype(
        float
    )
    for _ in range(MAX_ITERATIONS):
        mixture = estimate_mixture_params(
            fields, patterns, counts * scores, counts * (1 - scores)
        )
        prev_scores = scores
        scores = compute_posterior(mixture, patterns)
        if np.abs(scores - prev_scores).max(initial=0) < TOLERANCE:
            return mixture
    raise NotConvergedError(f"The scores still move after {MAX_ITERATIONS} iterations.")


def estimate_mixture_params(
    fields: Sequence[Field],
    patterns: np.ndarray,
    matches: np.ndarray,
    non_matches: np.ndarray,
) -> MixtureModel:
    """Estimate the match prior and m/u probabilities from pair counts, with add-one smoothing."""

    def level_probs(
        field: Field, levels: np.ndarray, counts: np.ndarray
    ) -> tuple[float, ...]:
        observed = levels != UNGRADED
        totals = (
            np.bincount(
                levels[observed], counts[observed], len(build_grade_features(field))
            )
            + 1
        )
        return tuple((totals / totals.sum()).tolist())

    field_probs = tuple(
        AgreementLevelProbabilities(
            field.name,
            level_probs(field, levels, matches),
            level_probs(field, levels, non_matches),
        )
        for field, levels in zip(fields, patterns.T, strict=True)
    )
    return MixtureModel(
        float((matches.sum() + 1) / (matches.sum() + non_matches.sum() + 2)),
        field_probs,
    )


def compute_posterior(mixture: MixtureModel, patterns: np.ndarray) -> np.ndarray:
    """Return each pattern's posterior match probability, ignoring ``UNGRADED`` fields."""
    log_odds = _logit(mixture.match_share) + sum(
        np.where(levels == UNGRADED, 0, _log_likelihood_ratio(probs)[levels])
        for probs, levels in zip(mixture.fields, patterns.T, strict=True)
    )
    return np.exp(-np.logaddexp(0, -log_odds))


def mixture_to_matcher(mixture: MixtureModel, fields: Sequence[Field]) -> Matcher:
    """Convert the posterior to a logistic model, weighting each level by its log-odds increment."""
    features = tuple(
        feature for field in fields for feature in build_grade_features(field)
    )
    weights = np.concatenate(
        [np.diff(_log_likelihood_ratio(probs), prepend=0) for probs in mixture.fields]
    )
    return Matcher(features, tuple(weights.tolist()), _logit(mixture.match_share))


def _log_likelihood_ratio(probs: AgreementLevelProbabilities) -> np.ndarray:
    return np.log(probs.among_matches) - np.log(probs.among_non_matches)


def _logit(share: float) -> float:
    return math.log(share / (1 - share))
