"""Compute comparison features and match probabilities for record pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.functions.comparison import Feature
from twinfold.functions.quoting import identifier
from twinfold.operators.blocking import with_keys
from twinfold.operators.copies import PROFILE_PAIR_CONDITION, select_representatives
from twinfold.operators.frames import with_column_evaluated_once
from twinfold.operators.pairing import (
    pairs_sharing_keys,
    filter_records_in_pairs,
    join_pair_records,
)
from twinfold.operators.segment_index import build_segment_prefilter
from twinfold.session import materialize
from twinfold.settings import Matcher, Settings

PROFILE_SCORE_COLUMNS = ("id_a", "id_b", "copies_a", "copies_b", "score")


def with_feature_inputs(records: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add the feature input columns, such as word sets, so they are computed once per record."""
    missing_inputs = {
        f.input_name: f for f in features if f.input_name not in records.columns
    }
    return records.select(
        "*", *(f.input_column().alias(name) for name, f in missing_inputs.items())
    )


def with_features(pairs: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add a column per feature to pairs that contain the feature inputs of both records."""
    pairs, temp_cols = _with_pair_inputs(pairs, features)
    feature_cols = {feature.name: F.expr(feature.sql()) for feature in features}
    return pairs.withColumns(feature_cols).drop(*temp_cols)


def compare_listed_pairs(
    pairs: DataFrame,
    records: DataFrame,
    features: Sequence[Feature],
    how: str = "inner",
) -> DataFrame:
    """Add the features to the given ``id_a``, ``id_b`` pairs; ``how='left'`` keeps unknown ids."""
    pairs = materialize(pairs)
    prepared = with_feature_inputs(filter_records_in_pairs(records, pairs), features)
    compared = with_features(
        join_pair_records(pairs, prepared.hint("merge"), how), features
    )
    return compared.select(
        *pairs.columns, *(identifier(feature.name) for feature in features)
    )


def match_probability(matcher: Matcher) -> Column:
    """Return the match probability for rows that already have a column per feature."""
    return _logistic_probability(
        matcher, [identifier(feature.name) for feature in matcher.features]
    )


def with_score(
    pairs: DataFrame, matcher: Matcher, above: float | None = None
) -> DataFrame:
    """Add the match probability as ``score``, keeping only scores over ``above`` if it is given.

    With ``above``, the records must come from ``prepare_for_matching``. Expensive features start
    at their best-case bounds and are computed one at a time, by descending absolute weight. A pair
    is pruned as soon as it can no longer exceed the threshold, so unrelated records are dropped
    before any expensive feature is computed.
    """
    exprs = [feature.sql() for feature in matcher.features]
    if above is None:
        pairs, temp_cols = _with_pair_inputs(pairs, matcher.features)
        return with_column_evaluated_once(
            pairs, "score", _logistic_probability(matcher, exprs)
        ).drop(*temp_cols)
    weights = matcher.weights
    costly_indices = [
        i for i, feature in enumerate(matcher.features) if feature.is_costly
    ]
    for i in costly_indices:
        upper_bound = matcher.features[i].ceiling_sql(f"_feature_{i}")
        exprs[i] = upper_bound if weights[i] > 0 else "0"
    for i in sorted(costly_indices, key=lambda i: -abs(weights[i])):
        pairs = pairs.filter(_logistic_probability(matcher, exprs) > above)
        feature, exprs[i] = matcher.features[i], f"_feature_{i}"
        pairs, temp_cols = _with_pair_inputs(pairs, [feature])
        pairs = with_column_evaluated_once(pairs, exprs[i], F.expr(feature.sql())).drop(
            *temp_cols
        )
    scored = pairs.withColumn("score", _logistic_probability(matcher, exprs)).filter(
        F.col("score") > above
    )
    return scored.drop(*(exprs[i] for i in costly_indices))


def prepare_for_matching(records: DataFrame, settings: Settings) -> DataFrame:
    """Add the blocking ``keys`` and the matcher's feature inputs to each record."""
    if settings.matcher is None:
        raise ValueError("These settings hold no matcher.")
    prepared = with_feature_inputs(records, settings.matcher.features)
    for i, feature in enumerate(settings.matcher.features):
        if inputs := feature.ceiling_inputs(f"_feature_{i}"):
            prepared = prepared.withColumns(inputs)
    return with_keys(prepared, settings.rules, settings.scoped)


def score_candidates(
    records: DataFrame,
    settings: Settings,
    above: float | None = None,
    condition: str = "id_a < id_b",
) -> DataFrame:
    """Score candidate pairs in the tasks that generate them, to avoid shuffling pairs.

    With ``above``, large blocks are prefiltered with a segment index, which never drops a match.
    ``condition`` must then imply ``id_a <= id_b``.
    """
    keyed = prepare_for_matching(records, settings)
    pairs = pairs_sharing_keys(
        keyed, condition, sieve=build_segment_prefilter(settings.matcher, above)
    )
    return with_score(pairs, settings.matcher, above)


def score_profiles(
    profiled: DataFrame, settings: Settings, above: float | None = None
) -> DataFrame:
    """Score candidate profile pairs. Rows with ``id_a = id_b`` score a profile's own duplicates."""
    # Catalyst cannot prune columns that pass through a prefilter.
    required_cols = map(identifier, dict.fromkeys(["id", "copies", *settings.fields]))
    records = select_representatives(profiled).select(*required_cols)
    return score_candidates(records, settings, above, PROFILE_PAIR_CONDITION).select(
        *PROFILE_SCORE_COLUMNS
    )


def _with_pair_inputs(
    pairs: DataFrame, features: Sequence[Feature]
) -> tuple[DataFrame, list[str]]:
    inputs = {
        name: value
        for feature in features
        for name, value in feature.pair_inputs().items()
    }
    return pairs.withColumns(inputs) if inputs else pairs, list(inputs)


def _logistic_probability(matcher: Matcher, exprs: Sequence[str]) -> Column:
    terms = [
        f"{float(weight)!r}D * ({expr})" for weight, expr in zip(matcher.weights, exprs)
    ]
    log_odds = " + ".join([f"{float(matcher.intercept)!r}D", *terms])
    return F.expr(f"1 / (1 + exp(-({log_odds})))")
