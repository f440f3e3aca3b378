"""Learn per-field affine gap costs from labelled pairs.

Names tend to omit whole words while addresses abbreviate them, so the best distance metric varies
by field (Bilenko and Mooney, "Adaptive duplicate detection using learnable string similarity
measures", KDD 2003). A single-pass grid search aligns every labelled pair under each cost setting
and selects the one with the highest ROC AUC.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.alignment import (
    LEVENSHTEIN_GAP_COSTS,
    Gaps,
    alignment_distances,
)
from twinfold.functions.quoting import identifier
from twinfold.operators.evaluation import roc_areas
from twinfold.operators.training import TooFewLabelsError, class_counts
from twinfold.session import materialize_with_metrics, get_shuffle_partitions
from twinfold.settings import GapCosts

# Powers of two sum without floating-point rounding error, so equal distances tie exactly.
COST_GRID = tuple(
    product((0.0, 0.25, 0.5, 1.0, 2.0), (1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125))
)

_SIMILARITY_SQL = "1 - distance / greatest(length(a), length(b), 1)"


def learn_gap_costs(
    examples: DataFrame, fields: Sequence[str], grid: Sequence[Gaps] = COST_GRID
) -> tuple[GapCosts, ...]:
    """Return the gap costs in ``grid`` that maximize ROC AUC on ``examples`` for each field.

    Ties go to the earliest grid entry. ``examples`` must contain ``is_match`` and each field with
    the suffixes ``_a`` and ``_b``. A field falls back to Levenshtein costs unless it is populated
    in at least one match and one non-match.
    """
    num_partitions = get_shuffle_partitions(examples.sparkSession)
    examples, counts = materialize_with_metrics(
        examples.repartition(num_partitions), **class_counts()
    )
    if not counts["matches"] or not counts["others"]:
        raise TooFewLabelsError(counts["matches"], counts["others"])
    aucs = _evaluate_costs(examples, {field: grid for field in fields}).dropna()
    best = aucs.groupBy("field_name").agg(
        F.expr("min(struct(-round(roc_area, 12), place)).place")
    )
    best_costs = {field: grid[index] for field, index in best.collect()}
    return tuple(
        GapCosts(field, *best_costs.get(field, LEVENSHTEIN_GAP_COSTS))
        for field in fields
    )


def with_distances(pairs: DataFrame, costs: Sequence[GapCosts]) -> DataFrame:
    """Return one row per pair and ``field_name`` populated in both records.

    Adds the field's gap costs, ``distance`` and ``similarity``. Similarity is 1 minus the distance
    divided by the longer string's length, and can be negative when gap costs are high.
    """
    aligned = _compute_alignment_distances(
        pairs, {cost.field: [cost.gaps] for cost in costs}
    )
    return aligned.withColumn("similarity", F.expr(_SIMILARITY_SQL)).drop(
        "a", "b", "place"
    )


def compare_with_baseline_costs(
    examples: DataFrame, costs: Sequence[GapCosts]
) -> DataFrame:
    """Return ``n_pairs`` and the ROC AUC under learned and Levenshtein costs per ``field_name``."""
    aucs = _evaluate_costs(
        examples, {cost.field: [cost.gaps, LEVENSHTEIN_GAP_COSTS] for cost in costs}
    )
    return aucs.groupBy("field_name", "n_pairs").agg(
        F.min_by("roc_area", "place").alias("learned_roc_area"),
        F.max_by("roc_area", "place").alias("plain_roc_area"),
    )


def _evaluate_costs(examples: DataFrame, costs: dict[str, Sequence[Gaps]]) -> DataFrame:
    scored = _compute_alignment_distances(examples, costs).withColumn(
        "score", F.expr(_SIMILARITY_SQL)
    )
    return roc_areas(scored, ["field_name", "place"])


def _compute_alignment_distances(
    pairs: DataFrame, costs: dict[str, Sequence[Gaps]]
) -> DataFrame:
    """Return both values and their distance for each pair, populated field and cost setting.

    ``place`` is the index of the setting in that field's list of costs.
    """
    field_structs = []
    for field, field_costs in costs.items():
        a, b = (F.col(identifier(f"{field}_{side}")) for side in "ab")
        gap_open, gap_extend = (F.lit(list(values)) for values in zip(*field_costs))
        results = F.arrays_zip(
            gap_open.alias("gap_open"),
            gap_extend.alias("gap_extend"),
            alignment_distances(a, b, field_costs).alias("distance"),
        )
        columns = {"field_name": F.lit(field), "a": a, "b": b, "results": results}
        field_structs.append(
            F.struct(*(value.alias(name) for name, value in columns.items()))
        )
    return (
        pairs.select("*", F.inline(F.array(*field_structs)))
        .select("*", F.posexplode_outer("results").alias("place", "result"))
        .filter("place IS NOT NULL")
        .selectExpr("* EXCEPT (results, result)", "result.*")
    )
