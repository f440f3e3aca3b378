"""Jobs for evaluating listing clustering and blocking against manually labelled ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinfold.operators import evaluation
from twinfold.operators.clustering import cluster
from twinfold.plans.listings import listing_records, load_records
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS
from twinfold.session import materialize
from twinfold.settings import Settings
from twinfold.sources.tables import read_table

_METRIC_COLUMNS = (
    "n_found",
    "n_true",
    "true_positives",
    "pair_precision",
    "pair_recall",
)


def load_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manual clusters as ground-truth labels."""
    return evaluation.labelling(
        read_table(spark, data_dir, "manual_clusters"), "true_id"
    )


def true_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id pairs that are duplicates in the ground truth."""
    return evaluation.duplicate_pairs(load_truth(spark, data_dir))


def pair_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Classify pairs as true positives, false positives or false negatives.

    Pairs that blocking did not generate as candidates have a null score.
    """
    records = load_records(spark, data_dir)
    clustered = cluster(records, settings)
    reviewed = clustered.join(_load_reviewed_ids(spark, data_dir), "id", "left_semi")
    predicted_pairs = evaluation.duplicate_pairs(
        evaluation.labelling(reviewed, "entity_id")
    )
    outcomes = evaluation.compare_pairs(predicted_pairs, true_pairs(spark, data_dir))
    return evaluation.with_candidate_score(outcomes, records, settings)


def blocking_quality(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Report candidate pair counts and recall for each blocking rule and overall."""
    records = listing_records(spark, data_dir)
    return evaluation.rate_blocking(records, settings, load_truth(spark, data_dir))


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (30, 50, 70, 90),
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Compute clustering precision and recall at several thresholds, for threshold tuning."""
    truth = load_truth(spark, data_dir)
    reviewed_ids = _load_reviewed_ids(spark, data_dir)
    records = load_records(spark, data_dir)
    metrics = evaluation.sweep_thresholds(
        records, settings, percents, truth, reviewed_ids
    )
    return metrics.select(
        "threshold_pct", "n_clusters", "largest_cluster", *_METRIC_COLUMNS
    )


def evaluate_field_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate exact matching on each individual field as a baseline for any matcher."""
    records = listing_records(spark, data_dir)
    reviewed = materialize(
        records.join(_load_reviewed_ids(spark, data_dir), "id", "left_semi")
    )
    baselines = evaluation.field_baselines(
        reviewed, MATCH_FIELDS, load_truth(spark, data_dir)
    )
    return baselines.select("field_name", *_METRIC_COLUMNS)


def entity_error_report(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Report whether each ground-truth site was clustered correctly, split or merged."""
    clustered = cluster(load_records(spark, data_dir), settings)
    outcomes = evaluation.judge_entities(clustered, load_truth(spark, data_dir))
    return outcomes.withColumnRenamed("label", "true_id")


def bcubed_scores(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Compute B-cubed precision and recall, which weight large clusters less than pairwise metrics."""
    clustered = cluster(load_records(spark, data_dir), settings)
    return evaluation.bcubed_metrics(clustered, load_truth(spark, data_dir))


def _load_reviewed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually reviewed ids, including those left undecided."""
    return read_table(spark, data_dir, "manual_clusters").select("id").distinct()
