"""Store reviewers' answers on record pairs and convert them into training labels.

An answer has a unique ``label_no``, ``id_a`` and ``id_b`` in either order, ``labelled_at``, and an
``answer`` of ``y`` (match), ``n`` (non-match) or anything else (unsure).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.functions.pairs import ordered_pair
from twinfold.operators.components import connected_components
from twinfold.operators.pairing import join_pair_records
from twinfold.operators.skew import with_group_totals
from twinfold.session import materialize, materialize_with_count
from twinfold.sources.store import Append, TableStore

ANSWERS_TABLE = "answers"


def open_training_store(spark: SparkSession, path: str) -> TableStore:
    """Open the training data in the directory ``path``, stored as JSON Lines."""
    return TableStore(spark, path, file_format="json")


def merge_answers(store: TableStore, answers: DataFrame) -> DataFrame:
    """Append the answers that are not yet in ``store`` and return all stored answers.

    Every answer is retained, so merges are idempotent and order-independent.
    """
    if not store.exists(ANSWERS_TABLE):
        return store.replace(ANSWERS_TABLE, answers)
    new_answers, n_new = materialize_with_count(
        answers.join(store.read(ANSWERS_TABLE), "label_no", "left_anti")
    )
    if n_new:
        store.commit({ANSWERS_TABLE: Append(new_answers)})
    return store.read(ANSWERS_TABLE)


def get_answered_pairs(answers: DataFrame) -> DataFrame:
    """Return the distinct pairs that have at least one answer, with ``id_a <= id_b``."""
    return answers.select(*ordered_pair("id_a", "id_b")).distinct()


def get_latest_labels(answers: DataFrame) -> DataFrame:
    """Return one row per pair of distinct ids, with ``is_match`` from its latest answer.

    Pairs whose latest answer is unsure are excluded. Includes the latest answer's ``label_no``,
    which also breaks timestamp ties, and the pair's ``n_answers``.
    """
    return (
        answers.filter("id_a <> id_b")
        .groupBy(*ordered_pair("id_a", "id_b"))
        .agg(
            F.expr("max(struct(labelled_at, label_no, answer)) AS last"),
            F.expr("count(*) AS n_answers"),
        )
        .filter("last.answer IN ('y', 'n')")
        .selectExpr(
            "id_a",
            "id_b",
            "last.answer = 'y' AS is_match",
            "last.label_no",
            "n_answers",
        )
    )


def get_labels_for_records(answers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``get_latest_labels`` rows whose ids both appear in ``records``."""
    record_ids = records.select("id").distinct()
    return join_pair_records(
        materialize(get_latest_labels(answers)), record_ids, "left_semi"
    ).select("id_a", "id_b", "is_match", "label_no", "n_answers")


def find_conflicting_non_matches(labels: DataFrame) -> DataFrame:
    """Return non-matches whose ids are transitively matched, with the component's id and size."""
    labels = materialize(labels)
    aggregates = {"group_id": F.min("id"), "group_size": F.expr("count(*)")}
    components = connected_components(labels.filter("is_match"))
    groups = materialize(
        with_group_totals(components, ["component"], "id", **aggregates)
    )
    return (
        join_pair_records(labels.filter("NOT is_match"), groups)
        .filter("group_id_a = group_id_b")
        .selectExpr(*labels.columns, *(f"{name}_a AS {name}" for name in aggregates))
    )
