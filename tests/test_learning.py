"""Tests for labels, sampling, fitted weights and held-out evaluation."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import bag, f1_score
from twinfold.operators import labels
from twinfold.plans import (
    bibliography,
    bibliography_sql,
    matching_sql,
    training_sql,
)
from twinfold.plans.training_sql import TRAINING_FEATURES
from twinfold.sources.tables import read_table

USABLE_PUBLICATION_PAIRS = f"""
SELECT * FROM publication_pairs JOIN ({bibliography_sql.PAIR_STATUSES}) USING (pair_no, list_name)
WHERE list_name = 'train' AND status = 'ok'
"""


def predict_probability(weights, features):
    return 1 / (1 + np.exp(-weights[0] - np.dot(weights[1:], features)))


@pytest.fixture(scope="module")
def examples(odd):
    """Return the feature vectors and labels of the training pairs."""
    rows = odd.query(f"""SELECT is_match, f.* FROM ({TRAINING_FEATURES}) f
            JOIN ({training_sql.TRAINING_PAIRS}) USING (id_a, id_b)""")
    return [row[3:] for row in rows], [row[0] for row in rows]


@pytest.fixture(scope="module")
def candidates(odd):
    return {row[:2]: row[2:] for row in odd.query(matching_sql.PAIR_FEATURES)}


def test_bibliography_classifier_beats_baseline_on_held_out_pairs(spark, medium):
    baseline = medium.query(
        f"""SELECT label, text_sim >= 0.5 FROM ({USABLE_PUBLICATION_PAIRS})
            JOIN ({bibliography_sql.PUBLICATION_PAIR_FEATURES}) USING (pair_no)"""
    )
    rows = bibliography.publication_cross_validation(spark, medium.path).collect()
    assert len(rows) == len(baseline)
    assert f1_score((row.label, row.is_duplicate) for row in rows) > f1_score(baseline)


def test_publication_deduplication_beats_blocking_baseline(spark, odd):
    rows = bibliography.deduplicate_publications(spark, odd.path).collect()
    records = odd.query(
        f"SELECT pkey, pid FROM ({bibliography_sql.PUBLICATION_RECORDS})"
    )
    assert bag(row[:2] for row in rows) == bag(records)
    work_keys = {row.pkey: row.work_key for row in rows}
    for row in rows:
        members = [key for key in work_keys if work_keys[key] == row.work_key]
        assert (row.work_key, row.work_size) == (min(members), len(members))
    candidate_pairs = {
        row[:2] for row in odd.query(bibliography_sql.PUBLICATION_CANDIDATE_PAIRS)
    }
    pairs = odd.query(
        f"SELECT label, least(key1, key2), greatest(key1, key2) FROM ({USABLE_PUBLICATION_PAIRS})"
    )
    blocking_f1 = f1_score((label, (a, b) in candidate_pairs) for label, a, b in pairs)
    assert (
        f1_score((label, work_keys[a] == work_keys[b]) for label, a, b in pairs)
        > blocking_f1
    )
