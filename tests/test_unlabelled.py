"""Tests for unsupervised matcher estimation, checked against a per-pair EM implementation."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import components
from twinfold import cli
from twinfold.operators import fellegi_sunter
from twinfold.operators.components import NotConvergedError
from twinfold.operators.matching import score_candidates
from twinfold.plans import listings_sql, matching_sql
from twinfold.plans.listings import load_records
from twinfold.plans.presets import DECLARED_LISTING_FIELDS, LISTING_RULES
from twinfold.settings import Field, AgreementLevelProbabilities, MixtureModel
from twinfold.sources.tables import read_table

FIELDS = [Field("a", name="a"), Field("b", "exact", name="b")]


def reference_scores(data):
    def level(field, similarity):
        level_sql = " + ".join(
            f"(round({similarity}, 9) >= {floor})::INT" for floor in (0.5, 0.9)
        )
        return f"if(a.{field} || b.{field} IS NULL, -1, {level_sql})"

    rows = data.query(f"""WITH records AS ({listings_sql.LISTING_RECORDS})
            SELECT id_a, id_b, {level("site_name", "name_sim")}, {level("address", "address_sim")},
                   {level("phone", "phone_sim")}, {level("zip", "zip_equal")}
            FROM ({matching_sql.PAIR_FEATURES})
            JOIN records a ON a.id = id_a JOIN records b ON b.id = id_b""")
    levels = np.array([row[2:] for row in rows])
    scores = (np.sum(levels == 2, axis=1) >= 2) * 1.0
    prev_scores = 2
    while np.abs(scores - prev_scores).max() >= 1e-9:
        joint = []
        for weights in (scores, 1 - scores):
            joint.append(np.full(len(rows), (weights.sum() + 1) / (len(rows) + 2)))
            for observed, possible in zip(levels.T, [(0, 1, 2)] * 3 + [(0, 2)]):
                for value in possible:
                    total = weights[observed >= 0].sum() + len(possible)
                    joint[-1][observed == value] *= (
                        weights[observed == value].sum() + 1
                    ) / total
        prev_scores = scores
        scores = joint[0] / sum(joint)
    return dict(zip((row[:2] for row in rows), scores))


def test_single_em_step_matches_hand_computed_values():
    levels = np.array([[2, 1], [0, -1], [1, 0]])
    counts = np.array([4, 10, 2])
    scores = np.array([1, 0, 0.5])
    mixture = fellegi_sunter.estimate_mixture_params(
        FIELDS, levels, counts * scores, counts * (1 - scores)
    )
    fuzzy_probs = AgreementLevelProbabilities(
        "a", (1 / 8, 2 / 8, 5 / 8), (11 / 14, 2 / 14, 1 / 14)
    )
    assert mixture == MixtureModel(
        6 / 18,
        (fuzzy_probs, AgreementLevelProbabilities("b", (2 / 7, 5 / 7), (2 / 3, 1 / 3))),
    )
    assert fellegi_sunter.compute_posterior(mixture, levels)[1] == pytest.approx(
        1 / (1 + 2 * 8 * 11 / 14)
    )


def test_fit_mixture_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(fellegi_sunter, "MAX_ITERATIONS", 2)
    with pytest.raises(NotConvergedError):
        fellegi_sunter.fit_mixture(
            FIELDS, np.array([[2, 1], [0, 0], [1, 1]]), np.array([4, 9, 2])
        )


def test_matcher_scores_equal_reference_posteriors(spark, odd):
    records_df = load_records(spark, odd.path)
    settings = fellegi_sunter.estimate_settings(
        records_df, DECLARED_LISTING_FIELDS, LISTING_RULES
    )
    scored = (
        score_candidates(records_df, settings).select("id_a", "id_b", "score").collect()
    )
    assert {row[:2]: row.score for row in scored} == pytest.approx(
        reference_scores(odd), abs=1e-8
    )


def test_cli_parses_blocking_rules():
    path_args = ["--csv-path", "a", "--settings-dir", "b", "--output-dir", "c"]
    argv = [
        "deduplicate_unlabelled_csv",
        *path_args,
        "--rules",
        "zip.whole+name.prefix:12",
    ]
    [rule] = cli.build_parser().parse_args(argv).rules
    assert (rule.name, [part.size for part in rule.parts]) == (
        "name.prefix+zip.whole",
        [12, None],
    )
