"""Tests for labelling, training and deduplication on user-defined fields. All data is synthetic."""

from __future__ import annotations

import os
import random
import string

import pytest

from tests.helpers import bag, read_csv_folder, write_csv_file
from twinfold import cli
from twinfold.settings import Field, load_settings

LABEL_SCHEMA = "id_a bigint, id_b bigint, is_match boolean"
HEADER = ["No.", "Full name", "Score"]


def generate_duplicate_people(n_people):
    """Generate two rows per person (IDs 2n and 2n + 1), appending a letter to the second name."""
    rng = random.Random(0)
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(n_people)
    ]
    return [
        (2 * n + i, name + "x" * i, n % 8)
        for n, name in enumerate(names)
        for i in (0, 1)
    ]


def test_cli_deduplicates_csv_end_to_end(spark, tmp_path):
    csv_path = write_csv_file(
        tmp_path / "people.csv", HEADER, generate_duplicate_people(30)
    )
    input_args = ["--csv-path", csv_path, "--id-header", "No.", "--no-multi-line"]
    field_args = ["--fields", "Full name:required", "Score:exact"]
    training_args = ["--training-dir", f"{tmp_path}/training"]
    proposed_pairs = []
    for session in (1, 2):
        options = ["--output-dir", f"{tmp_path}/questions", "--n-questions", "60"]
        cli.main(
            ["propose_questions", *input_args, *field_args, *training_args, *options],
            spark,
        )
        questions = read_csv_folder(f"{tmp_path}/questions/run-0000{session}")
        assert {"Full name (a)", "Score (b)"} < set(questions[0])
        for row in questions:
            proposed_pairs.append((int(row["id_a"]), int(row["id_b"])))
            row["answer"] = (
                "ny"[proposed_pairs[-1][0] // 2 == proposed_pairs[-1][1] // 2]
                if len(proposed_pairs) % 9
                else "u"
            )
        answered_rows = [row.values() for row in questions]
        answers_path = write_csv_file(
            tmp_path / "answered.csv", list(questions[0]), answered_rows
        )
        cli.main(["import_answers", "--csv-path", answers_path, *training_args], spark)
    assert len(set(proposed_pairs)) == 120

    dir_args = [
        "--settings-dir",
        f"{tmp_path}/settings",
        "--output-dir",
        f"{tmp_path}/out",
    ]
    cli.main(
        [
            "train_and_deduplicate_csv",
            *input_args,
            *field_args,
            *training_args,
            *dir_args,
        ],
        spark,
    )
    expected_fields = Field("Full name", may_be_missing=False), Field("Score", "exact")
    assert load_settings(spark, f"{tmp_path}/settings").declared == expected_fields
    cli.main(["deduplicate_csv", *input_args, *dir_args], spark)
    for run in (1, 2):
        output_rows = read_csv_folder(f"{tmp_path}/out/run-0000{run}")
        clusters = bag((int(row["No."]), int(row["Cluster ID"])) for row in output_rows)
        assert clusters == bag((n, n // 2) for n in range(60))
    with pytest.raises(ValueError, match="learned for other fields"):
        cli.main(
            ["deduplicate_csv", *input_args, *dir_args, "--fields", "Score"], spark
        )
