"""Tests for the file-based jobs and the CLI. All site data is synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.helpers import bag, f1_score, read_csv_folder, write_csv_file
from twinfold import cli
from twinfold.functions.block_rules import KeyPart, conjunction
from twinfold.plans import (
    bibliography,
    bibliography_sql,
    words,
)
from twinfold.settings import Settings, save_settings
from twinfold.sources.tables import LOOKUPS, read_table

HEADER = ["Id", "Site name", "Address", "Zip", "Phone", "Extra. notes"]
SITES = [
    ("7", "Superseded Name", "9 Old Rd", "99999", "", "first"),
    (" 3", ' "Oak Hill" ', "1 Main St", "00601", "555-0100", "two\r\nlines"),
    ("5", "Sunny Days", "3 Lake Ave", "", "", ""),
    ("007", "OAK HÏLL", "1 Main St", "00601", "555-0100", "last"),
]


@pytest.fixture
def sites(tmp_path):
    return write_csv_file(tmp_path / "sites.csv", HEADER, SITES)


@pytest.fixture
def export(odd, tmp_path):
    """Export the bibliography tables as CSV and JSON files and return their directory."""
    publications = odd.table("publications")
    rows = [tuple(row.values()) for row in publications.to_pylist()]
    for shard in range(3):
        write_csv_file(
            tmp_path / f"publications-{shard}.csv",
            publications.column_names,
            rows[shard::3],
        )
    for name in LOOKUPS:
        orient = "columns" if name == "ptype" else "records"
        odd.table(name).to_pandas().to_json(tmp_path / f"{name}.json", orient=orient)
    for name in ("train", "validation", "test"):
        header = ["key1", "key2", "label"][: 3 if name == "train" else 2]
        pair_list = odd.duck.sql(f"FROM publication_pairs WHERE list_name = '{name}'")
        pairs = pair_list.select(*header).fetchall()
        write_csv_file(tmp_path / f"{name}.csv", header, pairs)
    return tmp_path


def test_import_loads_all_shards_or_fails_on_malformed_shard(spark, odd, export):
    publications = odd.table("publications")
    expected = [
        [None if v == "" else v for v in row.values()]
        for row in publications.to_pylist()
    ]
    dirs = str(export), str(export / "store")
    assert bag(bibliography.import_publications(spark, *dirs)) == bag(expected)
    columns = publications.column_names
    for header, row in [(columns[::-1], [""] * 14), (columns, ["text"] * 14)]:
        write_csv_file(export / "publications-9.csv", header, [row])
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
            bibliography.import_publications(spark, *dirs)


def test_classify_listed_pairs(spark, odd, export):
    rows = bibliography.classify_listed_pairs(
        spark, str(export), str(export / "out")
    ).collect()
    assert (
        len({row.pair_no for row in rows})
        == len(rows)
        == len(odd.table("publication_pairs"))
    )
    scores = {(row.key1, row.key2): row.score for row in rows}
    assert [
        scores[None, "odd/é"],
        scores["odd", "odd/é"],
        scores["odd/é", "odd/é"],
    ] == [0, 0, 1]
    assert all(scores.get((row.key2, row.key1), row.score) == row.score for row in rows)
    train_pairs = odd.query(
        f"""SELECT label, key1, key2, title_sim > 0.75 FROM publication_pairs
            JOIN ({bibliography_sql.PAIR_STATUSES}) USING (pair_no, list_name)
            JOIN ({bibliography_sql.PUBLICATION_PAIR_FEATURES}) USING (pair_no)
            WHERE list_name = 'train' AND status = 'ok'"""
    )
    baseline_f1 = f1_score(
        (label, is_similar) for label, _, _, is_similar in train_pairs
    )
    assert (
        f1_score((label, scores[a, b] > 0.5) for label, a, b, _ in train_pairs)
        > baseline_f1
    )
    for name in ("validation", "test"):
        output_rows = read_csv_folder(f"{export}/out/run-00001/list_name={name}")
        assert len(output_rows) == sum(row.list_name == name for row in rows)


def test_cli_passes_options_to_job(spark, small, tmp_path):
    options = [
        "--data-dir",
        small.path,
        "--limit",
        "3",
        "--save-to",
        str(tmp_path / "top"),
    ]
    cli.main(["top_words_json", *options], spark)
    [row] = pq.read_table(tmp_path / "top").to_pylist()
    assert len(json.loads(row["response"])["word_counts"]) == 3


def test_cli_loads_saved_settings(spark, small, tmp_path):
    save_settings(
        spark, str(tmp_path), Settings((conjunction(KeyPart("zip", "digits")),), True)
    )
    options = ["--data-dir", small.path, "--settings", str(tmp_path)]
    cli.main(
        ["blocking_quality", *options, "--save-to", str(tmp_path / "rated")], spark
    )
    first, second = pq.read_table(tmp_path / "rated").to_pylist()
    assert {first.pop("rule_name"), second.pop("rule_name")} == {"zip.digits", "all"}
    assert first == second


def test_import_export_with_custom_file_and_key_names(spark, odd, export):
    (export / "test.csv").rename(export / "hidden.csv")
    for name, key in [("pbooktitle", "pbooktitle_id"), ("pjournal", "number")]:
        renamed = odd.table(name).rename_columns([key, "name"]).to_pandas()
        renamed.to_json(export / f"{name}.json", orient="records")
    store_dir = str(export / "store")
    command = ["import_export", "--input-dir", str(export), "--store-dir", store_dir]
    with pytest.raises(FileNotFoundError, match="test.csv"):
        cli.main(command, spark)
    command += ["--shard-pattern", "*.csv", "--pair-lists", "test=hidden.csv"]
    with pytest.raises(Exception, match="pjournal.json has no id or pjournal_id"):
        cli.main(command, spark)
    cli.main(
        [*command, "--lookup-keys", "pjournal=number", "--save-to", f"{export}/report"],
        spark,
    )

    def compute_foreign_key_stats(column, targets):
        foreign_keys = [foreign_key for (foreign_key,) in column]
        used_keys = set(foreign_keys)
        keys = {key for key, _ in targets} - {None, ""}
        n_missing = sum(foreign_key in (None, "") for foreign_key in foreign_keys)
        n_resolved = sum(foreign_key in keys for foreign_key in foreign_keys)
        names = {name for key, name in targets if key in used_keys & keys} - {None, ""}
        n_unknown = len(foreign_keys) - n_missing - n_resolved
        return (
            len(foreign_keys),
            n_missing,
            n_unknown,
            n_resolved,
            len(names),
            len(keys - used_keys),
        )

    relationships = {
        ("publications", f"{name}_id"): ("publications", f"FROM {name}")
        for name in LOOKUPS
    } | {
        (name, key): (
            f"publication_pairs WHERE list_name = '{name}'",
            "SELECT pkey, ptitle FROM publications",
        )
        for name in ("train", "validation", "test")
        for key in ("key1", "key2")
    }
    assert bag(spark.read.parquet(f"{export}/report")) == bag(
        (
            *table_column,
            *compute_foreign_key_stats(
                odd.duck.sql(f"FROM {source}")[table_column[1]].fetchall(),
                odd.query(target_sql),
            ),
        )
        for table_column, (source, target_sql) in relationships.items()
    )
    data_dirs = store_dir, odd.path
    status_dfs = (
        bibliography.publication_pairs_validate(spark, data_dir)
        for data_dir in data_dirs
    )
    actual, expected = (
        bag(df.where("list_name = 'train'").select("status")) for df in status_dfs
    )
    assert actual == expected
