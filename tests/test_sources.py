"""Round-trip tests for CSV, JSON, settings and stored tables. Malformed files are synthetic."""

from __future__ import annotations

import json
import re
from types import SimpleNamespace

import pytest

from tests.helpers import bag
from twinfold.functions.block_rules import custom_rule
from twinfold.operators.frames import create_local_df
from twinfold.plans.presets import LEARNABLE_RULES, LISTING_SETTINGS
from twinfold.session import materialize, ensure_shared_dir
from twinfold.settings import Settings, load_settings, save_settings, update_settings
from twinfold.sources import store as stores
from twinfold.sources.files import VersionedDocument
from twinfold.sources.json_files import read_json_columns, read_json_records
from twinfold.sources.store import Append, Replace, TableStore, Upsert

TEXTS = [
    'a "b", c',
    '""',
    '"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    " 00601 ",
    " ",
]
TEXTS += ["#1", "é😀", "a,\0b"]
NUMBERED_TEXTS = [*enumerate(TEXTS), (98, None)]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), max_parts=3)


def test_reads_column_and_record_oriented_json(spark, tmp_path):
    rows = [(7, "á😀"), (0, None), (3, "")]
    by_column = {"id": {"0": 7, "1": 0, "2": 3}, "name": {"2": "", "0": "á😀"}}
    (tmp_path / "columns.json").write_text(json.dumps(by_column))
    by_record = [{"id": record_id, "name": name} for record_id, name in rows]
    (tmp_path / "records.json").write_text(json.dumps(by_record, indent=1))
    schema = "id bigint, name string"
    assert bag(read_json_columns(spark, str(tmp_path / "columns.json"), schema)) == bag(
        rows
    )
    assert bag(read_json_records(spark, str(tmp_path / "records.json"), schema)) == bag(
        rows
    )


def test_load_settings_returns_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_settings(spark, str(tmp_path))
    for settings in (LISTING_SETTINGS, Settings(LEARNABLE_RULES, scoped=True)):
        save_settings(spark, str(tmp_path), settings)
        assert load_settings(spark, str(tmp_path)) == settings
    with pytest.raises(ValueError, match="cannot be saved"):
        save_settings(
            spark, str(tmp_path), Settings((custom_rule("mine", ["zip"], list),))
        )


def test_update_settings_preserves_other_fields(spark, tmp_path):
    update_settings(spark, str(tmp_path), Settings(), rules=LISTING_SETTINGS.rules)
    update_settings(spark, str(tmp_path), Settings(), matcher=LISTING_SETTINGS.matcher)
    assert load_settings(spark, str(tmp_path)) == LISTING_SETTINGS


@pytest.mark.parametrize("rows_per_partition", [1, 1000])
def test_commits_accumulate_across_compactions(
    spark, store, monkeypatch, rows_per_partition
):
    monkeypatch.setattr(stores, "ROWS_PER_PARTITION", rows_per_partition)

    def make_df(*rows):
        return create_local_df(spark, rows, "id int, value string")

    steps = [
        (Upsert(make_df((1, "a"), (2, "b")), ["id"]), {1: "a", 2: "b"}),
        (Upsert(make_df((2, None), (3, "c")), ["id"]), {1: "a", 2: None, 3: "c"}),
        (
            Upsert(make_df((2, "d")), ["id"], removed=make_df((1, ""), (2, ""))),
            {2: "d", 3: "c"},
        ),
        (Append(make_df((1, "e"))), {1: "e", 2: "d", 3: "c"}),
        (
            Upsert(make_df((3, "f")).select("value", "id"), ["id"]),
            {1: "e", 2: "d", 3: "f"},
        ),
        (Replace(make_df()), {}),
    ]
    snapshots = []
    for change, _ in steps:
        store.commit({"table": change})
        snapshots.append(store.read("table"))
    assert list(map(bag, snapshots)) == [bag(expected.items()) for _, expected in steps]


def test_small_upserts_do_not_rewrite_large_table(spark, store):
    store.commit({"table": Replace(spark.range(50_000))})
    base_files = set(store.read("table").inputFiles())
    for n in range(6):
        added_df = spark.range(-n - 1, -n)
        removed_df = spark.range(n, n + 1)
        store.commit({"table": Upsert(added_df, ["id"], removed_df)})
    assert base_files < set(store.read("table").inputFiles())
    assert bag(store.read("table")) == bag(
        [n] for n in [*range(-6, 0), *range(6, 50_000)]
    )


def test_read_matching_prunes_partitions(spark, store, monkeypatch, capsys):
    monkeypatch.setattr(stores, "ROWS_PER_PARTITION", 10)
    store.create(
        "table", spark.range(160).selectExpr("'old' AS value", "id"), partition_by="id"
    )
    updates_df = spark.range(30).selectExpr("'new' AS value", "id")
    store.commit({"table": Upsert(updates_df, ["id"], removed=spark.range(20, 60))})
    keys_df = create_local_df(spark, zip([7, 7, 40, 99, 500, None]), "id int")
    assert bag(store.read_matching("table", keys_df)) == bag([("new", 7), ("old", 99)])
    assert store.read_matching("table", keys_df.limit(0)).isEmpty()
    assert store.read_matching("table", updates_df.select("value")).count() == 30

    store.read_matching("table", spark.range(99, 100)).explain("formatted")
    plan = capsys.readouterr().out
    partition_filters = re.findall(
        r"PartitionFilters: .*\(_partition#\d+ = \d+\)", plan
    )
    assert len(partition_filters) == plan.count("Location:") >= 4
    with pytest.raises(ValueError, match="must include id"):
        store.commit({"other": Replace(updates_df, partition_by="id")})
        store.commit({"other": Upsert(updates_df, ["value"])})


def test_replaced_directories_are_reported_but_not_deleted(spark, store):
    old_df = store.replace("table", spark.range(1))
    store.replace("table", spark.range(2))
    [stale_dir] = store.unlisted_folders("table")
    assert all(stale_dir.rpartition("/")[2] in file for file in old_df.inputFiles())
    assert old_df.count() == 1


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    store.commit({"one": Replace(spark.range(1)), "two": Replace(spark.range(1))})
    bad_df = spark.range(3).selectExpr("if(id = 2, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            {"one": Replace(spark.range(5)), "two": Append(bad_df)}, progress={"job": 1}
        )
    with pytest.raises(ValueError, match="do not have its columns"):
        store.commit({"one": Append(spark.range(1).toDF("other"))})
    assert store.read("one").count() == store.read("two").count() == 1
    assert store.progress("job") is None


def test_versioned_document_rejects_conflicting_write(spark, tmp_path):
    first, second = (VersionedDocument(spark, str(tmp_path)) for _ in range(2))
    first.write({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        second.write({"by": "second"}, after=0)
    assert second.read() == (1, {"by": "first"})


def test_checkpoint_can_be_joined_to_its_source(spark):
    source_df = spark.sql("SELECT explode(array(1, 2)) AS n")
    assert bag(source_df.join(materialize(source_df), "n")) == bag([(1,), (2,)])


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
