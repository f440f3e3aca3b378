"""Incrementally update stored records, pairs and clusters as records are inserted or updated.

Each function returns changes for a single ``TableStore.commit``, so its tables update atomically.
Only the data affected by a batch is read, keyed, compared and written: every stored table is
partitioned by its lookup column, and inverted indexes map keys, values and entities to ids.
Incoming records are read more than once, so materialize them. An update is rejected if its
settings or threshold differ from those used to build the tables.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.functions.pairs import ordered_pair
from twinfold.functions.quoting import identifier
from twinfold.operators.blocking import with_keys
from twinfold.operators.clustering import (
    MATCH_THRESHOLD,
    cluster_from_links,
    link_records,
)
from twinfold.operators.copies import (
    PROFILE_PAIR_CONDITION,
    select_representatives,
    with_profiles,
)
from twinfold.operators.frames import create_local_df
from twinfold.operators.matching import (
    PROFILE_SCORE_COLUMNS,
    prepare_for_matching,
    with_score,
)
from twinfold.operators.pairing import (
    PairPrefilter,
    look_up_by_keys,
    pairs_sharing_keys,
)
from twinfold.operators.segment_index import build_segment_prefilter
from twinfold.operators.skew import prepare_key_set, sparse_left_join
from twinfold.session import materialize, materialize_with_count
from twinfold.settings import Settings
from twinfold.sources.store import Change, Replace, TableStore, Upsert

RECORDS_TABLE = "records"
RECORD_KEYS_TABLE = "record_keys"
CANDIDATE_PAIRS_TABLE = "candidate_pairs"
PROFILED_RECORDS_TABLE = "profiled_records"
LINKS_TABLE = "links"
CLUSTERS_TABLE = "clusters"

_PAIR_COLUMNS = ["id_a", "id_b"]
_PROFILE_COLUMNS = ["id", "profile_id", "copies"]
_CLUSTER_COLUMNS = ["id", "entity_id", "cluster_size"]


class SettingsMismatchError(ValueError):
    """Raised when an update's settings differ from those used to build the stored tables."""


class _Index(NamedTuple):
    """An index stored in ``table`` that maps each number in the SQL array ``terms`` to row ids."""

    table: str
    terms: str

    def entries(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(f"explode(array_distinct({self.terms})) AS term", "id")

    def built(self, df: DataFrame) -> dict[str, Change]:
        return {self.table: Replace(self.entries(df), partition_by="term")}

    def updated(self, df: DataFrame, previous: DataFrame) -> dict[str, Change]:
        return {
            self.table: Upsert(self.entries(df), ["term", "id"], self.entries(previous))
        }

    def sharing(self, store: TableStore, df: DataFrame) -> DataFrame:
        """Return the stored index entries that share a term with ``df``."""
        return store.read_matching(self.table, self.entries(df).select("term"))


_KEY_HASHES_SQL = "transform(keys, key -> xxhash64(key))"
_RECORDS_BY_KEY = _Index("records_by_key", _KEY_HASHES_SQL)
_PROFILES_BY_KEY = _Index("profiles_by_key", _KEY_HASHES_SQL)
_RECORDS_BY_ENTITY = _Index("records_by_entity", "array(entity_id)")


def _records_by_values_index(fields: Sequence[str]) -> _Index:
    return _Index(
        "records_by_values", f"array(xxhash64({', '.join(map(identifier, fields))}))"
    )


def with_upsert_outcome(
    incoming: DataFrame, store: TableStore, table: str, fields: Sequence[str]
) -> DataFrame:
    """Mark each incoming record ``inserted``, ``updated`` or ``unchanged`` based on ``fields``."""
    return _classify_changes(
        incoming, store.read_matching(table, incoming.select("id")), fields
    )


def filter_newer_records(
    incoming: DataFrame, store: TableStore, table: str, order: str
) -> DataFrame:
    """Return the incoming records whose id is new or whose ``order`` exceeds the stored value."""
    joined = _with_stored_value(
        incoming, store.read_matching(table, incoming.select("id")), order
    )
    return joined.filter(f"_stored IS NULL OR {order} > _stored").drop("_stored")


def initialize_pairs(records: DataFrame, settings: Settings) -> dict[str, Change]:
    """Build the initial tables for ``update_pairs``: blocking keys and candidate pairs."""
    keyed = materialize(
        with_keys(records, settings.rules, settings.scoped).select("id", "keys")
    )
    pairs = pairs_sharing_keys(keyed).select(*_PAIR_COLUMNS)
    return {
        RECORD_KEYS_TABLE: Replace(keyed, partition_by="id"),
        CANDIDATE_PAIRS_TABLE: Replace(pairs),
        **_RECORDS_BY_KEY.built(keyed),
        **_build_settings_change(
            records.sparkSession, RECORD_KEYS_TABLE, replace(settings, matcher=None)
        ),
    }


def update_pairs(
    store: TableStore, incoming: DataFrame, settings: Settings
) -> tuple[dict[str, Change], DataFrame]:
    """Return the table changes for a batch, and the pairs ``added`` and ``removed``.

    ``incoming`` must have one record per id. A record's previous pairs are derived from its
    previous keys, so the stored pairs are not read. Records carry both their old and new keys
    through the join, which identifies added and removed pairs without shuffling any pairs.
    """
    _check_settings(store, RECORD_KEYS_TABLE, replace(settings, matcher=None))
    keyed = with_keys(incoming, settings.rules, settings.scoped).select("id", "keys")
    stored = store.read_matching(RECORD_KEYS_TABLE, incoming.select("id"))
    versions = keyed.join(stored.toDF("id", "former"), "id", "left")
    versions = materialize(versions.filter("keys IS DISTINCT FROM former"))
    changed = versions.select("id", "keys")
    previous = versions.filter("former IS NOT NULL").selectExpr("id", "former AS keys")
    candidate_ids = _RECORDS_BY_KEY.sharing(store, changed.union(previous)).select("id")
    unchanged_ids = candidate_ids.join(
        prepare_key_set(changed.select("id")), "id", "left_anti"
    )
    unchanged = _read_by_id(store, RECORD_KEYS_TABLE, unchanged_ids).selectExpr(
        "*", "keys AS other_keys"
    )

    def diff_pairs(keys_col: str, other_keys_col: str, outcome: str) -> DataFrame:
        probes = versions.selectExpr(
            "id", f"{keys_col} AS keys", f"{other_keys_col} AS other_keys"
        )
        return (
            _find_affected_pairs(probes, unchanged, "id_a < id_b")
            .filter("arrays_overlap(other_keys_a, other_keys_b) IS NOT TRUE")
            .select(*ordered_pair(*_PAIR_COLUMNS), F.lit(outcome).alias("outcome"))
        )

    pair_diff = materialize(
        diff_pairs("keys", "former", "added").union(
            diff_pairs("former", "keys", "removed")
        )
    )
    added, removed = (
        pair_diff.filter(f"outcome = '{outcome}'") for outcome in ("added", "removed")
    )
    changes = {
        RECORD_KEYS_TABLE: Upsert(changed, ["id"]),
        CANDIDATE_PAIRS_TABLE: Upsert(
            added.select(*_PAIR_COLUMNS), _PAIR_COLUMNS, removed
        ),
        **_RECORDS_BY_KEY.updated(changed, previous),
    }
    return changes, pair_diff


def initialize_clusters(
    records: DataFrame, settings: Settings, threshold: float = MATCH_THRESHOLD
) -> dict[str, Change]:
    """Build the initial tables for ``update_clusters``: keyed records, links and clusters."""
    profiled, links = link_records(records, settings, threshold)
    keyed = materialize(prepare_for_matching(profiled, settings))
    clusters = materialize(
        cluster_from_links(profiled, links).select(*_CLUSTER_COLUMNS)
    )
    return {
        PROFILED_RECORDS_TABLE: Replace(keyed, partition_by="id"),
        LINKS_TABLE: Replace(links, partition_by="id_a"),
        CLUSTERS_TABLE: Replace(clusters, partition_by="id"),
        **_records_by_values_index(settings.fields).built(keyed),
        **_PROFILES_BY_KEY.built(select_representatives(keyed)),
        **_RECORDS_BY_ENTITY.built(clusters),
        **_build_settings_change(
            records.sparkSession, CLUSTERS_TABLE, settings, threshold
        ),
    }


def update_clusters(
    store: TableStore,
    incoming: DataFrame,
    settings: Settings,
    threshold: float = MATCH_THRESHOLD,
) -> dict[str, Change]:
    """Return the table changes that produce the same clusters as a full recomputation.

    ``incoming`` must have one record per id. Profiles that gain or lose a record are relinked.
    Clusters that gain or lose a link are then recomputed, which can split or merge them.
    """
    _check_settings(store, CLUSTERS_TABLE, settings, threshold)
    stored = _read_by_id(store, PROFILED_RECORDS_TABLE, incoming)
    input_cols = [
        identifier(name) for name in stored.columns if name in incoming.columns
    ]
    changed, n_changed = materialize_with_count(
        _filter_changed_records(incoming.select(*input_cols), stored)
    )
    if not n_changed:
        return {}

    changed_ids = prepare_key_set(changed.select("id"))
    values_index = _records_by_values_index(settings.fields)
    versions = (
        stored.join(changed_ids, "id", "left_semi")
        .select(*input_cols)
        .unionByName(changed)
    )
    previous = _read_by_id(
        store, PROFILED_RECORDS_TABLE, values_index.sharing(store, versions)
    )
    duplicates = previous.join(changed_ids, "id", "left_anti").select(*input_cols)
    profiled = with_profiles(
        materialize(duplicates.unionByName(changed)), settings.fields
    )
    reprofiled = materialize(prepare_for_matching(profiled, settings))
    reprofiled_ids = prepare_key_set(reprofiled.select("id"))
    probes = select_representatives(reprofiled)

    def read_unchanged(df: DataFrame, *columns: str) -> DataFrame:
        ids = df.select("id").join(reprofiled_ids, "id", "left_anti")
        return materialize(
            store.read_matching(PROFILED_RECORDS_TABLE, ids).select(*columns)
        )

    unchanged = select_representatives(
        read_unchanged(_PROFILES_BY_KEY.sharing(store, probes), "*")
    )
    prefilter = build_segment_prefilter(settings.matcher, threshold)
    pairs = _find_affected_pairs(probes, unchanged, PROFILE_PAIR_CONDITION, prefilter)
    scored = with_score(pairs, settings.matcher, threshold)
    new_links = materialize(scored.select(*PROFILE_SCORE_COLUMNS))

    endpoints = store.read_matching(
        CLUSTERS_TABLE, reprofiled.select("id").union(new_links.select("id_b"))
    )
    members = materialize(
        _RECORDS_BY_ENTITY.sharing(store, endpoints).toDF("entity_id", "id")
    )
    old_links = store.read_matching(LINKS_TABLE, members.selectExpr("id AS id_a"))
    old_links = materialize(_with_touched_flag(old_links, previous))
    unchanged_links = old_links.filter("NOT touched").select(*PROFILE_SCORE_COLUMNS)
    affected = read_unchanged(members, *_PROFILE_COLUMNS).union(
        reprofiled.select(*_PROFILE_COLUMNS)
    )
    reclustered = cluster_from_links(
        affected, materialize(unchanged_links.unionByName(new_links))
    )
    reclustered = materialize(reclustered.select(*_CLUSTER_COLUMNS))
    return {
        PROFILED_RECORDS_TABLE: Upsert(reprofiled, ["id"]),
        LINKS_TABLE: Upsert(
            new_links, _PAIR_COLUMNS, removed=old_links.filter("touched")
        ),
        CLUSTERS_TABLE: Upsert(reclustered, ["id"]),
        **values_index.updated(reprofiled, previous),
        **_PROFILES_BY_KEY.updated(probes, select_representatives(previous)),
        **_RECORDS_BY_ENTITY.updated(reclustered, members),
    }


def _serialize_settings(settings: Settings, threshold: float | None) -> str:
    return json.dumps(
        [asdict(settings), threshold], default=lambda func: func.__qualname__
    )


def _build_settings_change(
    spark: SparkSession, table: str, settings: Settings, threshold: float | None = None
) -> dict[str, Change]:
    settings_df = create_local_df(
        spark, [[_serialize_settings(settings, threshold)]], "settings string"
    )
    return {f"settings_of_{table}": Replace(settings_df)}


def _check_settings(
    store: TableStore, table: str, settings: Settings, threshold: float | None = None
) -> None:
    [(stored_settings,)] = store.read(f"settings_of_{table}").collect()
    if stored_settings != _serialize_settings(settings, threshold):
        raise SettingsMismatchError(
            f"{table!r} in {store.root} was made with {stored_settings}."
        )


def _read_by_id(store: TableStore, table: str, df: DataFrame) -> DataFrame:
    return materialize(store.read_matching(table, df.select("id")))


def _with_stored_value(
    incoming: DataFrame, stored: DataFrame, value_sql: str
) -> DataFrame:
    """Add ``_stored``: ``value_sql`` evaluated on the stored record with the same id."""
    return sparse_left_join(
        incoming, stored.selectExpr("id", f"{value_sql} AS _stored"), "id"
    )


def _classify_changes(
    incoming: DataFrame, stored: DataFrame, fields: Sequence[str]
) -> DataFrame:
    values_sql = f"struct({', '.join(map(identifier, fields))})"
    outcome_sql = (
        "CASE WHEN _stored IS NULL THEN 'inserted' "
        f"WHEN _stored = {values_sql} THEN 'unchanged' ELSE 'updated' END"
    )
    joined = _with_stored_value(incoming, stored, values_sql)
    return joined.withColumn("outcome", F.expr(outcome_sql)).drop("_stored")


def _filter_changed_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    classified = _classify_changes(incoming, stored, incoming.columns)
    return classified.filter("outcome <> 'unchanged'").drop("outcome")


def _find_affected_pairs(
    changed: DataFrame,
    unchanged: DataFrame,
    self_join_condition: str,
    prefilter: PairPrefilter | None = None,
) -> DataFrame:
    """Return each candidate pair with at least one changed record, exactly once."""
    self_pairs = pairs_sharing_keys(changed, self_join_condition, sieve=prefilter)
    return self_pairs.unionByName(look_up_by_keys(changed, unchanged, sieve=prefilter))


def _with_touched_flag(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``touched``: whether either id of a pair appears in ``records``."""
    ids = prepare_key_set(records.select("id"))
    for id_col in _PAIR_COLUMNS:
        pairs = pairs.join(
            ids.toDF(f"_{id_col}"), F.expr(f"{id_col} = _{id_col}"), "left"
        )
    return pairs.selectExpr(
        "* EXCEPT (_id_a, _id_b)", "isnotnull(nvl(_id_a, _id_b)) AS touched"
    )
