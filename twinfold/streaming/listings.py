"""Streaming jobs for raw listings, which may contain duplicate ids and arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinfold.functions.pairs import ordered_pair
from twinfold.operators import incremental
from twinfold.operators.blocking import with_keys
from twinfold.operators.clustering import MATCH_THRESHOLD
from twinfold.operators.frames import explode_non_null
from twinfold.operators.pairing import pairs_across_tables, pairs_within_blocks
from twinfold.operators.records import clean_fields, get_latest_row_per_key
from twinfold.operators.skew import look_up, split_by_hashes
from twinfold.session import materialize, materialize_with_count
from twinfold.settings import Settings
from twinfold.sources.store import Append, Change, TableStore
from twinfold.streaming.batches import start_store_stream

SEEN_KEYS = "seen_keys"
KEYS_BY_ID = "seen_keys_by_id"
EMITTED_PAIRS = "emitted_pairs"


def maintain_candidate_pairs(
    listings: DataFrame,
    store: TableStore,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each pair of ids to ``emitted_pairs`` once, when they first share a block key.

    ``seen_keys`` retains the block keys from every row of an id, so pairs are never retracted.
    The stored keys also identify previously emitted pairs, so the output table is never read.
    """

    def build_changes(new_keys: DataFrame) -> dict[str, Change]:
        candidates = pairs_within_blocks(new_keys, ["block_key"])
        if store.exists(SEEN_KEYS):
            seen_keys = store.read_matching(SEEN_KEYS, new_keys.select("block_key"))
            candidates = candidates.unionByName(
                pairs_across_tables(new_keys, seen_keys, ["block_key"])
            )
            new_pairs = _filter_new_pairs(candidates, new_keys.select("id"), store)
        else:
            new_pairs = candidates.select("id_a", "id_b").distinct()
        return {
            SEEN_KEYS: Append(new_keys, partition_by="block_key"),
            KEYS_BY_ID: Append(new_keys, partition_by="id"),
            EMITTED_PAIRS: Append(new_pairs),
        }

    keyed_df = with_keys(
        clean_fields(listings, settings.fields), settings.rules, settings.scoped
    )
    new_keys = (
        explode_non_null(keyed_df, "keys", "block_key")
        .select("id", "block_key")
        .dropDuplicates()
    )
    return start_store_stream(
        new_keys, store, EMITTED_PAIRS, build_changes, interval=interval
    )


def maintain_clusters(
    listings: DataFrame,
    store: TableStore,
    settings: Settings,
    order: str = "row_no",
    threshold: float = MATCH_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the stored clusters from a stream of listings.

    The result matches a full recompute over the latest row per id, as determined by ``order``.
    """

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        latest_df = materialize(
            clean_fields(get_latest_row_per_key(batch_df, "id", order), settings.fields)
        )
        if not store.exists(incremental.CLUSTERS_TABLE):
            return incremental.initialize_clusters(latest_df, settings, threshold)
        newer_df = incremental.filter_newer_records(
            latest_df, store, incremental.PROFILED_RECORDS_TABLE, order
        )
        return incremental.update_clusters(
            store, materialize(newer_df), settings, threshold
        )

    stream_df = listings.select("id", order, *settings.fields)
    return start_store_stream(
        stream_df, store, incremental.CLUSTERS_TABLE, build_changes, interval=interval
    )


def _filter_new_pairs(
    candidates: DataFrame, batch_ids: DataFrame, store: TableStore
) -> DataFrame:
    """Return the distinct candidate pairs that have not already been emitted.

    Every ``id_a`` in ``candidates`` must be in ``batch_ids``. An id seen for the first time has
    no earlier pairs, so only pairs from previously seen ids are checked against the stored keys.
    """
    seen_hashes = store.read_matching(KEYS_BY_ID, batch_ids).selectExpr(
        "xxhash64(id) AS _id"
    )
    pairs = candidates.select(
        *ordered_pair("id_a", "id_b"), F.expr("id_a < id_b AS _in_order")
    )
    pairs = materialize(
        pairs.groupBy("id_a", "id_b").agg(F.expr("any(_in_order) AS _in_order"))
    )
    incoming_id_hash = F.expr("xxhash64(if(_in_order, id_a, id_b))")
    pairs_to_check, new_pairs = split_by_hashes(
        pairs, incoming_id_hash, *materialize_with_count(seen_hashes.distinct())
    )
    confirmed_new_pairs = _without_a_shared_key(
        materialize(pairs_to_check.select("id_a", "id_b")), store
    )
    return new_pairs.select("id_a", "id_b").unionByName(confirmed_new_pairs)


def _without_a_shared_key(pairs: DataFrame, store: TableStore) -> DataFrame:
    ids = pairs.selectExpr("explode(array(id_a, id_b)) AS id")
    seen_keys = materialize(store.read_matching(KEYS_BY_ID, ids))
    keys_a, keys_b = (
        seen_keys.withColumnRenamed("id", id_col) for id_col in ("id_a", "id_b")
    )
    shared_key_pairs = look_up(pairs, keys_a, ["id_a"], "inner").join(
        keys_b, ["id_b", "block_key"], "semi"
    )
    return pairs.join(shared_key_pairs, ["id_a", "id_b"], "left_anti")
