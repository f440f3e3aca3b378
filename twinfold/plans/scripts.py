"""Link listings written in non-Latin scripts to the existing listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.functions.romanisation import romanise
from twinfold.operators.clustering import MATCH_THRESHOLD
from twinfold.operators.frames import with_suffix
from twinfold.operators.matching import prepare_for_matching, with_score
from twinfold.operators.pair_counting import count_pairs_across_tables
from twinfold.operators.pairing import look_up_by_keys
from twinfold.operators.records import clean_fields, get_latest_row_per_key
from twinfold.operators.segment_index import build_segment_prefilter
from twinfold.operators.skew import look_up, prefilter_by_hashes
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS
from twinfold.session import materialize, materialize_with_count
from twinfold.settings import Settings
from twinfold.sources.store import open_store
from twinfold.sources.tables import read_table

SCRIPT_LINKS = "script_links"
_TRANSLITERATED_FIELDS_BY_SPELLING = {
    "as_written": (),
    "transliterated": ("site_name", "address"),
}


def transliteration_gain(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Compare linking ``script_listings`` to the listings with and without romanisation.

    For each spelling, report the number of candidate pairs, links and linked records, and evaluate
    the pairs whose latest label in ``script_labels`` is y or n. The romanised links are stored.
    Candidates are counted from block sizes, and large blocks are searched with a segment index.
    """
    latest_dfs = [
        materialize(
            get_latest_row_per_key(
                df.select("id", "row_no", *MATCH_FIELDS), "id", "row_no"
            )
        )
        for df in (
            read_table(spark, data_dir, name)
            for name in ("script_listings", "listings")
        )
    ]
    labels = materialize(
        read_table(spark, data_dir, "script_labels")
        .groupBy(F.col("script_id").alias("id_a"), F.col("listing_id").alias("id_b"))
        .agg(F.max_by("answer", "label_no").alias("answer"))
    )
    reports = []
    prefilter = build_segment_prefilter(settings.matcher, MATCH_THRESHOLD)
    for spelling, fields in _TRANSLITERATED_FIELDS_BY_SPELLING.items():
        input_dfs = (
            df.withColumns({name: romanise(name) for name in fields})
            for df in latest_dfs
        )
        incoming, existing = (
            materialize(prepare_for_matching(clean_fields(df), settings))
            for df in input_dfs
        )
        candidates = look_up_by_keys(incoming, existing, sieve=prefilter)
        links = with_score(candidates, settings.matcher, MATCH_THRESHOLD).selectExpr(
            "id_a AS script_id", "id_b AS listing_id", "score"
        )
        if fields:
            links = open_store(spark, store_dir).replace(SCRIPT_LINKS, links)
        metric_dfs = [
            count_pairs_across_tables(incoming, existing).toDF("n_candidates"),
            links.selectExpr(
                "count(*) AS n_links", "count(DISTINCT script_id) AS n_linked"
            ),
            _evaluate_against_labels(labels, incoming, existing, settings),
        ]
        reports += [
            df.select(F.lit(spelling).alias("spelling"), "*") for df in metric_dfs
        ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    return (
        combined.groupBy("spelling")
        .agg(*(F.max(name).alias(name) for name in combined.columns[1:]))
        .withColumn("pair_recall", F.try_divide("matches_linked", "n_matches"))
    )


def _evaluate_against_labels(
    labels: DataFrame, incoming: DataFrame, existing: DataFrame, settings: Settings
) -> DataFrame:
    def prefilter_labeled(records: DataFrame, suffix: str) -> DataFrame:
        id_hash = F.xxhash64(f"id{suffix}")
        hashes_and_count = materialize_with_count(
            labels.select(id_hash.alias("_named"))
        )
        return prefilter_by_hashes(
            with_suffix(records, suffix), id_hash, *hashes_and_count
        )

    pairs = look_up(labels, prefilter_labeled(incoming, "_a"), ["id_a"], "inner")
    pairs = look_up(
        materialize(pairs), prefilter_labeled(existing, "_b"), ["id_b"], "inner"
    )
    shares_block = "arrays_overlap(keys_a, keys_b)"
    is_linked = f"{shares_block} AND score > {MATCH_THRESHOLD}"
    return with_score(pairs, settings.matcher).selectExpr(
        "count_if(answer = 'y') AS n_matches",
        f"count_if(answer = 'y' AND {shares_block}) AS matches_blocked",
        f"count_if(answer = 'y' AND {is_linked}) AS matches_linked",
        f"count_if(answer = 'n' AND {is_linked}) AS non_matches_linked",
    )
