"""Jobs for deduplicating bibliography entries.

``data_dir`` is either a directory of Parquet tables or a store populated by ``import_export``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.operators import bibliography
from twinfold.operators.bibliography import TRAINING_LIST_NAME
from twinfold.operators.blocking import pairs_by_rule
from twinfold.operators.clustering import MATCH_THRESHOLD, cluster
from twinfold.operators.matching import (
    compare_listed_pairs,
    match_probability,
    with_feature_inputs,
    with_features,
)
from twinfold.operators.pairing import join_pair_records
from twinfold.operators.skew import with_group_totals
from twinfold.operators.training import (
    class_counts,
    fit_counted,
    fit_to_labels,
    fold_metrics,
    score_out_of_fold,
)
from twinfold.plans.presets import (
    PUBLICATION_FEATURES,
    PUBLICATION_RULES,
    PUBLICATION_SIMILARITIES,
)
from twinfold.session import materialize, materialize_with_metrics
from twinfold.settings import Settings
from twinfold.sources import bibliography_files as export
from twinfold.sources.csv_files import write_csv
from twinfold.sources.files import next_run_dir
from twinfold.sources.store import Replace, TableStore, open_store
from twinfold.sources.tables import LOOKUPS, read_table

USABLE_PAIRS = "usable_pairs"
REJECTED_PAIRS = "rejected_pairs"
FOLD_METRICS = "fold_metrics"
ENTRY_WORKS = "entry_works"

_TRAINING_FILTER = f"list_name = '{TRAINING_LIST_NAME}' AND status = 'ok'"


def import_publications(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    shard_pattern: str = export.SHARD_PATTERN,
    table: str = "publications",
    multi_line: bool = True,
) -> DataFrame:
    """Load the CSV shards of a bibliography export into a single typed table in the store."""
    shards = export.read_shards(spark, input_dir, shard_pattern, multi_line=multi_line)
    return TableStore(spark, store_dir).replace(table, shards)


def import_export(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    shard_pattern: str = export.SHARD_PATTERN,
    pair_lists: Mapping[str, str] = export.PAIR_LISTS,
    lookup_keys: Mapping[str, str] = export.DEFAULT_LOOKUP_KEYS,
    multi_line: bool = True,
) -> DataFrame:
    """Load a full export into typed tables and return a referential integrity report.

    ``pair_lists`` overrides the file names of the train, validation or test lists. The entries,
    lookup tables and pair lists are replaced in one atomic commit.
    """
    pair_files = {**export.PAIR_LISTS, **pair_lists}
    entries = export.read_shards(
        spark, input_dir, shard_pattern, pair_files, multi_line
    )
    lookups = export.read_lookup_files(spark, input_dir, lookup_keys)
    pairs = export.read_pair_lists(spark, input_dir, pair_files, multi_line)
    pair_tables = {
        name: pairs.filter(F.col("list_name") == name) for name in pair_files
    }
    tables = {"publications": entries, **lookups, **pair_tables}
    store = TableStore(spark, store_dir)
    store.commit({name: Replace(df) for name, df in tables.items()})
    stored = (
        {name: store.read(name) for name in names} for names in (lookups, pair_tables)
    )
    return bibliography.build_reference_report(store.read("publications"), *stored)


def classify_listed_pairs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    shard_pattern: str = export.SHARD_PATTERN,
    pair_lists: Mapping[str, str] = export.PAIR_LISTS,
    lookup_keys: Mapping[str, str] = export.DEFAULT_LOOKUP_KEYS,
    multi_line: bool = True,
) -> DataFrame:
    """Train a classifier on an export's labelled pairs and score the pairs in all its lists.

    Pairs with a missing or unknown key score 0, and self-pairs score 1. Predictions for each
    unlabelled list are written as CSV to a separate directory.
    """
    entries = export.read_shards(
        spark, input_dir, shard_pattern, pair_lists, multi_line
    )
    records = _prepare_match_records(
        entries, export.read_lookup_files(spark, input_dir, lookup_keys)
    )
    pairs = export.read_pair_lists(spark, input_dir, pair_lists, multi_line)
    comparisons = bibliography.compare_and_validate(
        pairs, records, PUBLICATION_FEATURES
    )
    comparisons, counts = materialize_with_metrics(
        comparisons.withColumnRenamed("label", "is_match"),
        **class_counts(_TRAINING_FILTER),
    )
    matcher = fit_counted(
        comparisons.filter(_TRAINING_FILTER), counts, PUBLICATION_FEATURES
    )
    score = (
        F.when(F.expr("status IN ('missing_key', 'unknown_key')"), 0.0)
        .when(F.expr("status = 'self_pair'"), 1.0)
        .otherwise(match_probability(matcher))
    )
    predictions = comparisons.withColumn("score", score).selectExpr(
        "pair_no",
        "list_name",
        "key1",
        "key2",
        "score",
        f"score > {MATCH_THRESHOLD} AS is_duplicate",
    )
    unlabelled = predictions.filter(F.col("list_name") != TRAINING_LIST_NAME)
    write_csv(unlabelled, next_run_dir(spark, output_dir), folder_per="list_name")
    return predictions


def publication_pairs_validate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate pairs against the bibliography and store valid and rejected pairs separately."""
    validated = materialize(_load_validated_pairs(spark, data_dir).drop("id_a", "id_b"))
    valid_pairs = validated.filter("status = 'ok'").drop("status")
    rejected_pairs = validated.filter("status <> 'ok'").withColumnRenamed(
        "status", "reason"
    )
    open_store(spark, store_dir).commit(
        {USABLE_PAIRS: Replace(valid_pairs), REJECTED_PAIRS: Replace(rejected_pairs)}
    )
    return validated.select("pair_no", "list_name", "status")


def publications_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each entry with its lookup names and list the lookups where its id is unmatched."""
    base_cols = ["pid", "pkey", "pauthor", "ptitle", "pyear"]
    entries = _entries(spark, data_dir).select(
        *base_cols, *(f"{name}_id" for name in LOOKUPS)
    )
    enriched = bibliography.with_lookup_names(
        entries.distinct(), _load_lookups(spark, data_dir)
    )
    return enriched.select(
        *base_cols, *(f"{name}_name" for name in LOOKUPS), "unknown_lookups"
    )


def publication_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalized record per entry key, with its type and venue names resolved."""
    return bibliography.prepare_entries(
        _entries(spark, data_dir), _load_lookups(spark, data_dir)
    )


def lookup_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the lookup ids whose names differ only in accents, case or padding."""
    return bibliography.find_spelling_variants(
        _entries(spark, data_dir), _load_lookups(spark, data_dir)
    )


def publication_pairs_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed pair to both of its records. Columns for an unmatched key are null."""
    display_cols = ["pkey", "pid", "title", "authors", "pub_year", "type_name", "venue"]
    records = publication_records(spark, data_dir).select(*display_cols)
    return bibliography.join_pair_entries(_load_listed_pairs(spark, data_dir), records)


def publication_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title, author, year, type and venue comparison features for each listed pair."""
    records = _prepare_match_records(
        _entries(spark, data_dir), _load_lookups(spark, data_dir)
    )
    inputs = with_feature_inputs(
        records.withColumn("id", F.col("pkey")), PUBLICATION_SIMILARITIES
    )
    pairs = _load_listed_pairs(spark, data_dir)
    pairs = pairs.selectExpr("pair_no", "key1 AS id_a", "key2 AS id_b")
    joined = join_pair_records(pairs, inputs.hint("merge"))
    return with_features(joined, PUBLICATION_SIMILARITIES).selectExpr(
        "pair_no",
        *(feature.name for feature in PUBLICATION_SIMILARITIES),
        "pub_year_a = pub_year_b AS same_year",
        "type_name_a = type_name_b AS same_type",
        "venue_a = venue_b AS same_venue",
    )


def publication_cross_validation(
    spark: SparkSession, data_dir: str, n_folds: int = 5, store_dir: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions for the training pairs and store per-fold metrics."""
    records = _prepare_match_records(
        _entries(spark, data_dir), _load_lookups(spark, data_dir)
    )
    pairs = _load_training_pairs(spark, data_dir).withColumn(
        "fold_no", F.expr(f"int(pmod(pair_no, {n_folds}))")
    )
    examples = compare_listed_pairs(pairs, records, PUBLICATION_FEATURES)
    scored = score_out_of_fold(examples, PUBLICATION_FEATURES)
    open_store(spark, store_dir).replace(
        FOLD_METRICS, fold_metrics(scored, MATCH_THRESHOLD)
    )
    return scored.selectExpr(
        "pair_no",
        "fold_no",
        "is_match AS label",
        "score",
        f"score > {MATCH_THRESHOLD} AS is_duplicate",
    )


def publication_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidate pairs by blocking all entries on title prefix, or on authors and year."""
    latest = bibliography.get_latest_entries(_entries(spark, data_dir))
    records = materialize(
        latest.selectExpr("pkey AS id", "title", "authors", "pub_year")
    )
    rule_flags = (
        f"array_contains(rule_ids, {rule_id}) AS by_{rule.name}"
        for rule_id, rule in enumerate(PUBLICATION_RULES)
    )
    pairs = pairs_by_rule(records, PUBLICATION_RULES)
    return pairs.selectExpr("id_a AS key1", "id_b AS key2", *rule_flags)


def deduplicate_publications(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on the labelled pairs, cluster all entries into works, and store the mapping."""
    records = _prepare_match_records(
        _entries(spark, data_dir), _load_lookups(spark, data_dir)
    )
    matcher = fit_to_labels(
        records, _load_training_pairs(spark, data_dir), PUBLICATION_FEATURES
    )
    clustered = cluster(
        records, Settings(PUBLICATION_RULES, scoped=True, matcher=matcher)
    )
    clustered = materialize(
        clustered.select("pkey", "pid", "entity_id", "cluster_size")
    )
    works = with_group_totals(clustered, ["entity_id"], "pid", work_key=F.min("pkey"))
    works = works.selectExpr("pkey", "pid", "work_key", "cluster_size AS work_size")
    return open_store(spark, store_dir).replace(ENTRY_WORKS, works)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = TableStore(spark, data_dir)
    return store.read(name) if store.exists(name) else read_table(spark, data_dir, name)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "publications")


def _load_lookups(spark: SparkSession, data_dir: str) -> bibliography.Lookups:
    return {name: _table(spark, data_dir, name) for name in LOOKUPS}


def _load_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = TableStore(spark, data_dir)
    if store.exists(TRAINING_LIST_NAME):
        return reduce(DataFrame.union, map(store.read, export.PAIR_LISTS))
    return read_table(spark, data_dir, "publication_pairs")


def _prepare_match_records(
    entries: DataFrame, lookups: bibliography.Lookups
) -> DataFrame:
    """Normalize and materialize the entries for matching, using ``pid`` as ``id``."""
    records = bibliography.prepare_entries(entries, lookups)
    return materialize(records.selectExpr("pid AS id", "*"))


def _load_validated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _load_listed_pairs(spark, data_dir)
    return bibliography.validate_pairs(pairs, _entries(spark, data_dir))


def _load_training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_pairs = _load_validated_pairs(spark, data_dir).filter(_TRAINING_FILTER)
    return valid_pairs.selectExpr("pair_no", "id_a", "id_b", "label AS is_match")
