"""Lookup resolution, cleaning and pair list validation for bibliography entries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.comparison import Feature
from twinfold.functions.text import clean_text
from twinfold.operators.frames import create_local_df
from twinfold.operators.matching import with_feature_inputs, with_features
from twinfold.operators.pairing import join_pair_records
from twinfold.operators.records import clean_fields, get_latest_row_per_key
from twinfold.operators.skew import with_group_totals
from twinfold.session import materialize

TRAINING_LIST_NAME = "train"
TEXT_FIELDS = {
    "ptitle": "title",
    "pauthor": "authors",
    "peditor": "editors",
    "ppublisher": "publisher",
    "pseries": "series",
    "paddress": "address",
}
VENUE_LOOKUPS = ("pjournal", "pbooktitle", "pjournalfull", "pbooktitlefull")

Lookups = Mapping[str, DataFrame]


def union_lookups(lookups: Lookups) -> DataFrame:
    """Union all lookup tables into one DataFrame of ``lookup_name``, ``id`` and ``name``."""
    tagged_lookups = (
        lookup.select(F.lit(name).alias("lookup_name"), "id", "name")
        for name, lookup in lookups.items()
    )
    return reduce(DataFrame.union, tagged_lookups)


def with_lookup_names(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``<lookup>_name`` for each ``<lookup>_id``, listing misses in ``unknown_lookups``.

    No broadcast hint is set, since Spark automatically broadcasts lookups that are small enough.
    """
    for name, lookup in lookups.items():
        aliased_lookup = lookup.selectExpr(
            f"id AS {name}_id", f"name AS {name}_name", f"true AS _in_{name}"
        )
        entries = entries.join(aliased_lookup, f"{name}_id", "left")
    unmatched_sql = ", ".join(
        f"if({name}_id IS NOT NULL AND _in_{name} IS NULL, '{name}', null)"
        for name in sorted(lookups)
    )
    flagged = entries.withColumn(
        "unknown_lookups", F.expr(f"array_compact(array({unmatched_sql}))")
    )
    return flagged.drop(*(f"_in_{name}" for name in lookups))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the entry with the highest ``pid`` per ``pkey``, with clean text and ``pub_year``."""
    latest = get_latest_row_per_key(entries, "pkey", "pid").withColumnsRenamed(
        TEXT_FIELDS
    )
    cleaned = clean_fields(latest, list(TEXT_FIELDS.values()))
    return cleaned.withColumn("pub_year", F.expr("abs(bigint(pyear))"))


def prepare_entries(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Return one cleaned record per ``pkey``, with ``type_name`` and first non-null ``venue``."""
    lookup_rows = materialize(clean_fields(union_lookups(lookups), ["name"]))
    cleaned_lookups = {
        name: lookup_rows.filter(F.col("lookup_name") == name) for name in lookups
    }
    return with_lookup_names(get_latest_entries(entries), cleaned_lookups).selectExpr(
        "pkey",
        "pid",
        *TEXT_FIELDS.values(),
        "pub_year",
        "ptype_name AS type_name",
        f"coalesce({', '.join(f'{name}_name' for name in VENUE_LOOKUPS)}) AS venue",
    )


def find_spelling_variants(entries: DataFrame, lookups: Lookups) -> DataFrame:
    """Group each lookup's ids by cleaned name, and count referencing entries per id and group."""
    foreign_keys = entries.selectExpr(
        "pid", *(f"{name}_id AS {name}" for name in lookups)
    ).distinct()
    references = foreign_keys.unpivot("pid", list(lookups), "lookup_name", "id")
    reference_counts = references.groupBy("lookup_name", "id").count()
    lookup_rows = (
        union_lookups(lookups)
        .join(reference_counts, ["lookup_name", "id"], "left")
        .withColumn("clean_name", clean_text("name"))
        .selectExpr(
            "*",
            "coalesce(count, 0) AS n_entries",
            "nvl2(clean_name, null, id) AS unnamed",
        )
    )
    aggregates = {"canonical_id": F.min("id"), "n_group_entries": F.sum("n_entries")}
    group_cols = ["lookup_name", "clean_name", "unnamed"]
    return with_group_totals(
        materialize(lookup_rows), group_cols, "id", **aggregates
    ).select(
        "lookup_name",
        "id",
        "clean_name",
        "canonical_id",
        "n_entries",
        "n_group_entries",
    )


def build_reference_report(
    entries: DataFrame, lookups: Lookups, pair_lists: Lookups
) -> DataFrame:
    """Report referential integrity for each foreign key column to a lookup or an entry.

    ``n_names`` counts the distinct names or titles referenced, and ``n_unused`` counts the target
    keys that the column never references. References are aggregated before the join.
    """
    foreign_keys = [("publications", f"{name}_id", name) for name in lookups]
    foreign_keys += [
        (name, key, "publications") for name in pair_lists for key in ("key1", "key2")
    ]
    group_cols = ["table_name", "column_name"]
    foreign_keys_df = create_local_df(
        entries.sparkSession,
        foreign_keys,
        "table_name string, column_name string, target string",
    )

    def unpivot_references(table: str, df: DataFrame) -> DataFrame:
        key_cols = [
            F.col(column).cast("string")
            for name, column, _ in foreign_keys
            if name == table
        ]
        tagged = df.select(F.lit(table).alias("table_name"), *key_cols)
        return tagged.unpivot("table_name", None, "column_name", "key")

    tables = {"publications": entries, **pair_lists}
    references = reduce(DataFrame.union, starmap(unpivot_references, tables.items()))
    references = references.groupBy(*group_cols, "key").count()
    targets = (
        union_lookups(lookups)
        .selectExpr("lookup_name AS target", "string(id) AS key", "name")
        .union(entries.selectExpr("'publications'", "pkey", "ptitle"))
        .filter("key <> ''")
        # Emit one row with a null name to represent the key itself, plus one row per name.
        .selectExpr("target", "key", "explode(array(NULL, nullif(name, ''))) AS name")
        .distinct()
        .join(F.broadcast(foreign_keys_df), "target")
    )
    aggregates = {
        "n_rows": "sum(count) FILTER (WHERE name IS NULL)",
        "n_missing": "sum(count) FILTER (WHERE coalesce(key, '') = '')",
        "n_unknown": "sum(count) FILTER (WHERE key <> '' AND target IS NULL)",
        "n_resolved": "sum(count) FILTER (WHERE target IS NOT NULL AND name IS NULL)",
        "n_names": "count(DISTINCT name) FILTER (WHERE count > 0)",
        "n_unused": "count_if(count IS NULL AND name IS NULL)",
    }
    metrics = (
        references.join(targets, [*group_cols, "key"], "full")
        .groupBy(*group_cols)
        .agg(*(F.expr(sql).alias(name) for name, sql in aggregates.items()))
    )
    return (
        foreign_keys_df.select(*group_cols).join(metrics, group_cols, "left").fillna(0)
    )


def join_pair_entries(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Left join records on ``key1`` and ``key2``, suffixing their columns ``_1`` and ``_2``."""
    keyed_records = materialize(records.withColumnRenamed("pkey", "id"))
    joined = join_pair_records(
        pairs.selectExpr("*", "key1 AS id_a", "key2 AS id_b"), keyed_records, "left"
    )
    record_cols = [name for name in records.columns if name != "pkey"]
    alias_exprs = [
        f"{name}_{side} AS {name}_{suffix}"
        for side, suffix in ("a1", "b2")
        for name in record_cols
    ]
    return joined.selectExpr(*pairs.columns, *alias_exprs)


def validate_pairs(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each pair, and its ``pid`` values as ``id_a <= id_b``.

    The status is the first match among ``missing_key``, ``unknown_key``, ``self_pair``,
    ``unlabelled`` and ``conflict`` (both for the training list only), ``repeat`` and ``ok``.
    """
    latest_pids = entries.groupBy("pkey").agg(F.max("pid").alias("pid"))
    return _with_validation_status(join_pair_entries(pairs, latest_pids))


def compare_and_validate(
    pairs: DataFrame, records: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Like ``validate_pairs``, but also add ``features`` in one lookup of materialized records."""
    keyed_records = with_feature_inputs(
        records.withColumn("id", F.col("pkey")), features
    ).hint("merge")
    joined = join_pair_records(
        pairs.selectExpr("*", "key1 AS id_a", "key2 AS id_b"), keyed_records, "left"
    )
    output_cols = [*pairs.columns, *(feature.name for feature in features)]
    compared = with_features(joined, features).selectExpr(
        *output_cols, "pid_a AS pid_1", "pid_b AS pid_2"
    )
    return _with_validation_status(compared)


def _with_validation_status(pairs: DataFrame) -> DataFrame:
    passthrough_cols = [
        name for name in pairs.columns if name not in ("pid_1", "pid_2")
    ]
    is_training_sql = f"list_name = '{TRAINING_LIST_NAME}'"
    flagged = pairs.selectExpr(
        *passthrough_cols,
        "least(pid_1, pid_2) AS id_a",
        "greatest(pid_1, pid_2) AS id_b",
        f"""CASE WHEN coalesce(key1, '') = '' OR coalesce(key2, '') = '' THEN 'missing_key'
                 WHEN pid_1 IS NULL OR pid_2 IS NULL THEN 'unknown_key'
                 WHEN key1 = key2 THEN 'self_pair'
                 WHEN {is_training_sql} AND label IS NULL THEN 'unlabelled' END AS fault""",
    )
    aggregates = {
        "first_no": F.min("pair_no"),
        "disputed": F.expr("min(label) <> max(label)"),
    }
    group_cols = ["list_name", "id_a", "id_b", "fault"]
    return with_group_totals(
        materialize(flagged), group_cols, "pair_no", **aggregates
    ).selectExpr(
        *passthrough_cols,
        "id_a",
        "id_b",
        f"""CASE WHEN fault IS NOT NULL THEN fault
                 WHEN {is_training_sql} AND disputed THEN 'conflict'
                 WHEN pair_no > first_no THEN 'repeat'
                 ELSE 'ok' END AS status""",
    )
