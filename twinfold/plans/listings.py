"""Clean and profile the raw listings."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.functions.characters import computed_once
from twinfold.functions.text import clean_text
from twinfold.functions.transliteration import transliterate
from twinfold.operators.keyed import (
    flat_map,
    group_reduce,
    reduce_by_key,
    register_flat_map,
)
from twinfold.operators.profiling import (
    find_exact_duplicates,
    profile_fields,
    compute_token_frequencies,
)
from twinfold.operators.records import clean_fields, get_latest_row_per_key
from twinfold.plans.presets import LISTING_FIELDS, MATCH_FIELDS, RECORD_FIELDS
from twinfold.session import materialize
from twinfold.sources.tables import read_table, repartition_small_scan

_NUMBERED_WORDS_SCHEMA = "word string, row_no bigint, word_no int"


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its text fields normalized for matching."""
    listings = repartition_small_scan(read_table(spark, data_dir, "listings"), "row_no")
    return clean_fields(listings, LISTING_FIELDS)


def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per id, cleaned. These records are the input to all matching."""
    listings = read_table(spark, data_dir, "listings").drop("notes")
    latest = get_latest_row_per_key(listings, "id", "row_no", count="n_rows")
    return clean_fields(latest, RECORD_FIELDS).select(
        "id", "row_no", "n_rows", *RECORD_FIELDS
    )


def load_records(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Return the records' id, match fields and ``extra`` columns, materialized for reuse."""
    return materialize(
        listing_records(spark, data_dir).select("id", *MATCH_FIELDS, *extra)
    )


def transliterate_all_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's name and address alongside their cleaned ASCII transliterations.

    Alphabets and syllabaries are transliterated phonetically. Any other character is written as
    its code point, such as ``[u5317]``, so no letter is dropped.
    """
    fields = ["site_name", "address"]
    ascii_columns = {
        f"{name}_ascii": computed_once(transliterate(name), clean_text)
        for name in fields
    }
    listings = repartition_small_scan(read_table(spark, data_dir, "listings"), "row_no")
    return listings.select("row_no", "id", *fields).withColumns(ascii_columns)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, distinct and top values per field to detect placeholders and weak fields."""
    return profile_fields(read_table(spark, data_dir, "listings"), LISTING_FIELDS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates after cleaning, ignoring records with neither a name nor an address."""
    records = load_records(spark, data_dir).filter(
        "site_name IS NOT NULL OR address IS NOT NULL"
    )
    return find_exact_duplicates(records, MATCH_FIELDS)


def field_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute name and address token frequencies to separate stop words from informative tokens."""
    return compute_token_frequencies(
        listing_records(spark, data_dir), ["site_name", "address"]
    )


def flat_map_note_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing's notes into words and their positions, using a plain Python function."""
    notes = read_table(spark, data_dir, "listings").select("row_no", "notes").dropna()
    return flat_map(
        repartition_small_scan(notes, "row_no"),
        _enumerate_words,
        _NUMBERED_WORDS_SCHEMA,
    )


def lateral_note_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split notes into words with a SQL lateral join, keeping each listing's id and source."""
    register_flat_map(spark, "numbered_words", _enumerate_words, _NUMBERED_WORDS_SCHEMA)
    query = """
        SELECT id, source_name, words.*
        FROM {noted} AS noted, LATERAL numbered_words(noted.row_no, noted.notes) AS words
    """
    listings_with_notes = read_table(spark, data_dir, "listings").filter(
        "notes IS NOT NULL"
    )
    return spark.sql(query, noted=repartition_small_scan(listings_with_notes, "row_no"))


def group_reduce_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive rows of each id."""
    listings = read_table(spark, data_dir, "listings").select(
        "id", "row_no", *MATCH_FIELDS
    )
    schema = (
        "id bigint, row_no bigint, previous_row_no bigint, "
        "field_name string, old_value string, new_value string"
    )
    return group_reduce(
        listings,
        "id",
        _iter_field_changes,
        schema,
        order="row_no",
        neighbours_only=True,
    )


def reduce_by_key_zip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per zip code from per-task partial aggregates. A null zip is grouped as ''."""
    listings = clean_listings(spark, data_dir).selectExpr(
        "coalesce(zip, '') AS zip", "row_no", "phone", "site_name"
    )
    longest_first = "struct(-length(site_name), site_name)"
    aggregations = {
        "n_rows": F.count("*"),
        "n_with_phone": F.count("phone"),
        "first_row_no": F.min("row_no"),
        "last_row_no": F.max("row_no"),
        "longest_name": F.expr(
            f"min_by(site_name, nvl2(site_name, {longest_first}, null))"
        ),
    }
    return reduce_by_key(listings, aggregations)


def _enumerate_words(row_no: int, notes: str) -> list[tuple[str, int, int]]:
    return [
        (word, row_no, position)
        for position, word in enumerate(notes.split(" "), start=1)
    ]


def _iter_field_changes(
    listing_id: int, rows: Iterator[dict[str, Any]]
) -> Iterator[tuple]:
    for old, new in pairwise(rows):
        for field in MATCH_FIELDS:
            if old[field] != new[field]:
                yield listing_id, new["row_no"], old["row_no"], field, old[field], new[
                    field
                ]
