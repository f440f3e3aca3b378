"""DuckDB SQL for pair features and match scores."""

from twinfold.plans.blocking_sql import CANDIDATE_PAIRS
from twinfold.plans.listings_sql import LISTING_RECORDS


def edit_distance_sql(a: str, b: str) -> str:
    """Return SQL for the Levenshtein distance in code points.

    DuckDB counts bytes, so pairs with non-ASCII text are first mapped to single-byte characters.
    """
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_chars = "array_to_string([chr(i::INT) FOR i IN range(1, 128)], '')"
    encoded = [f"translate({text}, {alphabet}, {ascii_chars})" for text in (a, b)]
    return f"""CASE WHEN strlen({a} || {b}) = length({a} || {b}) THEN levenshtein({a}, {b})
                    ELSE levenshtein({encoded[0]}, {encoded[1]}) END"""


def edit_similarity_sql(field: str) -> str:
    """Return SQL for the edit similarity of ``field`` between the table aliases ``a`` and ``b``."""
    a, b = f"a.{field}", f"b.{field}"
    return f"coalesce(1 - {edit_distance_sql(a, b)} / greatest(length({a}), length({b})), 0)"


def pair_features_sql(pairs: str, left: str, right: str) -> str:
    """Return SQL for the features of record pairs from the ``left`` and ``right`` queries."""
    return f"""
    SELECT id_a, id_b,
           {edit_similarity_sql("site_name")} AS name_sim,
           {edit_similarity_sql("address")} AS address_sim,
           coalesce(a.zip = b.zip, false)::INT AS zip_equal,
           (a.zip || b.zip IS NOT NULL)::INT AS has_zip,
           {edit_similarity_sql("phone")} AS phone_sim,
           (a.phone || b.phone IS NOT NULL)::INT AS has_phone
    FROM ({pairs}) JOIN ({left}) a ON a.id = id_a JOIN ({right}) b ON b.id = id_b
    """


def pair_scores_sql(features: str) -> str:
    return f"""
    SELECT id_a, id_b,
           1 / (1 + exp(9.001 - 6 * name_sim - 7 * address_sim - 2 * zip_equal + has_zip
                        - 3 * phone_sim + 2 * has_phone)) AS score,
           score > 0.5 AS is_match
    FROM ({features})
    """


PAIR_FEATURES = pair_features_sql(CANDIDATE_PAIRS, LISTING_RECORDS, LISTING_RECORDS)

PAIR_SCORES = pair_scores_sql(PAIR_FEATURES)

_PAIRS_WITHIN_ZIP = f"""
WITH records AS ({LISTING_RECORDS})
SELECT a.id AS id_a, b.id AS id_b FROM records a JOIN records b USING (zip) WHERE a.id < b.id
"""

MATCHES_WITHIN_ZIP = f"""
SELECT id_a, id_b, score, coalesce(is_blocked, false) AS is_blocked
FROM ({pair_scores_sql(pair_features_sql(_PAIRS_WITHIN_ZIP, LISTING_RECORDS, LISTING_RECORDS))})
LEFT JOIN (SELECT *, true AS is_blocked FROM ({CANDIDATE_PAIRS})) USING (id_a, id_b)
WHERE is_match
"""

SOURCE_LINKS = f"""
WITH records AS ({LISTING_RECORDS}),
links AS (
    SELECT id_a, id_b, a.source_name AS source_a, b.source_name AS source_b, score
    FROM ({PAIR_SCORES}) JOIN records a ON a.id = id_a JOIN records b ON b.id = id_b
    WHERE CASE WHEN is_match THEN a.source_name <> b.source_name END
),
best AS (
    SELECT id_a AS id, id_b AS partner
    FROM (FROM links UNION ALL SELECT id_b, id_a, source_b, source_a, score FROM links)
    QUALIFY row_number() OVER (PARTITION BY id_a, source_b ORDER BY round(score, 9) DESC, id_b) = 1
)
SELECT links.* FROM links
JOIN best forth ON forth.id = id_a AND forth.partner = id_b
JOIN best back ON back.id = id_b AND back.partner = id_a
"""
