"""Brute-force DuckDB SQL for the exact similarity joins."""

from twinfold.plans.listings_sql import (
    FIELD_TOKEN_FREQUENCIES,
    LISTING_RECORDS,
    tokenize_sql,
)
from twinfold.plans.matching_sql import edit_distance_sql

SIMILAR_NAMES_IN_ZIP = f"""
WITH records AS ({LISTING_RECORDS})
SELECT a.id AS id_a, b.id AS id_b, zip,
       ({edit_distance_sql("a.site_name", "b.site_name")})::INT AS edit_distance
FROM records a JOIN records b USING (zip)
WHERE a.id < b.id
  AND CASE WHEN abs(length(a.site_name) - length(b.site_name)) <= 2 THEN edit_distance <= 2 END
"""

TFIDF_NAME_PAIRS = f"""
WITH weights AS (
    SELECT id, token, count(*) * idf AS weight
    FROM (SELECT id, unnest({tokenize_sql("site_name")}) AS token FROM ({LISTING_RECORDS}))
    JOIN ({FIELD_TOKEN_FREQUENCIES}) USING (token)
    WHERE field_name = 'site_name' AND idf > 0
    GROUP BY id, token, idf
),
units AS (
    SELECT id, token, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit
    FROM weights
)
SELECT a.id AS id_a, b.id AS id_b, sum(a.unit * b.unit) AS cosine
FROM units a JOIN units b USING (token)
WHERE a.id < b.id
GROUP BY 1, 2
HAVING round(cosine, 9) >= 0.8
"""
