"""DuckDB reference queries for blocking keys and candidate pairs."""

from twinfold.plans.listings_sql import LISTING_RECORDS, tokenize_sql, union_all

_CODE_KEYS = {
    "whole": "[text]",
    "digits": "[nullif(regexp_replace(text, '[^0-9]', '', 'g'), '')]",
}
_TEXT_KEYS = {
    **_CODE_KEYS,
    "prefix": "[text[1:7]]",
    "first_token": f"[{tokenize_sql('text')}[1]]",
    "tokens": tokenize_sql("text"),
    "grams": "[text[i:i + 3] FOR i IN range(1, length(text) - 2)]",
}
_KEYS_BY_FIELD = {
    "site_name": _TEXT_KEYS,
    "address": _TEXT_KEYS,
    "zip": _CODE_KEYS,
    "phone": _CODE_KEYS,
}


def block_keys_sql(records_sql: str) -> str:
    """Build the blocking map query for the records returned by ``records_sql``."""
    return f"""
    WITH blocked AS ({records_sql})
    SELECT DISTINCT * FROM (
        SELECT id AS record_id, 0 AS rule_id, regexp_replace(piece, '[^0-9]', '', 'g') AS block_key
        FROM (SELECT id, unnest(string_split(phone, '/')) AS piece FROM blocked)
        WHERE length(block_key) >= 7
        UNION ALL SELECT id, 1, site_name[1:12] || ':' || zip FROM blocked
        UNION ALL SELECT id, 2, address[1:12] || ':' || zip FROM blocked
    )
    WHERE block_key IS NOT NULL
    """


def candidate_pairs_sql(records_sql: str) -> str:
    """Build the candidate pairs query for the records returned by ``records_sql``."""
    return f"""
    WITH blocking_map AS ({block_keys_sql(records_sql)})
    SELECT DISTINCT a.record_id AS id_a, b.record_id AS id_b
    FROM blocking_map a JOIN blocking_map b USING (block_key)
    WHERE a.record_id < b.record_id
    """


BLOCK_KEYS = block_keys_sql(LISTING_RECORDS)

CANDIDATE_PAIRS = candidate_pairs_sql(LISTING_RECORDS)

SCOPED_CANDIDATE_PAIRS = f"""
WITH blocking_map AS ({BLOCK_KEYS})
SELECT a.record_id AS id_a, b.record_id AS id_b,
       list_sort(list_distinct(list(rule_id))) AS rule_ids, count(*)::INT AS n_shared_keys
FROM blocking_map a JOIN blocking_map b USING (rule_id, block_key)
WHERE a.record_id < b.record_id
GROUP BY 1, 2
"""

_LIBRARY_SELECTS = union_all(
    f"""SELECT id AS record_id, '{field}.{key_type}' AS rule_name,
               list_sort(list_distinct({key_expr})) AS block_keys
        FROM (SELECT id, {field} AS text FROM records)"""
    for field, key_exprs in _KEYS_BY_FIELD.items()
    for key_type, key_expr in key_exprs.items()
)

LIBRARY_BLOCK_KEYS = f"""
WITH records AS ({LISTING_RECORDS})
SELECT * FROM ({_LIBRARY_SELECTS}) WHERE len(block_keys) > 0
"""

LIBRARY_ENTRIES = f"""
SELECT record_id, rule_name, unnest(block_keys) AS block_key FROM ({LIBRARY_BLOCK_KEYS})
"""

BLOCK_SIZE_PROFILE = f"""
SELECT rule_name, block_size, count(*) AS n_blocks,
       count(*) * block_size * (block_size - 1) // 2 AS comparisons, min(block_key) AS first_key
FROM (SELECT rule_name, block_key, count(*) AS block_size FROM ({LIBRARY_ENTRIES}) GROUP BY ALL)
GROUP BY rule_name, block_size
"""

RARE_TOKEN_PAIRS = f"""
WITH entries AS (
    SELECT DISTINCT id, unnest({tokenize_sql("concat_ws(' ', site_name, address)")}) AS token
    FROM ({LISTING_RECORDS})
),
rare AS (SELECT * FROM entries QUALIFY count(*) OVER (PARTITION BY token) <= 20)
SELECT a.id AS id_a, b.id AS id_b, count(*)::INT AS n_shared_tokens
FROM rare a JOIN rare b USING (token)
WHERE a.id < b.id
GROUP BY 1, 2
"""

EQUAL_TOKEN_SET_PAIRS = f"""
WITH keyed AS (
    SELECT id, array_to_string(list_sort(list_distinct({tokenize_sql("text")})), ' ') AS block_key
    FROM (SELECT id, site_name || ' ' || address AS text FROM ({LISTING_RECORDS}))
    WHERE text IS NOT NULL
)
SELECT a.id AS id_a, b.id AS id_b, block_key
FROM keyed a JOIN keyed b USING (block_key)
WHERE a.id < b.id
"""

NAME_NEIGHBOURS = f"""
WITH placed AS (
    SELECT id, row_number() OVER (ORDER BY site_name, id) AS place
    FROM ({LISTING_RECORDS}) WHERE site_name IS NOT NULL
)
SELECT least(a.id, b.id) AS id_a, greatest(a.id, b.id) AS id_b, (b.place - a.place)::INT AS gap
FROM placed a JOIN placed b ON b.place BETWEEN a.place + 1 AND a.place + 4
"""

LIBRARY_PAIR_COUNTS = f"""
WITH entries AS ({LIBRARY_ENTRIES})
SELECT rule_name, count_if(id_a < id_b)::BIGINT AS n_pairs
FROM (SELECT DISTINCT rule_name, a.record_id AS id_a, b.record_id AS id_b
      FROM entries a JOIN entries b USING (rule_name, block_key) WHERE a.record_id <= b.record_id)
GROUP BY ALL
"""
