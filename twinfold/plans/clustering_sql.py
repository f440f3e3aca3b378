"""DuckDB reference queries for clustering and cluster reports."""

from twinfold.plans.blocking_sql import BLOCK_KEYS
from twinfold.plans.listings_sql import LISTING_RECORDS
from twinfold.plans.matching_sql import PAIR_SCORES


def connected_components_sql(nodes_sql: str, links_sql: str) -> str:
    """Build a transitive closure query for each node's ``entity_id`` and ``cluster_size``."""
    return f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT unnest([id_a, id_b]) AS origin, unnest([id_b, id_a]) AS target FROM ({links_sql})
    ),
    reach(id, reached) AS (
        SELECT id, id FROM ({nodes_sql})
        UNION
        SELECT id, target FROM reach JOIN edges ON origin = reached
    )
    SELECT id, min(reached) AS entity_id, count(*) AS cluster_size FROM reach GROUP BY id
    """


LINKS = f"SELECT * FROM ({PAIR_SCORES}) WHERE is_match"

CLUSTERS = connected_components_sql(LISTING_RECORDS, LINKS)

_CLUSTERED_RECORDS = f"SELECT * FROM ({CLUSTERS}) JOIN ({LISTING_RECORDS}) USING (id)"

CLUSTER_CONFIDENCE = f"""
SELECT id, entity_id, count(score) AS n_links,
       coalesce(sum(score) / (cluster_size - 1), 1) AS confidence_score
FROM ({CLUSTERS}) LEFT JOIN (SELECT unnest([id_a, id_b]) AS id, score FROM ({LINKS})) USING (id)
GROUP BY id, entity_id, cluster_size
"""

DUPLICATE_SETS = f"""
SELECT entity_id, row_number() OVER (ORDER BY entity_id) - 1 AS set_no, cluster_size,
       list_sort(list_distinct(list(id))) AS member_ids, count(score) AS n_links,
       min(score) AS weakest_score,
       count(score) / (cluster_size * (cluster_size - 1) / 2) AS density
FROM ({CLUSTERS}) LEFT JOIN ({LINKS}) ON id_a = id
WHERE cluster_size > 1
GROUP BY entity_id, cluster_size
"""

CLUSTER_SIZE_HISTOGRAM = f"""
SELECT cluster_size, count(DISTINCT entity_id) AS n_clusters, count(DISTINCT id) AS n_records,
       count(*) AS n_input_rows
FROM ({CLUSTERS}) JOIN listings USING (id)
GROUP BY cluster_size
"""

CANONICAL_RECORDS = f"""
WITH members AS ({_CLUSTERED_RECORDS}),
cells AS (UNPIVOT members ON site_name, address, zip, phone INTO NAME field VALUE text),
winners AS (
    SELECT entity_id, field, text FROM cells
    GROUP BY entity_id, field, text
    QUALIFY row_number() OVER (
        PARTITION BY entity_id, field ORDER BY count(*) DESC, length(text) DESC, text
    ) = 1
)
SELECT entity_id, cluster_size,
       max(text) FILTER (field = 'site_name') AS site_name,
       max(text) FILTER (field = 'address') AS address,
       max(text) FILTER (field = 'zip') AS zip,
       max(text) FILTER (field = 'phone') AS phone,
       list_sort(list_distinct(list(source_name))) AS source_names
FROM members LEFT JOIN winners USING (entity_id)
GROUP BY entity_id, cluster_size
"""

SOURCE_OVERLAP = f"""
WITH covers AS (
    SELECT entity_id, source_name, count(*) OVER (PARTITION BY source_name) AS n_sites
    FROM (SELECT DISTINCT entity_id, source_name FROM ({_CLUSTERED_RECORDS}))
)
SELECT a.source_name AS source_a, b.source_name AS source_b,
       a.n_sites AS n_sites_a, b.n_sites AS n_sites_b, count(*) AS n_shared,
       count(*) / (a.n_sites + b.n_sites - count(*)) AS jaccard
FROM covers a JOIN covers b USING (entity_id)
WHERE a.source_name < b.source_name
GROUP BY 1, 2, 3, 4
"""

SOURCE_AGREEMENT = f"""
WITH cells AS (
    UNPIVOT ({_CLUSTERED_RECORDS}) ON site_name, address, zip, phone INTO NAME field_name VALUE text
)
SELECT a.source_name, field_name, count(*) AS n_comparisons,
       avg((a.text = b.text)::INT) AS agreement
FROM cells a JOIN cells b USING (entity_id, field_name)
WHERE a.source_name <> b.source_name
GROUP BY 1, 2
"""

SHARED_BLOCK_KEYS = f"""
WITH entries AS (FROM ({BLOCK_KEYS}) JOIN ({CLUSTERS}) ON id = record_id)
SELECT ['phone_digits', 'name_zip', 'address_zip'][rule_id + 1] AS rule_name, block_key,
       count(DISTINCT a.id) AS n_records, count(DISTINCT a.entity_id) AS n_entities,
       count(*) // 2 AS wasted_comparisons
FROM entries a JOIN entries b USING (rule_id, block_key)
WHERE a.entity_id <> b.entity_id
GROUP BY 1, 2
"""
