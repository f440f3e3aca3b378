"""DuckDB SQL for the feed jobs. Incremental updates are expressed as full recomputations."""

from twinfold.plans.blocking_sql import (
    BLOCK_KEYS,
    CANDIDATE_PAIRS,
    block_keys_sql,
    candidate_pairs_sql,
)
from twinfold.plans.clustering_sql import CLUSTERS, connected_components_sql
from twinfold.plans.listings_sql import LISTING_RECORDS, cleaned_columns_sql
from twinfold.plans.matching_sql import pair_features_sql, pair_scores_sql
from twinfold.plans.presets import MATCH_FIELDS, RECORD_FIELDS

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_CSV_LINE_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 5)


def _field_value_sql(position: int) -> str:
    field = f"regexp_extract(csv_line, '^{_CSV_LINE_PATTERN}$', {position})"
    return (
        f"""nullif(replace(regexp_replace({field}, '^"|"$', '', 'g'), '""', '"'), '')"""
    )


_VALUE_COLUMNS = ", ".join(
    f"if(status = 'ok', {_field_value_sql(position)}, NULL) AS {field}"
    for position, field in enumerate(MATCH_FIELDS, start=2)
)

PARSED_FEED = f"""
SELECT line_no,
       CASE WHEN coalesce(csv_line, '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(csv_line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
            WHEN NOT regexp_full_match(csv_line, '{_CSV_LINE_PATTERN}') THEN 'field_count'
            WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *')
                 AND try_cast(id_text AS BIGINT) IS NOT NULL THEN 'ok'
            ELSE 'bad_id' END AS status,
       if(status = 'ok', try_cast(id_text AS BIGINT), NULL) AS id,
       {_VALUE_COLUMNS}
FROM (SELECT DISTINCT line_no, csv_line, {_field_value_sql(1)} AS id_text FROM listing_feed)
"""

ACCEPTED_LINES = f"""
SELECT id, line_no, sent_at, {cleaned_columns_sql(RECORD_FIELDS)}
FROM ({PARSED_FEED}) JOIN (SELECT DISTINCT * FROM listing_feed) USING (line_no)
WHERE status = 'ok'
"""

LATEST_LINES = (
    f"FROM ({ACCEPTED_LINES}) QUALIFY line_no = max(line_no) OVER (PARTITION BY id)"
)

MERGED_RECORDS = f"""
WITH old AS ({LISTING_RECORDS}), new AS ({LATEST_LINES})
SELECT id, new.source_name, new.site_name, new.address, new.zip, new.phone, line_no,
       CASE WHEN old.row_no IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in RECORD_FIELDS)}
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM new LEFT JOIN old USING (id)
UNION ALL
SELECT id, source_name, site_name, address, zip, phone, NULL, 'unchanged'
FROM old ANTI JOIN new USING (id)
"""

_FIELD_CHANGES = " UNION ALL ".join(f"""
    SELECT id, line_no, '{name}' AS field_name, old.{name} AS old_value, new.{name} AS new_value
    FROM old JOIN new USING (id) WHERE old.{name} IS DISTINCT FROM new.{name}
    """ for name in RECORD_FIELDS)

PENDING_CHANGES = (
    f"WITH old AS ({LISTING_RECORDS}), new AS ({LATEST_LINES}) {_FIELD_CHANGES}"
)

CHANGED_PAIRS = f"""
WITH former AS ({CANDIDATE_PAIRS}), present AS ({candidate_pairs_sql(MERGED_RECORDS)})
SELECT *, 'added' AS outcome FROM (FROM present EXCEPT FROM former)
UNION ALL
SELECT *, 'removed' FROM (FROM former EXCEPT FROM present)
"""

_MERGED_SCORES = pair_scores_sql(
    pair_features_sql(candidate_pairs_sql("FROM merged"), "FROM merged", "FROM merged")
)

CLUSTERS_AFTER_FEED = f"""
WITH merged AS ({MERGED_RECORDS})
SELECT id, former.entity_id AS old_entity_id, present.entity_id, present.cluster_size
FROM ({connected_components_sql("FROM merged", f"FROM ({_MERGED_SCORES}) WHERE is_match")}) present
LEFT JOIN ({CLUSTERS}) former USING (id)
"""

_LINE_CANDIDATES = f"""
SELECT DISTINCT line.record_id AS id_a, known.record_id AS id_b
FROM ({block_keys_sql("FROM lines")}) line JOIN ({BLOCK_KEYS}) known USING (block_key)
"""

FEED_MATCHES = f"""
WITH lines AS (SELECT * REPLACE (line_no AS id) FROM ({ACCEPTED_LINES}))
SELECT id_a AS line_no,
       row_number() OVER (PARTITION BY id_a ORDER BY round(score, 9) DESC, id_b)::INT AS match_rank,
       id_b AS match_id, score
FROM ({pair_scores_sql(pair_features_sql(_LINE_CANDIDATES, "FROM lines", LISTING_RECORDS))})
WHERE is_match
QUALIFY match_rank <= 3
"""
