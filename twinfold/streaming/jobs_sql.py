"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from twinfold.plans.blocking_sql import block_keys_sql, candidate_pairs_sql
from twinfold.plans.clustering_sql import CLUSTERS
from twinfold.plans.feed_sql import ACCEPTED_LINES, FEED_MATCHES, PARSED_FEED
from twinfold.plans.listings_sql import CLEAN_LISTINGS, LISTING_RECORDS

DAILY_QUALITY = f"""
WITH keyed AS ({block_keys_sql(f"SELECT * REPLACE (line_no AS id) FROM ({ACCEPTED_LINES})")})
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day,
       coalesce(source_name, '') AS source_name,
       count(*) AS n_lines, count(*) FILTER (status <> 'ok') AS n_rejected,
       count(*) FILTER (status = 'ok' AND line_no NOT IN (SELECT record_id FROM keyed))
           AS n_without_keys
FROM (SELECT DISTINCT * FROM listing_feed) JOIN ({PARSED_FEED}) USING (line_no)
WHERE sent_at IS NOT NULL
GROUP BY 1, 2
"""

ALL_ROWS_CANDIDATE_PAIRS = candidate_pairs_sql(CLEAN_LISTINGS)

LINE_DECISIONS = f"""
SELECT line_no, line.id, match_id, entity_id, score
FROM ({ACCEPTED_LINES}) line
LEFT JOIN (FROM ({FEED_MATCHES}) WHERE match_rank = 1) USING (line_no)
LEFT JOIN ({CLUSTERS}) clusters ON clusters.id = match_id
"""

CLUSTERED_ROWS = f"""
SELECT id, row_no, entity_id, cluster_size FROM ({CLUSTERS}) JOIN ({LISTING_RECORDS}) USING (id)
"""
