"""DuckDB reference queries for the evaluation metrics, computed by enumerating pairs."""

from twinfold.plans.blocking_sql import CANDIDATE_PAIRS, SCOPED_CANDIDATE_PAIRS
from twinfold.plans.clustering_sql import CLUSTERS, connected_components_sql
from twinfold.plans.listings_sql import LISTING_RECORDS, union_all
from twinfold.plans.matching_sql import PAIR_SCORES
from twinfold.plans.presets import MATCH_FIELDS

_GROUND_TRUTH = """
SELECT DISTINCT id, coalesce(true_id, '') AS label FROM manual_clusters WHERE label <> 'x'
"""


def _same_label_pairs_sql(labels_sql: str) -> str:
    return f"""
    WITH labelling AS ({labels_sql})
    SELECT DISTINCT a.id AS id_a, b.id AS id_b
    FROM labelling a JOIN labelling b USING (label)
    WHERE a.id < b.id
    """


def predicted_pairs_sql(records_sql: str, label_expr: str) -> str:
    """Build a query for pairs of manually reviewed ids with the same ``label_expr`` value."""
    reviewed_sql = f"SELECT id, {label_expr} AS label FROM ({records_sql}) SEMI JOIN manual_clusters USING (id)"
    return _same_label_pairs_sql(reviewed_sql)


TRUE_PAIRS = _same_label_pairs_sql(_GROUND_TRUTH)


def pair_metrics_sql(predicted_sql: str) -> str:
    """Build a single-row query for the pair counts, precision and recall of ``predicted_sql``."""
    return f"""
    WITH found AS ({predicted_sql}), truth AS ({TRUE_PAIRS})
    SELECT *, true_positives / nullif(n_found, 0) AS pair_precision,
           true_positives / nullif(n_true, 0) AS pair_recall
    FROM (SELECT (SELECT count(*) FROM found) AS n_found, (SELECT count(*) FROM truth) AS n_true,
                 (SELECT count(*) FROM found JOIN truth USING (id_a, id_b)) AS true_positives)
    """


PAIR_OUTCOMES = f"""
SELECT id_a, id_b,
       CASE WHEN is_true IS NULL THEN 'false_positive' WHEN is_found IS NULL THEN 'false_negative'
            ELSE 'true_positive' END AS outcome,
       score
FROM (SELECT *, true AS is_found FROM ({predicted_pairs_sql(CLUSTERS, "entity_id")}))
FULL JOIN (SELECT *, true AS is_true FROM ({TRUE_PAIRS})) USING (id_a, id_b)
LEFT JOIN ({PAIR_SCORES}) USING (id_a, id_b)
"""

BLOCKING_QUALITY = f"""
WITH truth AS (SELECT *, true AS is_true FROM ({TRUE_PAIRS})),
pairs AS (
    SELECT id_a, id_b, unnest(rule_ids) AS rule_id FROM ({SCOPED_CANDIDATE_PAIRS})
    UNION ALL SELECT id_a, id_b, 3 FROM ({CANDIDATE_PAIRS})
),
names(rule_id, rule_name) AS (
    VALUES (0, 'phone_digits'), (1, 'name_zip'), (2, 'address_zip'), (3, 'all')
),
possible AS (SELECT count(DISTINCT id) * (count(DISTINCT id) - 1) // 2 FROM listings)
SELECT rule_name, count(id_a) AS n_pairs, count(is_true) AS true_pairs_kept,
       count(is_true) / nullif((SELECT count(*) FROM truth), 0) AS pair_recall,
       count(id_a) / nullif((FROM possible), 0) AS compared_share
FROM names LEFT JOIN pairs USING (rule_id) LEFT JOIN truth USING (id_a, id_b)
GROUP BY rule_name
"""

_SWEEP_ROWS = union_all(f"""
    (WITH clusters AS (
         {connected_components_sql(LISTING_RECORDS, f"FROM scores WHERE score > {pct} / 100")}
     )
     SELECT {pct} AS threshold_pct,
            (SELECT count(DISTINCT entity_id) FROM clusters) AS n_clusters,
            (SELECT coalesce(max(cluster_size), 0) FROM clusters) AS largest_cluster, *
     FROM ({pair_metrics_sql(predicted_pairs_sql("FROM clusters", "entity_id"))}))
    """ for pct in (30, 50, 70, 90))

THRESHOLD_SWEEP = f"WITH scores AS MATERIALIZED ({PAIR_SCORES}) {_SWEEP_ROWS}"

_BASELINE_ROWS = union_all(
    f"SELECT '{field}' AS field_name, * FROM ({pair_metrics_sql(predicted_pairs_sql('FROM records', label))})"
    for field, label in ((field, f"nullif({field}, 'x')") for field in MATCH_FIELDS)
)

FIELD_BASELINES = f"WITH records AS ({LISTING_RECORDS}) {_BASELINE_ROWS}"

ENTITY_ERRORS = f"""
WITH placed AS (SELECT * FROM ({_GROUND_TRUTH}) JOIN ({CLUSTERS}) USING (id))
SELECT own.label AS true_id, count(DISTINCT own.id) AS n_ids,
       count(DISTINCT entity_id) AS n_clusters,
       count(DISTINCT mate.id) - count(DISTINCT own.id) AS n_foreign,
       CASE WHEN n_clusters = 1 THEN if(n_foreign = 0, 'right', 'merged')
            ELSE if(n_foreign = 0, 'split', 'split_and_merged') END AS verdict
FROM placed own JOIN placed mate USING (entity_id)
GROUP BY own.label
"""

BCUBED_SCORES = f"""
WITH certain AS (FROM ({_GROUND_TRUTH}) QUALIFY count(*) OVER (PARTITION BY id) = 1),
shares AS (
    SELECT count(*) OVER (PARTITION BY label, entity_id) AS alike,
           alike / count(*) OVER (PARTITION BY entity_id) AS of_cluster,
           alike / count(*) OVER (PARTITION BY label) AS of_label
    FROM certain JOIN ({CLUSTERS}) USING (id)
)
SELECT count(*) AS n_records, avg(of_cluster) AS precision, avg(of_label) AS recall,
       2 / (1 / avg(of_cluster) + 1 / avg(of_label)) AS f1
FROM shares
"""
