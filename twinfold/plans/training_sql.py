"""DuckDB SQL for training labels and blocking rule evaluation."""

from twinfold.plans.blocking_sql import LIBRARY_ENTRIES
from twinfold.plans.clustering_sql import connected_components_sql
from twinfold.plans.listings_sql import LISTING_RECORDS
from twinfold.plans.matching_sql import PAIR_SCORES, pair_features_sql, pair_scores_sql
from twinfold.plans.presets import LEARNABLE_RULES

TRAINING_PAIRS = """
WITH answers AS (
    SELECT * REPLACE (least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b)
    FROM listing_labels
    WHERE id_a <> id_b AND id_a IN (SELECT id FROM listings) AND id_b IN (SELECT id FROM listings)
)
SELECT id_a, id_b, answer = 'y' AS is_match, label_no,
       count(*) OVER (PARTITION BY id_a, id_b) AS n_answers
FROM answers
QUALIFY answer IN ('y', 'n')
    AND row_number() OVER (PARTITION BY id_a, id_b ORDER BY labelled_at DESC, label_no DESC) = 1
"""

TRAINING_FEATURES = pair_features_sql(TRAINING_PAIRS, LISTING_RECORDS, LISTING_RECORDS)

SCORE_CALIBRATION = f"""
SELECT least(floor(score * 10), 9) / 10 AS score_from, count(*) AS n_pairs,
       avg(score) AS mean_score, avg(labelled.is_match::INT) AS match_share
FROM ({pair_scores_sql(TRAINING_FEATURES)}) JOIN ({TRAINING_PAIRS}) labelled USING (id_a, id_b)
GROUP BY 1
"""

UNCERTAIN_PAIRS = f"""
WITH records AS (SELECT id, [site_name, address, zip, phone] AS fields FROM ({LISTING_RECORDS})),
answered AS (SELECT least(id_a, id_b) AS id_a, greatest(id_a, id_b) AS id_b FROM listing_labels)
SELECT (row_number() OVER (ORDER BY round(abs(score - 0.5), 9), id_a, id_b))::INT AS queue_no,
       id_a, id_b, score, a.fields AS fields_a, b.fields AS fields_b
FROM ({PAIR_SCORES}) ANTI JOIN answered USING (id_a, id_b)
JOIN records a ON a.id = id_a JOIN records b ON b.id = id_b
QUALIFY queue_no <= 100
"""

LABEL_CONFLICTS = f"""
WITH labelled AS ({TRAINING_PAIRS}),
grouped AS ({connected_components_sql("SELECT DISTINCT id FROM listings", "FROM labelled WHERE is_match")})
SELECT id_a, id_b, label_no, a.entity_id AS group_id, a.cluster_size AS group_size
FROM labelled JOIN grouped a ON a.id = id_a JOIN grouped b ON b.id = id_b
WHERE NOT is_match AND a.entity_id = b.entity_id
"""

LEARNABLE_ENTRIES = f"""
WITH library AS ({LIBRARY_ENTRIES}),
single AS (FROM library WHERE split_part(rule_name, '.', 2) NOT IN ('tokens', 'grams'))
SELECT record_id, rule_name, [block_key] AS block_key FROM library
UNION ALL
SELECT record_id, a.rule_name || '+' || b.rule_name, [a.block_key, b.block_key]
FROM single a JOIN single b USING (record_id)
WHERE split_part(a.rule_name, '.', 1) < split_part(b.rule_name, '.', 1)
"""

_RULE_CTES = f"""
entries AS MATERIALIZED ({LEARNABLE_ENTRIES}),
labelled AS MATERIALIZED ({TRAINING_PAIRS}),
costs AS MATERIALIZED (
    SELECT rule_name, sum(n * (n - 1) // 2)::BIGINT AS comparisons
    FROM (SELECT rule_name, count(*) AS n FROM entries GROUP BY rule_name, block_key)
    GROUP BY rule_name
),
covers AS MATERIALIZED (
    SELECT DISTINCT a.rule_name, id_a, id_b, label_no, is_match
    FROM labelled JOIN entries a ON a.record_id = id_a
    SEMI JOIN entries b
      ON b.record_id = id_b AND b.rule_name = a.rule_name AND b.block_key = a.block_key
)
"""

RULE_COST_AND_COVERAGE = f"""
WITH {_RULE_CTES}
SELECT rule_name, coalesce(comparisons, 0) AS comparisons,
       count(*) FILTER (is_match) AS matches_covered,
       count(*) FILTER (NOT is_match) AS non_matches_covered
FROM (SELECT unnest({[rule.name for rule in LEARNABLE_RULES]}) AS rule_name)
LEFT JOIN costs USING (rule_name) LEFT JOIN covers USING (rule_name)
GROUP BY 1, 2
"""

_GREEDY_SELECTION_CTE = """
choices(round_no, rule_name, comparisons, gain, covered) AS (
    SELECT 0, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT, []::BIGINT[]
    UNION ALL
    (SELECT round_no + 1, costs.rule_name, costs.comparisons, count(*), covered || list(label_no)
     FROM choices
     JOIN covers ON is_match AND NOT list_contains(covered, label_no)
     JOIN costs ON costs.rule_name = covers.rule_name
     WHERE costs.comparisons <= 20 * (SELECT count(DISTINCT id) FROM listings)
       AND 100 * len(covered) < 95 * (SELECT count(*) FROM labelled WHERE is_match)
     GROUP BY round_no, costs.rule_name, costs.comparisons, covered
     ORDER BY count(*) / (costs.comparisons + 1) DESC, costs.rule_name
     LIMIT 1)
)
"""

LEARNED_RULES = f"""
WITH RECURSIVE {_RULE_CTES}, {_GREEDY_SELECTION_CTE}
SELECT round_no, rule_name, comparisons, gain,
       len(covered) / (SELECT count(*) FROM labelled WHERE is_match) AS covered_share
FROM choices WHERE round_no > 0
"""

LEARNED_RULE_PAIRS = f"""
WITH RECURSIVE {_RULE_CTES}, {_GREEDY_SELECTION_CTE},
chosen AS MATERIALIZED (SELECT entries.*, round_no FROM entries JOIN choices USING (rule_name))
SELECT a.record_id AS id_a, b.record_id AS id_b, arg_min(a.rule_name, round_no) AS rule_name,
       count(DISTINCT round_no)::INT AS n_rules
FROM chosen a JOIN chosen b USING (round_no, block_key)
WHERE a.record_id < b.record_id
GROUP BY 1, 2
"""
