"""DuckDB reference queries for the bibliography jobs that do not require training."""

from twinfold.plans.listings_sql import cleaned, union_all
from twinfold.plans.matching_sql import edit_similarity_sql
from twinfold.sources.tables import LOOKUPS

_LOOKUP_JOINS = " ".join(
    f"LEFT JOIN {name} ON {name}.id = {name}_id" for name in LOOKUPS
)

LOOKUP_ROWS = union_all(
    f"SELECT '{name}' AS lookup_name, id, name FROM {name}" for name in LOOKUPS
)

PAIR_STATUSES = """
WITH pairs AS (
    SELECT *, list_name = 'train' AS training,
           least(key1, key2) AS low, greatest(key1, key2) AS high
    FROM publication_pairs
)
SELECT pair_no, list_name,
       CASE WHEN coalesce(key1, '') = '' OR coalesce(key2, '') = '' THEN 'missing_key'
            WHEN key1 NOT IN (SELECT pkey FROM publications)
              OR key2 NOT IN (SELECT pkey FROM publications) THEN 'unknown_key'
            WHEN key1 = key2 THEN 'self_pair'
            WHEN training AND label IS NULL THEN 'unlabelled'
            WHEN training AND count(DISTINCT label) OVER same_pair = 2 THEN 'conflict'
            WHEN pair_no > min(pair_no) FILTER (NOT training OR label IS NOT NULL) OVER same_pair
            THEN 'repeat'
            ELSE 'ok' END AS status
FROM pairs
WINDOW same_pair AS (PARTITION BY list_name, low, high)
"""

_UNKNOWN_LOOKUPS = ", ".join(
    f"if({name}_id IS NOT NULL AND {name}.id IS NULL, '{name}', NULL)"
    for name in LOOKUPS
)

ENRICHED_PUBLICATIONS = f"""
SELECT pid, pkey, pauthor, ptitle, pyear,
       {", ".join(f"{name}.name AS {name}_name" for name in LOOKUPS)},
       list_sort(list_distinct([{_UNKNOWN_LOOKUPS}])) AS unknown_lookups
FROM (SELECT DISTINCT * FROM publications) {_LOOKUP_JOINS}
"""

PUBLICATION_RECORDS = f"""
SELECT pkey, pid, {cleaned("ptitle")} AS title, {cleaned("pauthor")} AS authors,
       {cleaned("peditor")} AS editors, {cleaned("ppublisher")} AS publisher,
       {cleaned("pseries")} AS series, {cleaned("paddress")} AS address,
       abs(pyear::BIGINT) AS pub_year, {cleaned("ptype.name")} AS type_name,
       coalesce({cleaned("pjournal.name")}, {cleaned("pbooktitle.name")},
                {cleaned("pjournalfull.name")}, {cleaned("pbooktitlefull.name")}) AS venue
FROM (FROM publications QUALIFY row_number() OVER (PARTITION BY pkey ORDER BY pid DESC) = 1)
{_LOOKUP_JOINS}
"""

_LOOKUP_USES = union_all(
    f"SELECT DISTINCT '{name}' AS lookup_name, {name}_id AS id, pid FROM publications"
    for name in LOOKUPS
)

SPELLING_VARIANTS = f"""
WITH counted AS (
    SELECT lookup_name, id, {cleaned("name")} AS clean_name, count(pid) AS n_entries
    FROM ({LOOKUP_ROWS}) LEFT JOIN ({_LOOKUP_USES}) USING (lookup_name, id)
    GROUP BY lookup_name, id, name
)
SELECT lookup_name, id, clean_name, min(id) OVER spelling AS canonical_id, n_entries,
       (sum(n_entries) OVER spelling)::BIGINT AS n_group_entries
FROM counted
WINDOW spelling AS (PARTITION BY lookup_name, clean_name, if(clean_name IS NULL, id, NULL))
"""

_SIDE_BY_SIDE_COLUMNS = ", ".join(
    f"{alias}.{name} AS {name}_{side}"
    for alias, side in (("a", 1), ("b", 2))
    for name in ("pid", "title", "authors", "pub_year", "type_name", "venue")
)

PAIRS_SIDE_BY_SIDE = f"""
WITH records AS ({PUBLICATION_RECORDS})
SELECT pair_no, list_name, key1, key2, label, {_SIDE_BY_SIDE_COLUMNS}
FROM publication_pairs LEFT JOIN records a ON a.pkey = key1 LEFT JOIN records b ON b.pkey = key2
"""


def _jaccard_sql(column: str) -> str:
    intersection_size = f"len(list_intersect(a.{column}, b.{column}))"
    return f"coalesce({intersection_size} / nullif(len(list_distinct(a.{column} || b.{column})), 0), 0)"


PUBLICATION_PAIR_FEATURES = f"""
WITH records AS (
    SELECT *, regexp_extract_all(authors, '[a-z0-9][a-z0-9]+') AS author_words,
           regexp_extract_all(concat_ws(' ', title, authors), '[a-z0-9][a-z0-9]+') AS text_words
    FROM ({PUBLICATION_RECORDS})
)
SELECT pair_no, {edit_similarity_sql("title")} AS title_sim,
       {_jaccard_sql("author_words")} AS author_sim, {_jaccard_sql("text_words")} AS text_sim,
       a.pub_year = b.pub_year AS same_year, a.type_name = b.type_name AS same_type,
       a.venue = b.venue AS same_venue
FROM publication_pairs JOIN records a ON a.pkey = key1 JOIN records b ON b.pkey = key2
"""

PUBLICATION_CANDIDATE_PAIRS = f"""
WITH records AS (
    SELECT pkey, pub_year, regexp_replace(title, '[^a-z0-9]', '', 'g')[1:20] AS title_key,
           list_sort(list_distinct(regexp_extract_all(authors, '[a-z0-9]+'))) AS names
    FROM ({PUBLICATION_RECORDS})
)
SELECT key1, key2, bool_or(on_title) AS by_title, bool_or(NOT on_title) AS by_authors
FROM (
    SELECT a.pkey AS key1, b.pkey AS key2, true AS on_title
    FROM records a JOIN records b USING (title_key) WHERE length(title_key) = 20
    UNION ALL
    SELECT a.pkey, b.pkey, false
    FROM records a JOIN records b USING (names, pub_year) WHERE len(names) > 0
)
WHERE key1 < key2
GROUP BY key1, key2
"""
