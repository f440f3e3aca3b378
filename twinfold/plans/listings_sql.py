"""DuckDB SQL for cleaning and profiling the listings."""

from twinfold.plans.presets import LISTING_FIELDS, MATCH_FIELDS


def cleaned(expr: str) -> str:
    """Return SQL that normalizes a text expression."""
    text = rf"regexp_replace({expr}, '\r\n?', chr(10), 'g')"
    strip_latin_accents = (
        r"lambda c: if(regexp_matches(c, '\p{Latin}'), strip_accents(c), c)"
    )
    text = f"lower(array_to_string(list_transform(string_split({text}, ''), {strip_latin_accents}), ''))"
    text = rf"regexp_replace({text}, '[\x{{0300}}-\x{{036f}}]', '', 'g')"
    text = f"replace(replace(replace({text}, 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe')"
    text = f"""translate({text}, 'øłđ‘’“”–' || chr(160), 'old''''""- ')"""
    text = f"replace(regexp_replace({text}, ' +', ' ', 'g'), chr(10), ' ')"
    trim_pattern = r"'^[\t-\r\x1c- ]+|[\t-\r\x1c- ]+$'"
    text = f"""trim(trim(regexp_replace({text}, {trim_pattern}, '', 'g'), '"'), '''')"""
    return f"nullif(regexp_replace({text}, {trim_pattern}, '', 'g'), '')"


def cleaned_columns_sql(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{cleaned(field)} AS {field}" for field in fields)


def tokenize_sql(expr: str) -> str:
    return f"regexp_extract_all({expr}, '[^ ]+')"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


CLEAN_LISTINGS = (
    f"SELECT row_no, id, {cleaned_columns_sql(LISTING_FIELDS)} FROM listings"
)

LISTING_RECORDS = f"""
SELECT id, row_no, count(*) OVER (PARTITION BY id) AS n_rows,
       source_name, site_name, address, zip, phone
FROM ({CLEAN_LISTINGS})
QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
"""

FIELD_PROFILE = f"""
WITH raw AS (
    {union_all(f"SELECT '{f}' AS field_name, {f} AS raw FROM listings" for f in LISTING_FIELDS)}
),
cells AS (SELECT *, {cleaned("raw")} AS clean FROM raw),
top AS (
    SELECT field_name, clean AS top_value, count(*) AS top_count
    FROM cells WHERE clean IS NOT NULL
    GROUP BY field_name, clean
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY top_count DESC, clean) = 1
)
SELECT field_name, count(*) AS n_rows, count(*) - count(clean) AS n_missing,
       count(*) FILTER (raw IS DISTINCT FROM clean) AS n_changed,
       count(DISTINCT raw) AS n_distinct_raw, count(DISTINCT clean) AS n_distinct_clean,
       max(length(clean))::INT AS max_length, top_value, top_count
FROM cells LEFT JOIN top USING (field_name)
GROUP BY field_name, top_value, top_count
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT id, min(id) OVER copies AS keep_id, count(*) OVER copies AS group_size
FROM ({LISTING_RECORDS})
WHERE site_name IS NOT NULL OR address IS NOT NULL
WINDOW copies AS (PARTITION BY site_name, address, zip, phone)
QUALIFY group_size > 1
"""

FIELD_TOKEN_FREQUENCIES = f"""
WITH cells AS (UNPIVOT ({LISTING_RECORDS}) ON site_name, address INTO NAME field_name VALUE text),
sized AS (SELECT *, count(*) OVER (PARTITION BY field_name) AS n_filled FROM cells)
SELECT field_name, token, count(*) AS occurrences, count(DISTINCT id) AS n_records,
       ln(n_filled / count(DISTINCT id)) AS idf
FROM (SELECT *, unnest({tokenize_sql("text")}) AS token FROM sized)
GROUP BY field_name, token, n_filled
"""

NOTE_WORDS = """
SELECT unnest(words) AS word, row_no, generate_subscripts(words, 1)::INT AS word_no
FROM (SELECT row_no, string_split(notes, ' ') AS words FROM listings)
"""

LISTING_CHANGES = union_all(f"""
    (SELECT id, row_no, lag(row_no) OVER history AS previous_row_no, '{field}' AS field_name,
            lag({field}) OVER history AS old_value, {field} AS new_value
     FROM listings
     WINDOW history AS (PARTITION BY id ORDER BY row_no)
     QUALIFY previous_row_no IS NOT NULL AND old_value IS DISTINCT FROM new_value)
    """ for field in MATCH_FIELDS)

ZIP_TOTALS = f"""
SELECT coalesce(zip, '') AS zip, count(*) AS n_rows, count(phone) AS n_with_phone,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       first(site_name ORDER BY length(site_name) DESC NULLS LAST, site_name) AS longest_name
FROM ({CLEAN_LISTINGS})
GROUP BY 1
"""

NOTE_WORDS_WITH_SOURCES = f"""
SELECT id, source_name, word, row_no, word_no FROM listings JOIN ({NOTE_WORDS}) USING (row_no)
"""
