"""DuckDB SQL for word frequencies."""

WORDS = "SELECT doc_id, unnest(string_split(text, ' ')) AS word FROM documents"

WORD_OCCURRENCES = f"SELECT word, count(*) AS occurrences FROM ({WORDS}) GROUP BY word"

WORD_COUNT = f"""
SELECT word, occurrences, rank() OVER (ORDER BY occurrences DESC) AS count_rank
FROM ({WORD_OCCURRENCES})
"""

WORD_AND_DOCUMENT_COUNTS = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents
FROM ({WORDS})
GROUP BY word
"""
