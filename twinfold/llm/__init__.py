"""Text corpus preparation for LLM training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Nothing else
in the library depends on this package.
"""
