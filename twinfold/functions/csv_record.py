"""Strict parsing of single RFC 4180 records.

Spark's ``from_csv`` silently repairs malformed quoting, so it is unsuitable for validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of field length.
_NEXT_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_INTEGER_PATTERN = r"\A *([+-]?[0-9]+) *\z"


def leading_fields(line: Column | str) -> Column:
    """Return a record's fields, still quoted, stopping before the first malformed field."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def unquote(field: Column) -> Column:
    """Return the unquoted value of a well-formed field, or null if it is empty."""
    unquoted = F.regexp_replace(field, r'\A"|"\z', "")
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))


def try_parse_id(text: Column | str) -> Column:
    """Parse an optionally signed, space-padded integer as a bigint. Return null if invalid."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_id(text: Column | str) -> Column:
    """Like ``try_parse_id``, but fail the job on invalid input."""
    message = F.concat(
        F.lit("Id is not an integer: "), F.coalesce(text, F.lit("(empty)"))
    )
    return F.coalesce(try_parse_id(text), F.raise_error(message))
