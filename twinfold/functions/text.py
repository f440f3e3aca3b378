"""Text normalization and splitting into tokens, words and character n-grams."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and punctuation that have an ASCII equivalent but no canonical decomposition.
_ONE_CHAR_REPLACEMENTS = {
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "\N{LEFT SINGLE QUOTATION MARK}": "'",
    "\N{RIGHT SINGLE QUOTATION MARK}": "'",
    "\N{LEFT DOUBLE QUOTATION MARK}": '"',
    "\N{RIGHT DOUBLE QUOTATION MARK}": '"',
    "\N{EN DASH}": "-",
    "\N{NO-BREAK SPACE}": " ",
}
_TWO_CHAR_REPLACEMENTS = {"ß": "ss", "æ": "ae", "œ": "oe"}

_WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
_CODE_POINTS_WITH_CASE = range(0x1F000)
# Matches printable ASCII with no leading or trailing space or quote.
_STRIPPED_ASCII = r"""\A(?![ "'])[ -~]*+(?<![ "'])\z"""


def _fold_character(character: str) -> str:
    base = unicodedata.normalize("NFD", character)[0]
    if base != character and unicodedata.name(base, "").startswith("LATIN"):
        character = base
    character = character.lower()
    return _ONE_CHAR_REPLACEMENTS.get(character, character)


@cache
def _folding_table() -> tuple[str, str]:
    """Build the matching and replacement strings for ``translate``.

    Combining marks come last and have no replacement, so ``translate`` deletes them.
    """
    folded_pairs = (
        (old, _fold_character(old)) for old in map(chr, _CODE_POINTS_WITH_CASE)
    )
    replacements = {old: new for old, new in folded_pairs if old != new}
    return "".join(replacements) + _COMBINING_MARKS, "".join(replacements.values())


def _replace(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def fold(text: Column | str) -> Column:
    """Lowercase the text, strip accents from Latin letters and normalize quotes and dashes.

    Case and accents are folded in a single pass with one lookup table, independent of executor
    locale. Spark's ``lower`` takes many seconds to load its tables on each new executor, so it is
    used only for text containing a capital sigma, the one letter whose lowercase form depends on
    its position in a word.
    """
    text = F.col(text) if isinstance(text, str) else text
    text = F.when(F.contains(text, F.lit("Σ")), F.lower(text)).otherwise(text)
    text = F.translate(text, *_folding_table())
    for letter, replacement in _TWO_CHAR_REPLACEMENTS.items():
        text = _replace(text, letter, replacement)
    return text


def normalize_line_endings(text: Column | str) -> Column:
    """Convert CRLF and CR to LF."""
    return _replace(_replace(text, "\r\n", "\n"), "\r", "\n")


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive spaces into one. Tabs are preserved."""
    return F.regexp_replace(text, " {2,}", " ")


def newlines_to_spaces(text: Column | str) -> Column:
    return _replace(text, "\n", " ")


def strip_white_space(text: Column | str) -> Column:
    """Strip all leading and trailing ASCII whitespace; ``trim`` strips only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def strip_quotes(text: Column | str) -> Column:
    """Strip outer double quotes, then outer single quotes."""
    return F.btrim(F.btrim(text, F.lit('"')), F.lit("'"))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Normalize a field so that comparisons ignore case, accents, outer quotes and padding.

    This is not idempotent, because spaces are collapsed before line breaks are converted to
    spaces. Clean each value once, at ingestion.

    Printable ASCII with nothing to strip or collapse takes a fast path that only lowercases it,
    since the other steps would have no effect.
    """
    text = (F.col(text) if isinstance(text, str) else text).cast("string")
    normalized = newlines_to_spaces(collapse_spaces(fold(normalize_line_endings(text))))
    stripped = strip_white_space(strip_quotes(strip_white_space(normalized)))
    is_clean_ascii = text.rlike(_STRIPPED_ASCII) & ~text.contains("  ")
    lowercased = F.when(
        text.rlike("[A-Z]"), F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return empty_to_null(
        F.when(is_clean_ascii, lowercased.otherwise(text)).otherwise(stripped)
    )


def split_at_spaces(text: Column | str) -> Column:
    """Split on every space, keeping empty strings so that the text can be reconstructed."""
    return F.split(text, " ", -1)


def tokens(text: Column | str) -> Column:
    """Return the non-empty space-delimited tokens in order, including duplicates."""
    return F.array_remove(split_at_spaces(text), "")


def first_token(text: Column | str) -> Column:
    """Return the first of the ``tokens`` without splitting the rest, or null if there is none."""
    return empty_to_null(F.make_valid_utf8(F.substring_index(F.ltrim(text), " ", 1)))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract runs of at least ``min_length`` of a-z and 0-9, in order, including duplicates."""
    return F.regexp_extract_all(text, F.lit(f"[a-z0-9]{{{min_length},}}"), 0)


def grams(text: Column | str, size: int) -> Column:
    """Return all n-grams of ``size`` code points in order, or none if the text is too short."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)


def digits(text: Column | str) -> Column:
    """Extract the digits 0-9 as a single string, or null if there are none."""
    return empty_to_null(F.regexp_replace(text, "[^0-9]+", ""))


def first_number(text: Column | str) -> Column:
    """Extract the first run of digits without leading zeros, or null if there is none."""
    return empty_to_null(F.regexp_extract(text, "0*([0-9]+)", 1))


def phone_numbers(text: Column | str, min_digits: int = 7) -> Column:
    """Extract the digits of each phone number in a slash-delimited field."""
    numbers = F.regexp_replace(text, "[^0-9/]+", "")
    return F.regexp_extract_all(numbers, F.lit(f"[0-9]{{{min_digits},}}"), 0)
