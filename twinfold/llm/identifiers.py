"""Detection of direct identifiers (PII): email addresses, IPv4 addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# If the pattern fails right after its leading run, no later start within that run can match.
# (*SKIP) avoids those retries, which keeps the search linear on very long words and numbers.
EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
IP_PATTERN = regex.compile(r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Java regex prefilter with no false negatives. It matches a required fragment of an email address,
# phone number, IPv4 address or card number, and is only attempted at a digit or "@".
PREFILTER_PATTERN = (
    r"[0-9@](?:(?<=[A-Za-z0-9._%+-]@)[A-Za-z0-9-]++\.|(?<=\+[0-9])"
    r"|(?:\.[0-9]++){3}|(?:[ -]?[0-9]){15})"
)


class Span(NamedTuple):
    """Code point range of an identifier, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _normalize_email(value: str) -> str | None:
    return value.lower()


def _normalize_ip(value: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card(value: str) -> str | None:
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return None
    luhn_terms = (
        int(digit) << index % 2 for index, digit in enumerate(reversed(digits))
    )
    return (
        digits if sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0 else None
    )


def _normalize_phone(value: str) -> str | None:
    digits = _extract_digits(value)
    return digits if 8 <= len(digits) <= 15 else None


# Maps each kind to (pattern, normalizer). A normalizer returns None if the match is invalid.
IDENTIFIER_KINDS = {
    "email": (EMAIL_PATTERN, _normalize_email),
    "ip": (IP_PATTERN, _normalize_ip),
    "card": (CARD_PATTERN, _normalize_card),
    "phone": (PHONE_PATTERN, _normalize_phone),
}


def find_identifiers(text: str) -> Iterator[tuple[Span, str]]:
    """Yield the span and normalized value of each valid leftmost, non-overlapping match, by kind."""
    for kind, (pattern, normalize) in IDENTIFIER_KINDS.items():
        for match in pattern.finditer(text):
            if normalized := normalize(match[0]):
                yield Span(kind, *match.span()), normalized
