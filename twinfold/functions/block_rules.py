"""Blocking rules that map a cleaned record to zero or more blocking keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinfold.functions import text
from twinfold.functions.quoting import identifier, string_literal


def _letters_prefix(value: Column, size: int) -> Column:
    alphanumeric = F.regexp_replace(value, "[^a-z0-9]+", "")
    return text.empty_to_null(F.regexp_extract(alphanumeric, f"^.{{{size}}}", 0))


def _word_set(value: Column) -> Column:
    return text.empty_to_null(
        F.array_join(F.sort_array(F.array_distinct(text.words(value))), " ")
    )


def _unicode_words(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _longest_word(value: Column) -> Column:
    def with_length(word: Column) -> Column:
        return F.struct(F.length(word).alias("length"), word.alias("word"))

    return F.array_max(F.transform(_unicode_words(value), with_length))["word"]


def _initials(value: Column) -> Column:
    first_chars = F.transform(
        _unicode_words(value), lambda word: F.substring(word, 1, 1)
    )
    return text.empty_to_null(F.array_join(F.sort_array(first_chars), ""))


_SINGLE_KEY_KINDS: dict[str, Callable[[Column, Any], Column]] = {
    "whole": lambda value, _: value.cast("string"),
    "prefix": lambda value, size: F.substring(value, 1, size),
    "first_token": lambda value, _: text.first_token(value),
    "digits": lambda value, _: text.digits(value),
    "letters_prefix": _letters_prefix,
    "word_set": lambda value, _: _word_set(value),
    "first_letter": lambda value, _: F.substring(value, 1, 1),
    "suffix": lambda value, size: F.right(value, F.lit(size)),
    "initials": lambda value, _: _initials(value),
    "longest_word": lambda value, _: _longest_word(value),
    "first_number": lambda value, _: text.first_number(value),
    "last_digits": lambda value, size: F.right(text.digits(value), F.lit(size)),
}
_MULTI_KEY_KINDS: dict[str, Callable[[Column, Any], Column]] = {
    "tokens": lambda value, _: text.tokens(value),
    "grams": text.grams,
    "phone_numbers": text.phone_numbers,
}
_SIZED_KINDS = {
    "prefix",
    "suffix",
    "letters_prefix",
    "last_digits",
    "grams",
    "phone_numbers",
}


@dataclass(frozen=True)
class KeyPart:
    """A transform that derives blocking keys from a field. A null field produces no keys.

    Single-key kinds: ``whole``; ``prefix`` and ``suffix`` (up to ``size`` characters);
    ``first_letter``; ``first_token``; ``longest_word``; ``word_set``; ``initials`` (in any order);
    ``letters_prefix`` (exactly ``size`` alphanumeric characters); ``digits``; ``last_digits`` (up
    to ``size``); ``first_number`` (without leading zeros).
    Multi-key kinds: ``tokens``; ``grams`` (of ``size`` characters); ``phone_numbers`` (of at
    least ``size`` digits).

    With ``or_field``, a single-key kind emits a key per field, so swapped values still match.
    """

    field: str
    kind: str
    size: int | None = None
    or_field: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in _SINGLE_KEY_KINDS and self.kind not in _MULTI_KEY_KINDS:
            raise ValueError(f"Unknown kind of key: {self.kind!r}")
        if self.kind in _SIZED_KINDS and (self.size is None or self.size < 1):
            raise ValueError(f"A key of kind {self.kind!r} needs a positive size.")
        if self.or_field and self.kind not in _SINGLE_KEY_KINDS:
            raise ValueError(f"A key of kind {self.kind!r} takes only one field.")

    @property
    def fields(self) -> tuple[str, ...]:
        return (self.field, self.or_field) if self.or_field else (self.field,)

    @property
    def name(self) -> str:
        return f"{'|'.join(self.fields)}.{self.kind}"

    @property
    def has_one_key(self) -> bool:
        return self.kind in _SINGLE_KEY_KINDS and not self.or_field

    @property
    def is_grams(self) -> bool:
        return self.kind == "grams"

    def uncut(self) -> Column:
        """Return the field as valid UTF-8, for steps that generate their own n-grams."""
        return F.make_valid_utf8(F.col(identifier(self.field)).cast("string"))

    def column(self) -> Column:
        """Return a nullable string for a single-key part, or a nullable array of distinct keys."""
        values = [F.col(identifier(field)) for field in self.fields]
        if self.kind in _MULTI_KEY_KINDS:
            return F.array_distinct(_MULTI_KEY_KINDS[self.kind](values[0], self.size))
        keys = [_SINGLE_KEY_KINDS[self.kind](value, self.size) for value in values]
        return (
            F.array_distinct(F.array_compact(F.array(*keys)))
            if self.or_field
            else keys[0]
        )


@dataclass(frozen=True)
class FunctionPart:
    """A key part computed by a Python function that receives a record's ``fields`` as a dict."""

    fields: tuple[str, ...]
    function: Callable[[dict[str, Any]], Iterable[str] | None]
    has_one_key = False
    is_grams = False

    def column(self) -> Column:
        key_fn = self.function

        @F.arrow_udf("array<string>")
        def custom_keys(records: pa.Array) -> pa.Array:
            keys = [
                sorted(set(key_fn(record) or ()) - {None})
                for record in records.to_pylist()
            ]
            return pa.array(keys, pa.list_(pa.string()))

        return custom_keys(F.struct(*map(identifier, self.fields)))


@dataclass(frozen=True)
class BlockRule:
    """A named blocking rule: one key part, or a conjunction of single-key parts.

    Two records share a conjunction's composite key only if every part matches. With a
    ``separator`` the parts are simply joined by it, which is more readable but lets
    (``a:b``, ``c``) collide with (``a``, ``b:c``). A rule added to finalized settings
    (``is_added``) prefixes its keys with its name to avoid collisions with other rules' keys.
    """

    name: str
    parts: tuple[KeyPart | FunctionPart, ...]
    separator: str | None = None
    is_added: bool = False

    def __post_init__(self) -> None:
        if not self.parts:
            raise ValueError(f"Rule {self.name!r} has no parts.")
        if len(self.parts) > 1 and not self.has_one_key:
            raise ValueError(
                f"Rule {self.name!r} combines a part that has several keys."
            )

    @property
    def has_one_key(self) -> bool:
        return all(part.has_one_key for part in self.parts)

    @property
    def fields(self) -> list[str]:
        return [field for part in self.parts for field in part.fields]

    def keys_sql(self, part_columns: Mapping[KeyPart | FunctionPart, str]) -> str:
        """Return SQL for the rule's key array, given the column name of each computed part."""
        if self.is_added:
            keys = replace(self, is_added=False).keys_sql(part_columns)
            return f"transform({keys}, key -> concat({string_literal(self.name)}, '=', key))"
        *leading, last = [part_columns[part] for part in self.parts]
        if not self.has_one_key:
            return f"coalesce({last}, array())"
        if self.separator is None:
            concat_args = [f"length({column}), ':', {column}" for column in leading]
        else:
            concat_args = [
                f"{column}, {string_literal(self.separator)}" for column in leading
            ]
        any_null = " OR ".join(f"{column} IS NULL" for column in [*leading, last])
        return (
            f"if({any_null}, array(), array(concat({', '.join([*concat_args, last])})))"
        )

    def shares_key_sql(self, part_columns: Mapping[KeyPart | FunctionPart, str]) -> str:
        """Return SQL testing if a pair shares a key, using part columns suffixed ``_a``/``_b``."""
        if self.has_one_key and self.separator is None:
            columns = [part_columns[part] for part in self.parts]
            return " AND ".join(f"{column}_a = {column}_b" for column in columns)
        a, b = (
            {part: f"{name}_{side}" for part, name in part_columns.items()}
            for side in "ab"
        )
        return f"arrays_overlap({self.keys_sql(a)}, {self.keys_sql(b)})"


def conjunction(*parts: KeyPart) -> BlockRule:
    """Build a rule that requires all ``parts`` to match, named after those parts."""
    sorted_parts = tuple(sorted(parts, key=lambda part: part.name))
    return BlockRule("+".join(part.name for part in sorted_parts), sorted_parts)


def custom_rule(
    name: str,
    fields: Sequence[str],
    function: Callable[[dict[str, Any]], Iterable[str] | None],
) -> BlockRule:
    """A rule from any Python function of a record. It cannot be saved with settings."""
    return BlockRule(name, (FunctionPart(tuple(fields), function),))


def rule_name(rules: Sequence[BlockRule], rule_id: str = "rule_id") -> Column:
    """Look up a rule's name, using the SQL expression ``rule_id`` as an index into ``rules``."""
    names = ", ".join(string_literal(rule.name) for rule in rules)
    return F.expr(f"cast(array({names}) AS array<string>)[{rule_id}] AS rule_name")


def rule_library(
    text_fields: Sequence[str], code_fields: Sequence[str]
) -> tuple[BlockRule, ...]:
    """Return the standard single-field rules for free text and for codes such as ZIP codes."""
    code_kinds = [("whole", None), ("digits", None)]
    text_kinds = [
        *code_kinds,
        ("prefix", 7),
        ("first_token", None),
        ("tokens", None),
        ("grams", 4),
    ]
    return tuple(
        conjunction(KeyPart(field, kind, size))
        for fields, kinds in [(text_fields, text_kinds), (code_fields, code_kinds)]
        for field in fields
        for kind, size in kinds
    )


def with_conjunctions(library: Sequence[BlockRule]) -> tuple[BlockRule, ...]:
    """Extend the library with all pairwise conjunctions of single-key rules on disjoint fields."""
    single_key_rules = [rule for rule in library if rule.has_one_key]
    return tuple(library) + tuple(
        conjunction(*left.parts, *right.parts)
        for left, right in combinations(single_key_rules, 2)
        if set(left.fields).isdisjoint(right.fields)
    )
