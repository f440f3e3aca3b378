"""Field-level similarity features for record pairs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinfold.functions import text
from twinfold.functions.alignment import Gaps, alignment_distances
from twinfold.functions.quoting import identifier


def _local_phone_numbers(value: Column) -> Column:
    """Extract each phone number's last seven digits, so a missing area code still matches."""
    numbers = F.regexp_replace(value, r"(?:x|ext)[^/]*|[^0-9/]", "")
    return F.array_distinct(
        F.regexp_extract_all(numbers, F.lit("([0-9]{7})(?:/|$)"), 1)
    )


_VIEWS: dict[str, Callable[[Column], Column]] = {
    "value": lambda value: value,
    "words": lambda value: F.array_distinct(text.words(value, min_length=2)),
    "grams": lambda value: F.array_distinct(text.grams(value, 3)),
    "first_number": text.first_number,
    "local_numbers": _local_phone_numbers,
}

_INTERSECTION_SIZE_SQL = "size(array_intersect({a}, {b}))"
_BOTH_NON_EMPTY_SQL = "size({a}) > 0 AND size({b}) > 0"
_MEASURES = {
    "edit": (
        "CASE WHEN {a} = {b} THEN 1D WHEN {a} <> {b} "
        "THEN 1 - {distance} / greatest(length({a}), length({b})) ELSE 0D END"
    ),
    "equal": "if({a} = {b}, 1, 0)",
    "present": "if({a} IS NOT NULL AND {b} IS NOT NULL, 1, 0)",
    "close": "if(abs({a} - {b}) <= 1, 1, 0)",
    "jaccard": f"if({_BOTH_NON_EMPTY_SQL}, {_INTERSECTION_SIZE_SQL} / size(array_union({{a}}, {{b}})), 0D)",
    "containment": f"if({_BOTH_NON_EMPTY_SQL}, {_INTERSECTION_SIZE_SQL} / least(size({{a}}), size({{b}})), 0D)",
    "filled": f"if({_BOTH_NON_EMPTY_SQL}, 1, 0)",
}


def char_bitmask(column: str) -> Column:
    """Return a 64-bit mask of which of 32 character classes occur in a string, and which repeat."""
    # Spark interprets the lambda for every character, so it references the character only once.
    class_bits = f"shiftleft({1 << 32 | 1}L, ascii(letter) & 31)"
    merge_sql = f"(seen, letter) -> seen | ({class_bits} & (shiftleft(seen, 32) | {(1 << 32) - 1}L))"
    return F.expr(
        f"aggregate(array_remove(split({identifier(column)}, ''), ''), 0L, {merge_sql})"
    )


def edit_distance_lower_bound_sql(length_col: str, mask_col: str) -> str:
    """Return SQL for a lower bound on the edit distance.

    A character that occurs in only one of the strings requires an edit. The pair must have its
    lengths in ``length_col`` and its ``char_bitmask`` values in ``mask_col``, with the suffixes
    ``_a`` and ``_b``.
    """
    a, b = (
        f"{length_col}_{x} - bit_count({mask_col}_{x} & ~{mask_col}_{y})"
        for x, y in ("ab", "ba")
    )
    return f"(greatest({length_col}_a, {length_col}_b) - least({a}, {b}))"


@dataclass(frozen=True)
class Feature:
    """A similarity feature in [0, 1] for a record pair. It is 0 if either value is missing.

    ``view`` is computed once per record from ``fields``, which are concatenated with spaces:
    ``value``, ``first_number``, or the sets ``words``, ``grams`` and ``local_numbers``.

    ``measure`` is computed per pair. For scalars: ``edit`` (1 minus the Levenshtein distance
    divided by the longer length), ``equal``, ``close`` (numbers at most 1 apart) and ``present``.
    For sets: ``jaccard``, ``containment`` (intersection size divided by the smaller set's size) and
    ``filled``. ``present`` and ``filled`` let a model distinguish missing values from mismatches.

    With ``gaps``, ``edit`` aligns the values using these gap open and gap extension penalties. With
    ``at_least``, the feature is 1 if the measure, rounded to 9 decimals, meets that threshold, and
    0 otherwise.
    """

    name: str
    measure: str
    fields: tuple[str, ...]
    view: str = "value"
    gaps: Gaps | None = None
    at_least: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in _MEASURES:
            raise ValueError(f"Unknown measure: {self.measure!r}")
        if self.view not in _VIEWS:
            raise ValueError(f"Unknown view: {self.view!r}")
        if self.gaps and self.measure != "edit":
            raise ValueError(f"The measure {self.measure!r} has no gaps.")

    @property
    def is_costly(self) -> bool:
        return self.measure in ("edit", "jaccard", "containment")

    @property
    def input_name(self) -> str:
        """The name of the per-record input column, shared by features with the same input."""
        if self.view == "value" and len(self.fields) == 1:
            return self.fields[0]
        return f"{self.view}_of_{'_and_'.join(self.fields)}"

    def input_column(self) -> Column:
        columns = [identifier(field) for field in self.fields]
        if len(columns) == 1:
            return _VIEWS[self.view](F.col(columns[0]))
        return _VIEWS[self.view](text.empty_to_null(F.concat_ws(" ", *columns)))

    def ceiling_inputs(self, prefix: str) -> dict[str, Column]:
        """Return the extra per-record columns required by ``ceiling_sql``, keyed by name."""
        if self.measure != "edit":
            return {}
        return {
            f"{prefix}_length": F.length(identifier(self.input_name)),
            f"{prefix}_letters": char_bitmask(self.input_name),
        }

    def ceiling_sql(self, prefix: str) -> str:
        """Return SQL for an upper bound on the feature that costs a few instructions per pair."""
        if self.measure != "edit":
            return "1"
        min_distance = edit_distance_lower_bound_sql(
            f"{prefix}_length", f"{prefix}_letters"
        )
        if self.gaps:
            min_distance = f"{min(self.gaps[1], 1)}D * {min_distance}"
        upper_bound = f"coalesce(1 - {min_distance} / greatest({prefix}_length_a, {prefix}_length_b, 1), 0)"
        return self._stepped(upper_bound)

    def pair_inputs(self) -> dict[str, Column]:
        """Return the per-pair columns that ``sql`` needs but SQL cannot compute, keyed by name."""
        if not self.gaps:
            return {}
        return {self._distance_name: alignment_distances(*self._sides, [self.gaps])[0]}

    def sql(self) -> str:
        """Return SQL that computes the feature from input columns suffixed ``_a`` and ``_b``."""
        a, b = self._sides
        distance = f"levenshtein({a}, {b})"
        if self.gaps:
            max_length = f"greatest(length({a}), length({b}))"
            distance = f"least({identifier(self._distance_name)}, {max_length})"
        return self._stepped(
            _MEASURES[self.measure].format(a=a, b=b, distance=distance)
        )

    @property
    def _sides(self) -> list[str]:
        return [identifier(f"{self.input_name}_{side}") for side in "ab"]

    @property
    def _distance_name(self) -> str:
        return f"_distance_{self.name}"

    def _stepped(self, value: str) -> str:
        return (
            value
            if self.at_least is None
            else f"if({value} >= {self.at_least}D - 5e-10, 1, 0)"
        )
