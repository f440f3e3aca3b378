"""Deduplication settings (blocking rules and a matcher) and their JSON serialization."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from twinfold.functions.block_rules import BlockRule, KeyPart
from twinfold.functions.comparison import Feature
from twinfold.sources.files import VersionedDocument

FIELD_KINDS = ("fuzzy", "exact", "phone")


@dataclass(frozen=True)
class Field:
    """An input column to match on, compared as ``fuzzy`` text, an ``exact`` code or a ``phone``.

    If ``may_be_missing`` is set, the matcher learns to distinguish missing values from mismatches.
    Rules and features refer to the field by ``name``, which is derived from ``header`` by default.
    """

    header: str
    kind: str = "fuzzy"
    may_be_missing: bool = True
    name: str = ""

    def __post_init__(self) -> None:
        if self.kind not in FIELD_KINDS:
            raise ValueError(
                f"A field is one of {', '.join(FIELD_KINDS)}, not {self.kind!r}."
            )
        if not self.name:
            escaped = re.sub(
                "[^a-z0-9 ]", lambda match: f"_{ord(match[0]):x}", self.header.lower()
            )
            object.__setattr__(self, "name", f"field_{escaped.replace(' ', '_')}")


@dataclass(frozen=True)
class Matcher:
    """A logistic model: the log odds of a match are ``intercept`` plus the weighted features."""

    features: tuple[Feature, ...]
    weights: tuple[float, ...]
    intercept: float

    def __post_init__(self) -> None:
        if len(self.features) != len(self.weights):
            raise ValueError("A matcher needs exactly one weight per feature.")


@dataclass(frozen=True)
class RuleCost:
    """A rule's comparison count at training time, and the matches it added over earlier rules."""

    rule_name: str
    comparisons: int
    matches_covered: int


@dataclass(frozen=True)
class GapCosts:
    """Affine gap penalties (open and per-character extend) for aligning values of ``field``."""

    field: str
    gap_open: float
    gap_extend: float

    @property
    def gaps(self) -> tuple[float, float]:
        return self.gap_open, self.gap_extend


@dataclass(frozen=True)
class AgreementLevelProbabilities:
    """The m- and u-probabilities of each agreement level of ``field``, lowest level first."""

    field: str
    among_matches: tuple[float, ...]
    among_non_matches: tuple[float, ...]


@dataclass(frozen=True)
class MixtureModel:
    """The match rate among candidate pairs, and each field's agreement probabilities by class."""

    match_share: float
    fields: tuple[AgreementLevelProbabilities, ...]


@dataclass(frozen=True)
class Settings:
    """Blocking rules, a matcher, or both.

    If ``scoped`` is set, blocking keys only match keys from the same rule. Otherwise a name key can
    match an equal address key, which catches records with swapped fields. Settings trained on a
    file also store its field definitions in ``declared``.

    ``costs`` holds the costs of the learned rules, and ``mixture`` the model that an estimated
    matcher was derived from. ``gap_costs`` apply to the fuzzy fields of the next trained matcher.
    """

    rules: tuple[BlockRule, ...] = ()
    scoped: bool = False
    matcher: Matcher | None = None
    declared: tuple[Field, ...] = ()
    costs: tuple[RuleCost, ...] = ()
    gap_costs: tuple[GapCosts, ...] = ()
    mixture: MixtureModel | None = None

    @property
    def fields(self) -> list[str]:
        """Fields used by blocking or matching. Records equal on these are treated identically."""
        components = [*self.rules, *(self.matcher.features if self.matcher else ())]
        return sorted({field for component in components for field in component.fields})

    @property
    def is_complete(self) -> bool:
        return bool(self.rules) and self.matcher is not None

    @property
    def added_rules(self) -> tuple[BlockRule, ...]:
        return tuple(rule for rule in self.rules if rule.is_added)

    def without_added_rules(self) -> Settings:
        added_names = {rule.name for rule in self.added_rules}
        rules = tuple(rule for rule in self.rules if not rule.is_added)
        costs = tuple(cost for cost in self.costs if cost.rule_name not in added_names)
        return replace(self, rules=rules, costs=costs)


def with_gap_costs(
    features: Iterable[Feature], costs: Iterable[GapCosts]
) -> tuple[Feature, ...]:
    """Apply each field's learned gap costs to the edit distance features on its value."""
    gaps_by_field = {cost.field: cost.gaps for cost in costs}
    return tuple(
        (
            replace(feature, gaps=gaps_by_field[feature.input_name])
            if feature.measure == "edit" and feature.input_name in gaps_by_field
            else feature
        )
        for feature in features
    )


def save_settings(spark: SparkSession, path: str, settings: Settings) -> None:
    """Save ``settings`` as the latest version under ``path``, retaining earlier versions."""
    for rule in settings.rules:
        if not all(isinstance(part, KeyPart) for part in rule.parts):
            raise ValueError(
                f"Rule {rule.name!r} is a Python function and cannot be saved."
            )
    document = VersionedDocument(spark, path)
    document.write(asdict(settings), after=document.read()[0])


def find_settings(spark: SparkSession, path: str) -> Settings | None:
    """Return the latest settings saved under ``path``, or None if there are none."""
    _, saved = VersionedDocument(spark, path).read()
    if saved is None:
        return None
    return Settings(
        tuple(_rule_from_json(**rule) for rule in saved["rules"]),
        saved["scoped"],
        saved["matcher"] and matcher_from_json(saved["matcher"]),
        tuple(Field(**field) for field in saved.get("declared", ())),
        tuple(RuleCost(**cost) for cost in saved.get("costs", ())),
        tuple(GapCosts(**costs) for costs in saved.get("gap_costs", ())),
        saved.get("mixture") and _mixture_from_json(**saved["mixture"]),
    )


def load_settings(spark: SparkSession, path: str) -> Settings:
    settings = find_settings(spark, path)
    if settings is None:
        raise FileNotFoundError(f"No settings are saved in {path}.")
    return settings


def update_settings(
    spark: SparkSession, path: str, default: Settings, **changes: Any
) -> None:
    """Apply ``changes`` to the saved settings, or to ``default`` if none exist, and save them."""
    save_settings(
        spark, path, replace(find_settings(spark, path) or default, **changes)
    )


def feature_from_json(saved: dict[str, Any]) -> Feature:
    return Feature(**_lists_to_tuples(saved))


def matcher_from_json(saved: dict[str, Any]) -> Matcher:
    features = tuple(map(feature_from_json, saved["features"]))
    return Matcher(features, tuple(saved["weights"]), saved["intercept"])


def _rule_from_json(
    name: str, parts: list[dict[str, Any]], **options: Any
) -> BlockRule:
    return BlockRule(name, tuple(KeyPart(**part) for part in parts), **options)


def _mixture_from_json(
    match_share: float, fields: list[dict[str, Any]]
) -> MixtureModel:
    return MixtureModel(
        match_share,
        tuple(
            AgreementLevelProbabilities(**_lists_to_tuples(field)) for field in fields
        ),
    )


def _lists_to_tuples(saved: dict[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in saved.items()
    }
