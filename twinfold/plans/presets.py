"""Fields, blocking rules and models for the built-in site listing and bibliography jobs."""

from __future__ import annotations

from twinfold.functions.block_rules import (
    BlockRule,
    KeyPart,
    rule_library,
    with_conjunctions,
)
from twinfold.functions.comparison import Feature
from twinfold.settings import Field, Matcher, Settings

MATCH_FIELDS = ("site_name", "address", "zip", "phone")
RECORD_FIELDS = ("source_name", *MATCH_FIELDS)
LISTING_FIELDS = (*RECORD_FIELDS, "notes")
FUZZY_FIELDS = ("site_name", "address", "phone")

LISTING_HEADERS = {
    "site_name": "Site name",
    "address": "Address",
    "zip": "Zip",
    "phone": "Phone",
}
DECLARED_LISTING_FIELDS = tuple(
    Field(header, {"zip": "exact", "phone": "phone"}.get(name, "fuzzy"), name=name)
    for name, header in LISTING_HEADERS.items()
)

LISTING_RULES = (
    BlockRule("phone_digits", (KeyPart("phone", "phone_numbers", 7),)),
    BlockRule(
        "name_zip", (KeyPart("site_name", "prefix", 12), KeyPart("zip", "whole")), ":"
    ),
    BlockRule(
        "address_zip", (KeyPart("address", "prefix", 12), KeyPart("zip", "whole")), ":"
    ),
)
RULE_LIBRARY = rule_library(
    text_fields=("site_name", "address"), code_fields=("zip", "phone")
)
LEARNABLE_RULES = with_conjunctions(RULE_LIBRARY)

LISTING_FEATURES = (
    Feature("name_sim", "edit", ("site_name",)),
    Feature("address_sim", "edit", ("address",)),
    Feature("zip_equal", "equal", ("zip",)),
    Feature("has_zip", "present", ("zip",)),
    Feature("phone_sim", "edit", ("phone",)),
    Feature("has_phone", "present", ("phone",)),
)
LISTING_MATCHER = Matcher(
    LISTING_FEATURES, (6.0, 7.0, 2.0, -1.0, 3.0, -2.0), intercept=-9.001
)
LISTING_SETTINGS = Settings(LISTING_RULES, matcher=LISTING_MATCHER)

# For trained matchers. The extra features are robust to swapped fields, word order and phone formats.
EXTENDED_LISTING_FEATURES = (
    *LISTING_FEATURES,
    Feature("has_name", "present", ("site_name",)),
    Feature("has_address", "present", ("address",)),
    Feature("name_words", "containment", ("site_name",), "words"),
    Feature("text_words", "jaccard", ("site_name", "address"), "words"),
    Feature("same_house", "equal", ("address",), "first_number"),
    Feature("same_zip_area", "equal", ("zip",), "first_number"),
    Feature("same_number", "containment", ("phone",), "local_numbers"),
    Feature("has_number", "filled", ("phone",), "local_numbers"),
)

PUBLICATION_RULES = (
    BlockRule("title", (KeyPart("title", "letters_prefix", 20),)),
    BlockRule(
        "authors", (KeyPart("authors", "word_set"), KeyPart("pub_year", "whole"))
    ),
)
PUBLICATION_SIMILARITIES = (
    Feature("title_sim", "edit", ("title",)),
    Feature("author_sim", "jaccard", ("authors",), "words"),
    Feature("text_sim", "jaccard", ("title", "authors"), "words"),
)
PUBLICATION_FEATURES = (
    *PUBLICATION_SIMILARITIES,
    Feature("title_words", "jaccard", ("title",), "words"),
    Feature("title_within", "containment", ("title",), "words"),
    Feature("authors_within", "containment", ("authors",), "words"),
    Feature("text_within", "containment", ("title", "authors"), "words"),
    Feature("has_title", "present", ("title",)),
    Feature("has_authors", "filled", ("authors",), "words"),
    Feature("same_year", "equal", ("pub_year",)),
    Feature("close_year", "close", ("pub_year",)),
    Feature("has_year", "present", ("pub_year",)),
    Feature("same_type", "equal", ("type_name",)),
    Feature("same_venue", "equal", ("venue",)),
    Feature("has_venue", "present", ("venue",)),
)
