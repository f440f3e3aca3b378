"""Tests that run jobs on a small synthetic dataset and compare with hand-computed results."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest

from tests.helpers import bag, write_tables
from twinfold.plans import (
    bibliography,
    clustering,
    feed,
    listings,
    scripts,
)
from twinfold.sources.store import TableStore

OAK = ("Oak", "1 Main", "7")
ELM = ("Elm", "22 Hill", "8")
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

# Ids 1, 2 and 3 are one site, and 4 and 5 another. Id 6 shares only a phone number with the first.
LISTINGS = [
    (1, 1, "a", "Old", "9 Gone", "9", None, "moved"),
    (2, 1, "a", *OAK, "5550100", None),
    (3, 2, "b", " OAK", "1 main", "7", "5550100", ""),
    (4, 3, "b", *OAK, None, None),
    (5, 4, "a", *ELM, "5550200", None),
    (6, 5, "b", "Elms", "22 Hill", "8", "5550200", None),
    (7, 6, None, "Fir", None, None, "5550100", None),
]
ANSWERS = [(2, 1, "y"), (2, 3, "y"), (1, 3, "n"), (1, 6, "y"), (6, 1, "n")]
ANSWERS += [(4, 5, "u"), (4, 9, "y")]
SCRIPT_ANSWERS = [(1, 1, "n"), (1, 1, "y"), (2, 4, "y"), (2, 5, "n"), (2, 9, "y")]
LINES = [
    '007,"A ""b"", c",,1,x\\',
    "",
    '1,"a"b,,,',
    "1,a",
    "Id,Site name,Address,Zip,Phone",
]


def make_publication(pid, key, title, authors, year, journal):
    return (
        authors,
        None,
        title,
        year,
        None,
        None,
        None,
        pid,
        key,
        1,
        journal,
        None,
        None,
        None,
    )


TABLES = {
    "listings": LISTINGS,
    "listing_labels": [
        (label_no, *label, NOON) for label_no, label in enumerate(ANSWERS)
    ],
    "manual_clusters": [
        (1, "p"),
        (2, "p"),
        (6, "p"),
        (3, "q"),
        (4, "r"),
        (5, "x"),
        (9, "s"),
    ],
    "listing_feed": [(line_no, "a", None, line) for line_no, line in enumerate(LINES)]
    * 2,
    "script_listings": [
        (1, 1, "c", "Оак", "1 Маин", "7", None),
        (2, 2, "c", *ELM, "5550200"),
        (3, 3, "c", "さくら", "9 みなと", "3", "5550100"),
    ],
    "script_labels": [
        (label_no, *label) for label_no, label in enumerate(SCRIPT_ANSWERS)
    ],
    "publications": [
        make_publication(1, "k1", "Draft", "Ann Lee", 1999, 1),
        make_publication(2, "k1", "On Trées", "Ann Lee|Bo Chen", -2001, 1),
        *[make_publication(3, "k2", "On Trees.", "Ann Lee|Bo Chen", 2001, 2)] * 2,
        make_publication(4, "k3", None, None, None, 9),
    ],
    "publication_pairs": [
        (1, "train", "k1", "k2", True),
        (2, "train", "k2", "k1", True),
        (3, "train", "k1", "k1", True),
        (4, "test", "k1", "gone", None),
        (5, "test", None, "k3", None),
    ],
    "ptype": [(1, "Article")],
    "pjournal": [(1, "Wóod"), (2, " wood"), (3, "Stone")],
}


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


# From the preset weights: name 6, address 7, zip 2 - 1, phone 3 - 2, and an intercept of -9.001.
ALL_EQUAL = sigmoid(15 - 9.001)
NO_PHONE = sigmoid(14 - 9.001)
ONE_LETTER_OFF = sigmoid(13.5 - 9.001)
ONLY_PHONE = sigmoid(1 - 9.001)
K1 = (2, "on trees", "ann lee|bo chen", 2001, "article", "wood")
K2 = (3, "on trees.", *K1[2:])
K3 = (4, None, None, None, "article", None)
NOBODY = (None,) * 6


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES).path


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_stores_accepted_lines(spark, example, store):
    feed.feed_parse(spark, example, store.root)
    expected_row = (0, "a", None, 7, 'A "b", c', None, "1", "x\\")
    assert bag(store.read(feed.ACCEPTED_LINES)) == bag([expected_row])


def test_stores_record_to_entity_mapping(spark, example, store):
    clustering.canonical_records(spark, example, store_dir=store.root)
    entity_by_record = dict(store.read(clustering.RECORD_ENTITIES).collect())
    assert entity_by_record == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def test_stores_cross_script_links(spark, example, store):
    scripts.transliteration_gain(spark, example, store.root)
    expected = [
        *((1, n, NO_PHONE) for n in (1, 2, 3)),
        (2, 4, ALL_EQUAL),
        (2, 5, ONE_LETTER_OFF),
    ]
    assert bag(store.read(scripts.SCRIPT_LINKS)) == bag(expected)


def test_stores_valid_and_rejected_pairs_separately(spark, example, store):
    bibliography.publication_pairs_validate(spark, example, store.root)
    assert bag(store.read(bibliography.USABLE_PAIRS)) == bag(
        TABLES["publication_pairs"][:1]
    )
    reasons = dict(
        store.read(bibliography.REJECTED_PAIRS).select("pair_no", "reason").collect()
    )
    assert reasons == {2: "repeat", 3: "self_pair", 4: "unknown_key", 5: "missing_key"}


def test_stored_fold_metrics_match_predictions(spark, small, store):
    rows = bibliography.publication_cross_validation(
        spark, small.path, 2, store.root
    ).collect()
    metrics = store.read(bibliography.FOLD_METRICS).collect()
    assert sorted(fold.fold_no for fold in metrics) == [0, 1]
    for fold in metrics:
        is_correct = [
            row.label == row.is_duplicate for row in rows if row.fold_no == fold.fold_no
        ]
        assert (fold.n_pairs, fold.accuracy) == (
            len(is_correct),
            sum(is_correct) / len(is_correct),
        )
