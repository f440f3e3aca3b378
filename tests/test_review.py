"""Test clustering constrained by manual review decisions against a sequential reference."""

from __future__ import annotations

import random

import pytest

from tests.helpers import bag, components
from twinfold.functions.block_rules import KeyPart, conjunction
from twinfold.functions.comparison import Feature
from twinfold.operators.components import NotConvergedError
from twinfold.operators.frames import create_local_df
from twinfold.operators.matching import score_candidates
from twinfold.operators.review import apply_decisions
from twinfold.plans import clustering, matching_sql, training_sql
from twinfold.session import materialize
from twinfold.settings import Matcher, Settings
from twinfold.sources.store import TableStore

LABEL_SCHEMA = "id_a bigint, id_b bigint, is_match boolean"
NAME_SETTINGS = Settings(
    (conjunction(KeyPart("name", "first_letter")),),
    matcher=Matcher((Feature("similarity", "edit", ("name",)),), (10.0,), -5.5),
)


def reference_clustering(ids, scored_pairs, labelled_pairs):
    """Apply links in descending score order and return the cluster rows and overruled links."""
    links = sorted(
        (row for row in scored_pairs if row[2] > 0.5),
        key=lambda r: (-round(r[2], 9), r[:2]),
    )
    cannot_link = [row[:2] for row in labelled_pairs if not row[2]]
    entity_ids, overruled = (
        components(ids, (row[:2] for row in labelled_pairs if row[2])),
        [],
    )
    for link in links:
        linked_entities = {entity_ids[link[0]], entity_ids[link[1]]}
        if len(linked_entities) == 2 and any(
            {entity_ids[a], entity_ids[b]} == linked_entities for a, b in cannot_link
        ):
            overruled.append(link[:3])
        elif len(linked_entities) == 2:
            entity_ids = {
                n: min(linked_entities) if entity in linked_entities else entity
                for n, entity in entity_ids.items()
            }
    original_ids = components(ids, (link[:2] for link in links))
    sizes = bag(zip(entity_ids.values()))
    conflicts = {
        entity_ids[a] for a, b in cannot_link if entity_ids[a] == entity_ids[b]
    }
    return [
        (n, entity, sizes[entity,], original_ids[n], entity in conflicts)
        for n, entity in entity_ids.items()
    ], overruled


@pytest.fixture(scope="module")
def disputed(spark):
    """Return synthetic names with many duplicates and tied scores, plus random review decisions."""
    rng = random.Random(4)
    names = [rng.choice("xy") + "".join(rng.choices("ab", k=4)) for _ in range(90)]
    labels = [(*sorted(rng.sample(range(90), 2)), n % 4 == 0) for n in range(12)]
    labels += [(1, 2, True), (2, 3, True), (1, 3, False)]
    records = materialize(
        create_local_df(spark, enumerate([*names, None]), "id bigint, name string")
    )
    return records, create_local_df(spark, labels, LABEL_SCHEMA)


def test_review_decisions_on_listings_match_reference(spark, odd, tmp_path):
    ids = [n for (n,) in odd.query("SELECT DISTINCT id FROM listings")]
    scored_pairs = odd.query(matching_sql.PAIR_SCORES)
    labelled_pairs = odd.query(training_sql.TRAINING_PAIRS)
    clusters, overruled = reference_clustering(ids, scored_pairs, labelled_pairs)
    assert overruled and any(row[-1] for row in clusters)
    assert bag(
        clustering.apply_review_decisions(spark, odd.path, str(tmp_path))
    ) == bag(clusters)
    assert bag(
        TableStore(spark, str(tmp_path)).read(clustering.OVERRULED_LINKS)
    ) == bag(overruled)


def test_handles_duplicates_ties_and_components_too_large_for_one_task(disputed):
    records, labels_df = disputed
    scored_pairs = (
        score_candidates(records, NAME_SETTINGS)
        .select("id_a", "id_b", "score")
        .collect()
    )
    clusters, overruled = reference_clustering(
        range(91), scored_pairs, labels_df.collect()
    )
    result = apply_decisions(records, labels_df, NAME_SETTINGS, edges_in_memory=200)
    assert bag(result.clusters) == bag(clusters)
    assert overruled and bag(result.overruled) == bag(overruled)


def test_raises_when_clustering_does_not_converge(disputed):
    with pytest.raises(NotConvergedError):
        apply_decisions(*disputed, NAME_SETTINGS, edges_in_memory=1, max_steps=0)


def test_empty_tables(spark, empty):
    assert clustering.apply_review_decisions(spark, empty.path).isEmpty()
