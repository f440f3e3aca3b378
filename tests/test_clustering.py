"""Test connected components, confidence scores and average linkage against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, pairwise

import pytest

from tests.helpers import assert_matches_sql, bag, components
from twinfold.functions.block_rules import KeyPart, conjunction
from twinfold.operators.average_linkage import cluster_by_average_linkage
from twinfold.operators.clustering import attach_clusters, cluster_from_links
from twinfold.operators.components import NotConvergedError, connected_components
from twinfold.operators.frames import create_local_df
from twinfold.plans import clustering, clustering_sql, matching_sql
from twinfold.plans.listings import load_records
from twinfold.plans.presets import LISTING_FEATURES, LISTING_SETTINGS
from twinfold.settings import Matcher, Settings

EDGE_SCHEMA = "id_a bigint, id_b bigint"


@pytest.mark.parametrize("edges_in_memory", [0, 100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, either_plan, edges_in_memory
):
    rng = random.Random(3)
    edges = [
        *pairwise(range(-300, 0)),
        *((0, leaf) for leaf in range(1, 300)),
        (999, 999),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges_df = create_local_df(spark, edges, EDGE_SCHEMA)
    actual = connected_components(edges_df, edges_in_memory=edges_in_memory).collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(expected[node] == expected[label] for node, label in actual)
    assert len({label for _, label in actual}) == len(set(expected.values()))


def test_long_chain_converges_using_only_joins(spark, either_plan):
    chain_df = spark.range(50_000).selectExpr("id AS id_a", "id + 1 AS id_b")
    sizes_df = (
        connected_components(chain_df, edges_in_memory=0).groupBy("component").count()
    )
    assert [size for _, size in sizes_df.collect()] == [50_001]


def test_connected_components_raises_when_not_converged(spark):
    chain_df = create_local_df(spark, list(pairwise(range(200))), EDGE_SCHEMA)
    with pytest.raises(NotConvergedError):
        connected_components(chain_df, max_steps=2, edges_in_memory=0)


def test_confidence_is_mean_score_to_other_cluster_members(spark, either_plan):
    records_df = spark.range(1, 5).selectExpr("id", "id AS profile_id", "1L AS copies")
    links_df = create_local_df(
        spark, [(1, 2, 0.9), (2, 3, 0.6)], f"{EDGE_SCHEMA}, score double"
    )
    clustered_df = cluster_from_links(
        records_df, links_df.selectExpr("*", "1L AS copies_a", "1L AS copies_b")
    )
    assert bag(
        clustered_df.select("id", "entity_id", "cluster_size", "confidence_score")
    ) == bag([(1, 1, 3, 0.45), (2, 1, 3, 0.75), (3, 1, 3, 0.3), (4, 4, 1, 1.0)])


def test_salting_high_degree_nodes_preserves_components(spark, either_plan):
    stars_df = spark.range(4, 90_000).selectExpr("id % 3 AS id_a", "id AS id_b")
    edges_df = stars_df.union(create_local_df(spark, [(0, 1)], EDGE_SCHEMA))
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert bag(sizes_df.select("count")) == bag([(59_999,), (30_000,)])


def test_rare_duplicates_are_compared_as_regular_records(spark, either_plan, small):
    confidence_df = clustering.cluster_confidence(spark, small.path)
    assert_matches_sql(confidence_df, small, clustering_sql.CLUSTER_CONFIDENCE)


def test_attach_clusters_raises_on_unassigned_row(spark, either_plan):
    clusters_df = spark.range(1).selectExpr(
        "id", "0L AS cluster_id", "1D AS confidence_score"
    )
    with pytest.raises(Exception, match="No cluster for id 1"):
        attach_clusters(spark.range(2), clusters_df, n_ids=1).collect()


def test_threshold_is_configurable(spark, odd):
    links = odd.query(
        f"SELECT id_a, id_b FROM ({matching_sql.PAIR_SCORES}) WHERE score > 0.95"
    )
    ids = [record_id for (record_id,) in odd.query("SELECT id FROM listings")]
    clustered_df = clustering.cluster_records(spark, odd.path, threshold=0.95).select(
        "id", "entity_id"
    )
    assert dict(clustered_df.collect()) == components(ids, links)


def reference_greedy_clustering(ids, scores):
    """Return each id's cluster label and size under greedy average-linkage clustering."""
    labels = {node: node for node in ids}
    while True:
        sizes, totals = Counter(labels.values()), Counter()
        for a, b, score in scores:
            if labels[a] != labels[b]:
                totals[min(labels[a], labels[b]), max(labels[a], labels[b])] += score
        neg_score, target, source = min(
            (-round(total / (sizes[a] * sizes[b]), 9), a, b)
            for (a, b), total in totals.items()
        )
        if -neg_score <= 0.5:
            return {node: (label, sizes[label]) for node, label in labels.items()}
        labels = {
            node: target if label == source else label for node, label in labels.items()
        }


@pytest.fixture(scope="module")
def merged_one_at_a_time(odd):
    scores = odd.query(f"SELECT id_a, id_b, score FROM ({matching_sql.PAIR_SCORES})")
    component_by_id = {
        node: entity_id for node, entity_id, _ in odd.query(clustering_sql.CLUSTERS)
    }
    cluster_by_id = reference_greedy_clustering(component_by_id, scores)
    assert any(label != component_by_id[n] for n, (label, _) in cluster_by_id.items())
    return bag(
        (n, *cluster, component_by_id[n]) for n, cluster in cluster_by_id.items()
    )


def test_average_linkage(spark, odd, merged_one_at_a_time):
    assert (
        bag(clustering.cluster_average_linkage(spark, odd.path)) == merged_one_at_a_time
    )


def test_average_linkage_on_components_exceeding_memory_limit(
    spark, odd, merged_one_at_a_time
):
    records_df = load_records(spark, odd.path)
    clustered_df = cluster_by_average_linkage(
        records_df, LISTING_SETTINGS, edges_in_memory=20
    )
    assert bag(clustered_df) == merged_one_at_a_time


def test_typo_variants_merge_without_one_iteration_per_record(spark):
    # Three exact duplicates of a synthetic name, plus single-character typos at every position.
    name = "oak hill nursery"
    names = [name] * 3 + [
        name[:i] + c + name[i + 1 :] for i in range(16) for c in "0123456789"
    ]
    rows = [
        (n, variant, "1 main st", "00601", "555-0100")
        for n, variant in enumerate(names)
    ]
    schema = "id bigint, site_name string, address string, zip string, phone string"
    records_df = create_local_df(spark, rows, schema)
    clustered_df = cluster_by_average_linkage(
        records_df, LISTING_SETTINGS, edges_in_memory=20
    )
    assert bag(clustered_df) == bag((n, 0, len(rows), 0) for n in range(len(rows)))


@pytest.mark.parametrize("n_unrelated", [0, 5])
def test_duplicates_are_not_premerged_when_another_record_scores_higher(
    spark, n_unrelated
):
    # With these weights, each duplicate scores higher with the null-phone record than with
    # the other duplicate.
    matcher = Matcher(LISTING_FEATURES, (5, 5, 0, 0, 1, -4), -9.5)
    phones = {1: "555-0100", 2: "555-0100", 3: None}
    rows = [(n, "oak hill", "1 main st", "00601", phone) for n, phone in phones.items()]
    rows += [
        (10 + n, f"site {n}", f"{n} far rd", str(n), None) for n in range(n_unrelated)
    ]
    schema = "id bigint, site_name string, address string, zip string, phone string"
    settings = replace(LISTING_SETTINGS, matcher=matcher)
    clustered_df = cluster_by_average_linkage(
        create_local_df(spark, rows, schema), settings
    )
    assert dict(clustered_df.filter("id < 10").select("id", "entity_id").collect()) == {
        1: 1,
        2: 2,
        3: 1,
    }


def test_long_chain_with_tied_scores_converges_within_max_steps_or_raises(spark):
    ids = range(60)
    blocking_keys = {n: {n, n + 1, n + 2} if n % 7 else {n, n + 1} for n in ids}
    rows = [(n, " ".join(map(str, blocking_keys[n]))) for n in ids]
    records_df = create_local_df(spark, rows, "id bigint, k string")
    settings = Settings(
        (conjunction(KeyPart("k", "tokens")),), matcher=Matcher((), (), 0.2)
    )
    scores = [
        (a, b, 0.5498)
        for a, b in combinations(ids, 2)
        if blocking_keys[a] & blocking_keys[b]
    ]
    clustered_df = cluster_by_average_linkage(
        records_df, settings, edges_in_memory=40, max_steps=3
    )
    assert bag(clustered_df) == bag(
        (n, *cluster, 0)
        for n, cluster in reference_greedy_clustering(ids, scores).items()
    )
    with pytest.raises(NotConvergedError):
        cluster_by_average_linkage(
            records_df, settings, edges_in_memory=40, max_steps=0
        )
