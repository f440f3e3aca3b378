from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import bag, components
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_near_duplicate,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm.arrays import lengths_to_offsets
from twinfold.llm.metric_join import join_regions
from twinfold.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from twinfold.llm.voronoi import JaccardJoin, SetCollection


def generate_overlapping_sets(seed, n_sets):
    """Generate each set by mutating an earlier one, so similar pairs cross every partition boundary."""
    rng, sets = random.Random(seed), [set(range(24))]
    while len(sets) < n_sets:
        shared = rng.sample(sorted(rng.choice(sets[-12:])), rng.randint(18, 20))
        sets.append({*shared, *rng.sample(range(24, 90), 8)})
        while len(sets[-1]) > 21:
            sets[-1].discard(rng.choice(sorted(sets[-1] - set(shared))))
    return sets


def similar_pairs(sets, threshold_percent):
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def links_in_memory(sets, join):
    sizes = np.array([len(s) for s in sets])
    elements = np.array([element for s in sets for element in s])
    region = SetCollection(
        np.arange(len(sets)),
        np.zeros_like(sizes),
        sizes,
        elements,
        lengths_to_offsets(sizes),
    )
    return [
        tuple(sorted(pair))
        for endpoints in join.links(region)
        for pair in zip(*endpoints)
    ]


def corpus_rows():
    base = generate_text("base", 120)
    chain = [generate_text("chain", 100)]
    for step in range(15):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    texts = [
        *chain,
        base,
        base,
        base.upper(),
        "two words",
        "Two\twords",
        "two words more",
    ]
    texts += [make_near_duplicate(base, seed, 1 + seed % 5) for seed in range(60)]
    texts += [
        f"{generate_text('footer', 60)} {generate_text(seed, seed)}"
        for seed in range(1, 25)
    ]
    return [
        *zip(random.Random(0).sample(range(500), len(texts)), texts),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
@pytest.mark.parametrize("seed", range(3))
def test_recursive_join_finds_each_pair_exactly_once(seed, percent):
    sets = generate_overlapping_sets(seed, 400)
    expected = similar_pairs(sets, percent)
    assert Counter(links_in_memory(sets, JaccardJoin(percent, False))) == Counter(
        expected
    )
    spanning_edges = links_in_memory(sets, JaccardJoin(percent, True))
    assert components(range(400), spanning_edges) == components(range(400), expected)


def test_spanning_join_emits_one_edge_per_near_duplicate():
    sets = [{*range(100), 1000 + n} for n in range(1500)]
    assert len(links_in_memory(sets, JaccardJoin(75, True))) == len(sets)


def test_spanning_join_emits_one_edge_per_near_duplicate_without_common_base():
    rng = random.Random(0)
    sets = [set(rng.sample(range(100), 85)) for _ in range(1000)]
    assert sum(4 * len(s & sets[0]) < 3 * len(s | sets[0]) for s in sets) > 400
    assert len(links_in_memory(sets, JaccardJoin(75, True))) == len(sets)


@pytest.mark.parametrize("spanning", [False, True])
def test_region_exceeding_task_capacity_is_split_and_tiled(spark, spanning):
    sets = generate_overlapping_sets(0, 150) + [
        {*range(200, 230), 300 + n} for n in range(60)
    ]
    rows = [
        (0, node, len(elements), sorted(elements)) for node, elements in enumerate(sets)
    ]
    members = create_df(
        spark, rows, "region bigint, node bigint, size bigint, elements array<bigint>"
    )
    edges = join_regions(members, JaccardJoin(75, spanning), capacity=15_000).collect()
    expected = similar_pairs(sets, 75)
    assert components(range(len(sets)), edges) == components(range(len(sets)), expected)
    assert spanning or Counter(tuple(sorted(edge)) for edge in edges) == Counter(
        expected
    )


def test_jaccard_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d"),
        (3, "a b c d e f"),
        (4, "A  B c"),
        (5, ""),
        (6, ""),
    ]
    result = near_duplicate_classes(
        create_df(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert bag(result) == bag(
        [(1, 3, 1), (2, 4, 1), (3, 6, 3), (4, 3, 1), (5, 0, 5), (6, 0, 6)]
    )


def test_clusters_and_edge_counts_match_brute_force(spark):
    rows = corpus_rows()
    docs = with_conflicting_columns(create_df(spark, rows))
    expected = brute_force.near_duplicates(rows)
    assert bag(near_duplicate_classes(docs)) == bag(row[:3] for row in expected)
    assert bag(near_duplicate_classes(docs, count_links=True)) == bag(expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected_rows = [
        (3, make_near_duplicate(text, 0, 1)),
        (7, other_text),
        (8, None),
        (8, None),
        (None, "alone"),
    ]
    rows = [(5, text), (None, text), (7, other_text), *expected_rows]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows))
    )
    assert bag(deduplicated) == bag(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_df(spark, [])).collect() == []
