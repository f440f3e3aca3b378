"""Tests for word- and byte-level substring deduplication and its suffix array and suffix tree."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from tests.llm import brute_force
from tests.llm.corpus import (
    make_near_duplicate,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm.difference_cover import COVER, PERIOD, BlockwiseSuffixSorter
from twinfold.llm.repeated_bytes import remove_repeated_bytes
from twinfold.llm.repeated_words import remove_repeated_words
from twinfold.llm.suffix_tree import longest_earlier_repeats

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 40, b"abc" * 25]),
    min_size=1,
).map(b"".join)


def overlapping_rows():
    """Build duplicates, near-duplicates and texts sharing a passage and part of what follows it."""
    base = generate_text("base", 300)
    passage = generate_text("passage", 60)
    texts = [base, base, base.replace(" ", " \n"), base.upper()]
    texts += [make_near_duplicate(base, seed, 3) for seed in range(12)]
    texts += [
        f"{generate_text(n, 5)} {passage} {generate_text(n % 7, 3 * n)} {generate_text(-n, 9)}"
        for n in range(40)
    ]
    ids = random.Random(0).sample(range(500), len(texts))
    return [*zip(ids, texts), *edge_case_rows()]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@given(REPETITIVE_BYTES, st.integers(1, 300))
@settings(deadline=None)
def test_concatenated_buckets_match_suffix_array(data, bucket_size):
    sorter = BlockwiseSuffixSorter(np.frombuffer(data, np.uint8))
    buckets = list(sorter.sorted_buckets(np.arange(len(data)), bucket_size))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=6), st.integers(0, 4), min_size=1
    )
)
def test_suffix_tree_finds_longest_common_prefix_with_earlier_document(first_doc_ids):
    suffixes = [
        "".join(f"w{letter} " for letter in key).encode() for key in first_doc_ids
    ]
    expected = [
        max(
            (
                len(commonprefix([key, k]))
                for k, i in first_doc_ids.items()
                if i < doc_id
            ),
            default=0,
        )
        for key, doc_id in first_doc_ids.items()
    ]
    assert longest_earlier_repeats(suffixes, list(first_doc_ids.values())) == expected


def test_removes_repeated_words_from_later_document_only(spark):
    rows = [(2, "x a b c y a b"), (1, "a  b\nc d"), (3, "b c y z A B C")]
    assert bag(remove_repeated_words(create_df(spark, rows), length=3)) == bag(
        [
            (1, 4, [], "a b c d"),
            (2, 7, [(1, 4)], "x y a b"),
            (3, 7, [(0, 3)], "z A B C"),
        ]
    )


@pytest.mark.parametrize(
    "length, subtree_bytes", [(50, 8_000_000), (50, 1500), (4, 20_000)]
)
def test_repeated_words_match_brute_force(spark, length, subtree_bytes):
    rows = overlapping_rows()
    deduped_df = remove_repeated_words(
        with_conflicting_columns(create_df(spark, rows)), length, subtree_bytes
    )
    assert bag(deduped_df) == bag(brute_force.repeated_words(rows, length))


def test_keeps_repeat_one_byte_below_min_length(spark):
    shared_text = generate_text("shared", 40).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{shared_text[:50]}>"),
        (2, f"[{shared_text[:49]}]"),
        (3, f"({shared_text[:50]})"),
    ]
    actual = {
        row.doc_id: row.kept
        for row in remove_repeated_bytes(create_df(spark, rows)).collect()
    }
    assert actual == {1: rows[0][1].encode(), 2: rows[1][1].encode(), 3: b"()"}


@pytest.mark.parametrize(
    "length, shape",
    [(50, {}), (50, {"shard_snippets": 300, "crowded": 5}), (16, {}), (120, {})],
)
def test_repeated_bytes_match_brute_force(spark, length, shape):
    rows = overlapping_rows()
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(create_df(spark, rows)), length, **shape
    )
    assert bag(deduped_df) == bag(brute_force.repeated_bytes(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_null_and_short_input(spark, rows):
    assert bag(remove_repeated_words(create_df(spark, rows))) == bag(
        brute_force.repeated_words(rows)
    )
    assert bag(remove_repeated_bytes(create_df(spark, rows))) == bag(
        brute_force.repeated_bytes(rows)
    )


@pytest.mark.parametrize(("length", "block_bytes"), [(1, 400), (12, 40), (50, 700)])
def test_repeated_words_in_chunked_texts_match_brute_force(spark, length, block_bytes):
    shared_text = generate_text("shared", 300)
    rows = [
        (
            n,
            f"{generate_text(n, 9 * n)}\n{make_near_duplicate(shared_text, n, n % 4)}\t ",
        )
        for n in range(5)
    ]
    rows += [
        (4, rows[-1][1]),
        (None, shared_text),
        (7, " " * 900),
        (8, f"{' ' * 800}{'z' * 900} ba"),
    ]
    rows += [(9, "0 " * 500), (10, "0 " * 400 + "1"), (11, None), (12, "ba")]
    rows += [
        (n, f"{generate_text(gap, length + gap)} " * n)
        for gap in (0, 1)
        for n in (2, 3, 5)
    ]
    deduped_df = remove_repeated_words(
        create_df(spark, rows), length, block_bytes=block_bytes
    )
    assert bag(deduped_df) == bag(brute_force.repeated_words(rows, length))
