"""Tests that a stream emits each candidate pair exactly once. All listings are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq

from tests.helpers import arrow_table, bag
from tests.spies import spy_row_counts
from twinfold.streaming import jobs, listings


def test_checks_only_pairs_with_previously_seen_ids(spark, tmp_path, monkeypatch):
    checked_counts = spy_row_counts(monkeypatch, listings, "_without_a_shared_key")
    # Ids 1 and 2 share a phone number. Id 2 then reappears, along with new ids, with the other
    # phone number of id 1.
    first_batch = [(1, "555-0100/555-0199"), (2, "555-0100")]
    second_batch = [(n, "555-0199") for n in (0, 2, 3, 4)]
    (input_dir := tmp_path / "in").mkdir()
    for batch_id, batch in enumerate([first_batch, second_batch]):
        rows = [
            (10 * batch_id + n, n, "a", None, None, None, phone, None)
            for n, phone in batch
        ]
        pq.write_table(arrow_table("listings", rows), input_dir / f"{batch_id}.parquet")
        pairs_df = jobs.stream_candidate_pairs(
            spark, str(input_dir), str(tmp_path / "store")
        )
    assert bag(pairs_df) == bag((a, b) for b in range(5) for a in range(b))
    assert checked_counts == [3]
