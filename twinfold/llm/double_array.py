"""Double-array trie over bytes (Aoe, "An efficient digital search algorithm", IEEE TSE 1989)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_ROOT, _NONE = 0, -1
_N_LABELS = 256


class DoubleArrayTrie(NamedTuple):
    """Trie in which state ``s`` transitions to ``t = base[s] + byte`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie, using first-fit allocation to place each state's children."""
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * _N_LABELS + bytes(2 * _N_LABELS))
        first_free = _N_LABELS
        stack = [(_ROOT, sorted(entries), 0)] if entries else []
        while stack:
            state, keys, depth = stack.pop()
            if len(keys[0]) == depth:
                value[state] = entries[keys.pop(0)]
            children = {
                label: list(group) for label, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            min_label = min(children)
            slot = first_free = occupied.find(0, first_free)
            while any(occupied[slot + label - min_label] for label in children):
                slot = occupied.find(0, slot + 1)
            base[state] = slot - min_label
            occupied.extend(bytes(max(slot + 3 * _N_LABELS - len(occupied), 0)))
            for label, group in children.items():
                child = base[state] + label
                occupied[child], check[child] = 1, state
                stack.append((child, group, depth + 1))

        def to_dense(sparse: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(base, 0), to_dense(check, _NONE), to_dense(value, _NONE))

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key occurrence within a single text.

        The trie traversal is vectorized over all start positions.
        """
        can_continue = np.ones(len(data) + 1, bool)
        can_continue[offsets] = False
        positions = np.arange(len(data))
        states = np.full(len(data), _ROOT, np.int32)
        results = [(positions[:0], positions[:0], states[:0])]
        while len(positions):
            children = self.base.take(states) + data.take(positions)
            valid = np.flatnonzero(self.check.take(children) == states)
            positions = positions.take(valid) + 1
            states = children.take(valid)
            values = self.value.take(states)
            terminal = np.flatnonzero(values != _NONE)
            results.append(
                (
                    positions[terminal] - len(results),
                    positions[terminal],
                    values[terminal],
                )
            )
            active = np.flatnonzero(can_continue.take(positions))
            positions = positions.take(active)
            states = states.take(active)
        starts, ends, values = map(np.concatenate, zip(*results, strict=True))
        return starts, ends, values
