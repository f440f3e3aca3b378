"""Bottom-up construction of a word-level suffix subtree from sorted suffixes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np


@dataclass(slots=True)
class Node:
    """A node for a phrase of ``depth`` words; ``first_id`` is the lowest document id containing it."""

    depth: int
    first_id: int
    children: list[Node] = field(default_factory=list)
    suffix: int | None = None

    def adopt(self, child: Node) -> None:
        self.children.append(child)
        self.first_id = min(self.first_id, child.first_id)


def build_tree(suffixes: Sequence[bytes], doc_ids: Sequence[int]) -> Node:
    """Build a compressed trie of distinct suffixes. Each word must be followed by one space."""
    stack = [Node(0, max(doc_ids))]

    def pop_to_depth(depth: int) -> None:
        while stack[-1].depth > depth:
            child = stack.pop()
            if stack[-1].depth < depth:
                stack.append(Node(depth, child.first_id))
            stack[-1].adopt(child)

    previous = b""
    for index in sorted(range(len(suffixes)), key=suffixes.__getitem__):
        suffix = suffixes[index]
        pop_to_depth(_count_common_prefix_words(previous, suffix))
        stack.append(Node(suffix.count(b" "), doc_ids[index], suffix=index))
        previous = suffix
    pop_to_depth(0)
    return stack[0]


def longest_earlier_repeats(
    suffixes: Sequence[bytes], doc_ids: Sequence[int]
) -> list[int]:
    """Return, per suffix, the word count of its longest prefix shared with a lower document id, or 0."""
    repeat_lengths = [0] * len(suffixes)
    stack = [(build_tree(suffixes, doc_ids), 0)]
    while stack:
        node, inherited_depth = stack.pop()
        if node.suffix is not None:
            has_earlier_doc = doc_ids[node.suffix] > node.first_id
            repeat_lengths[node.suffix] = (
                node.depth if has_earlier_doc else inherited_depth
            )
        for child in node.children:
            stack.append(
                (
                    child,
                    node.depth if child.first_id > node.first_id else inherited_depth,
                )
            )
    return repeat_lengths


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, size) != np.frombuffer(
        right, np.uint8, size
    )
    return left.count(b" ", 0, int(mismatches.argmax()) if mismatches.any() else size)
