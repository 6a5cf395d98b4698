"""Signature trees over token sets, with a dual-tree traversal to find similar pairs within or between trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Node:
    """Summary of the sets in a subtree: the OR of their bitmaps, their size range, and their maximum ``reach``.

    ``reach`` is an upper bound on a set's overlap with any candidate. ``label`` identifies a representative set, and
    ``joined`` is true once all sets in the subtree are known to be in the same connected component.
    """

    bitmap: int
    smallest: int
    largest: int
    reach: int
    label: int
    children: tuple[Node, ...] = ()
    joined: bool = True


def build_bitmaps(token_sets: Sequence[np.ndarray]) -> list[int]:
    """Encode each set as a bitmap with one bit per token shared by two or more sets, preserving intersection sizes."""
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1), 0)
    width = bit_positions.max() + 1

    def to_bitmap(token_set: np.ndarray) -> int:
        bits = np.zeros(width, bool)
        bits[bit_positions[np.searchsorted(tokens, token_set)]] = True
        return int.from_bytes(np.packbits(bits[1:]).tobytes())

    return [to_bitmap(token_set) for token_set in token_sets]


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced binary tree that clusters sets by approximate size, then by token bitmap."""
    level = sorted(
        leaves, key=lambda leaf: (leaf.smallest.bit_length(), leaf.bitmap, leaf.label)
    )
    while len(level) > 1:
        level = [_merge_nodes(*pair) for pair in zip(level[::2], level[1::2])] + level[
            len(level) // 2 * 2 :
        ]
    return level[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    sizes = min(left.smallest, right.smallest), max(left.largest, right.largest)
    return Node(
        left.bitmap | right.bitmap,
        *sizes,
        max(left.reach, right.reach),
        left.label,
        (left, right),
        joined=False,
    )


class Traversal:
    """Yields ``(label, label, intersection, union)`` for pairs of sets with Jaccard similarity of at least ``percent``.

    With ``spanning``, pairs already in the same connected component are skipped and fully connected subtrees are
    pruned, so a large cluster of near-duplicates costs about one comparison per set.
    """

    def __init__(self, percent: int, spanning: bool) -> None:
        self._percent, self._spanning = percent, spanning
        self._leader: dict[int, int] = {}
        self.visited = 0

    def within(self, node: Node) -> Iterator[tuple[int, int, int, int]]:
        if node.children:
            for child in node.children:
                yield from self.within(child)
            yield from self.between(*node.children)

    def between(
        self, left_root: Node, right_root: Node
    ) -> Iterator[tuple[int, int, int, int]]:
        stack = [(left_root, right_root)]
        while stack:
            left, right = stack.pop()
            self.visited += 1
            overlap = min(
                (left.bitmap & right.bitmap).bit_count(), left.largest, right.largest
            )
            max_overlap = min(overlap, left.reach, right.reach)
            min_union = (
                max(left.smallest, max_overlap)
                + max(right.smallest, max_overlap)
                - max_overlap
            )
            if (
                100 * max_overlap < self._percent * min_union
                or self._spanning
                and self._connected(left, right)
            ):
                continue
            if left.children or right.children:
                stack += [
                    (a, b)
                    for a in left.children or [left]
                    for b in right.children or [right]
                ]
            else:
                yield *self._link(
                    left.label, right.label
                ), overlap, left.smallest + right.smallest - overlap

    def stars(self) -> list[tuple[int, int]]:
        """Return an edge from each non-root label to the smallest label in its current connected component."""
        return [(label, self._find(label)) for label in list(self._leader)]

    def _connected(self, left: Node, right: Node) -> bool:
        return (
            self._find(left.label) == self._find(right.label)
            and self._joined(left)
            and self._joined(right)
        )

    def _joined(self, node: Node) -> bool:
        node.joined = node.joined or self._connected(*node.children)
        return node.joined

    def _link(self, left_label: int, right_label: int) -> list[int]:
        min_root, max_root = sorted([self._find(left_label), self._find(right_label)])
        if min_root != max_root:
            self._leader[max_root] = min_root
        return sorted([left_label, right_label])

    def _find(self, label: int) -> int:
        root = label
        while root in self._leader:
            root = self._leader[root]
        while label != root:
            self._leader[label], label = root, self._leader[label]
        return root
