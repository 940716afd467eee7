"""Signature tree for a set-similarity self-join over the token sets of one tile."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

MAX_SETS_PER_LEAF = 32
# Bitmaps use one bit per shared token, capped at this many bits times the average set size.
BITS_PER_TOKEN = 8


@dataclass(frozen=True)
class Node:
    """Tree node holding summary statistics for the sets in `members`.

    `bitmap` is the bitwise OR of their bitmaps. `most_shared` is the maximum number of tokens a set
    shares with other sets. `most_hidden` is the maximum number of collisions within a set, that is,
    tokens mapped to a bit that was already set.
    """

    members: slice
    bitmap: np.ndarray
    smallest: int
    largest: int
    most_shared: int
    most_hidden: int
    children: tuple["Node", ...]

    def most_overlap(self, other: "Node") -> int:
        """Return an upper bound on the overlap between a set in this node and a set in `other`."""
        bitmap_bound = int(np.bitwise_count(self.bitmap & other.bitmap).sum())
        bitmap_bound += min(self.most_hidden, other.most_hidden)
        return min(bitmap_bound, self.most_shared, other.most_shared)


class SignatureTree:
    """Index for finding pairs of non-empty sets with a Jaccard similarity of at least `percent`.

    Each set must be a sorted array. Adjacent sets in the input share a node, so pruning works best
    when similar sets are ordered together.
    """

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(tokens) for tokens in sets])
        _, token_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        num_words = (
            1 + min(int(is_shared.sum()), int(BITS_PER_TOKEN * self.sizes.mean())) // 64
        )
        set_indices = np.repeat(np.arange(len(sets)), self.sizes)[is_shared[token_ids]]
        bit_indices = np.cumsum(is_shared)[token_ids[is_shared[token_ids]]] % (
            64 * num_words
        )
        bits = np.zeros((len(sets), 64 * num_words), bool)
        bits[set_indices, bit_indices] = True

        self.bitmaps = np.packbits(bits, axis=1).view(np.uint64)
        self.shared = np.bincount(set_indices, minlength=len(sets))
        self.hidden = self.shared - bits.sum(axis=1)
        self.root = self._node(0, len(sets))

    def _node(self, start: int, end: int) -> Node:
        members = slice(start, end)
        middle = (start + end) // 2
        is_leaf = end - start <= MAX_SETS_PER_LEAF
        return Node(
            members,
            np.bitwise_or.reduce(self.bitmaps[members]),
            self.sizes[members].min(),
            self.sizes[members].max(),
            self.shared[members].max(),
            self.hidden[members].max(),
            () if is_leaf else (self._node(start, middle), self._node(middle, end)),
        )

    def _suffices(self, overlap, total_size):
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _may_link(self, left: Node, right: Node) -> bool:
        smaller = min(left.largest, right.largest)
        larger = max(left.smallest, right.smallest)
        return 100 * smaller >= self.percent * larger and self._suffices(
            left.most_overlap(right), left.smallest + right.smallest
        )

    def leaf_pairs(self, labels: np.ndarray) -> Iterator[tuple[slice, slice]]:
        """Yield leaf pairs, pruning node pairs that cannot match or whose sets share one label."""
        stack = [(self.root, self.root)]
        while stack:
            node_a, node_b = stack.pop()
            pair_labels = np.concatenate(
                [labels[node_a.members], labels[node_b.members]]
            )
            if pair_labels.min() == pair_labels.max() or not self._may_link(
                node_a, node_b
            ):
                continue
            if not node_a.children and not node_b.children:
                yield node_a.members, node_b.members
            elif node_a is node_b:
                left, right = node_a.children
                stack += [(left, right), (right, right), (left, left)]
            else:
                stack += product(
                    node_a.children or [node_a], node_b.children or [node_b]
                )

    def _candidates(
        self, leaf_a: slice, leaf_b: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        common_bits = np.bitwise_count(
            self.bitmaps[leaf_a, None] & self.bitmaps[None, leaf_b]
        )
        overlap = common_bits.sum(axis=2, dtype=np.int64)
        overlap += np.minimum.outer(self.hidden[leaf_a], self.hidden[leaf_b])
        left, right = self._suffices(
            overlap, self.sizes[leaf_a, None] + self.sizes[leaf_b]
        ).nonzero()
        left = left + leaf_a.start
        right = right + leaf_b.start
        return left[left < right], right[left < right]

    def _link_strength(self, left: int, right: int) -> float:
        """Return the exact Jaccard similarity of two sets, or 0 if it is below the threshold."""
        overlap = len(
            np.intersect1d(self.sets[left], self.sets[right], assume_unique=True)
        )
        total_size = self.sizes[left] + self.sizes[right]
        return (
            overlap / (total_size - overlap)
            if self._suffices(overlap, total_size)
            else 0.0
        )

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Yield (min label, max label, similarity) for each matching pair with different labels."""
        for leaves in self.leaf_pairs(labels):
            for left, right in zip(*self._candidates(*leaves)):
                if labels[left] != labels[right] and (
                    similarity := self._link_strength(left, right)
                ):
                    yield *sorted((labels[left], labels[right])), similarity

    def merge_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return the smallest label in each set's connected component.

        Two sets are connected if they meet the similarity threshold or already share a label.
        """
        labels = labels.copy()
        for leaves in self.leaf_pairs(labels):
            left, right = self._candidates(*leaves)
            while (labels_differ := labels[left] != labels[right]).any():
                left = left[labels_differ]
                right = right[labels_differ]
                if self._link_strength(left[0], right[0]):
                    low, high = sorted((labels[left[0]], labels[right[0]]))
                    labels[labels == high] = low
                left, right = left[1:], right[1:]
        return labels
