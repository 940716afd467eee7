"""A forest's trees as a table of groves, which the tasks write and read themselves.

Deep trees grow with their rows, so a forest soon takes gigabytes. No process ever holds all of a
large one: a task that scores rows goes through the stored groves a few at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from landloom.models.trees import LEAF, MAX_VISITS_PER_BATCH, Trees, deserialize_arrays
from landloom.storage import OwnTable, TableFiles

# Shares are added up as multiples of this unit, so that the groves' order cannot change a sum.
_UNIT = 2.0**-40


def compact_trees(trees: Trees) -> Trees:
    """Keep what scoring needs. A leaf's `left` becomes its row of values; pure leaves share one."""
    leaves = np.flatnonzero(trees.feature == LEAF)
    pure = np.eye(trees.values.shape[1], dtype="f4")
    values = trees.values[leaves]
    left = trees.left.copy()
    left[leaves] = values.argmax(axis=1)
    is_mixed = (values != pure[left[leaves]]).any(axis=1)
    left[leaves[is_mixed]] = len(pure) + np.arange(is_mixed.sum())
    return trees._replace(
        left=left, gain=np.empty(0), values=np.vstack([pure, values[is_mixed]])
    )


@dataclass(frozen=True)
class Subforests:
    """A `table` of `packed` groves."""

    table: TableFiles

    def __iter__(self) -> Iterator[Trees]:
        return (
            Trees(*deserialize_arrays(grove)) for (grove,) in self.table.rows("arrays")
        )

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        """By row and class, the sum of the shares in the row's leaves."""
        total = 0
        for grove in self:
            units = np.rint(grove.values / _UNIT).astype(np.int64)
            groups = np.array_split(
                matrix, 1 + len(matrix) * len(grove.roots) // MAX_VISITS_PER_BATCH
            )
            reached = (
                units.take(grove.left[grove.leaves(rows).T], axis=0) for rows in groups
            )
            total += np.concatenate([shares.sum(axis=0) for shares in reached])
        return total * _UNIT

    def trees(self) -> Trees:
        """All trees in one piece; only the leaves have values, and there are no gains."""

        def unpacked(grove: Trees) -> Trees:
            is_leaf = grove.feature == LEAF
            return grove._replace(
                values=grove.values[grove.left * is_leaf] * is_leaf[:, None]
            )

        return Trees.joined(list(map(unpacked, self)))


def make_subforests(table: OwnTable) -> Subforests:
    """What a task needs to read a table of groves."""
    return Subforests(table.files())
