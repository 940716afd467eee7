"""What a task does to grow trees: all nodes of one depth are split together.

Forests and boosting differ only in what they fit. A row has a *target* for each class and a
*weight*, and a node's value is the one summed over the other: class shares in a forest, Newton
steps in boosting. To search a node's split, the targets are projected on a random direction (Joly,
Geurts and Wehenkel, 2014), so seven classes cost no more than two. The gain of the chosen split and
all values are then computed on every class.
"""

from dataclasses import dataclass

import numpy as np

from landloom.models.levels import Levels
from landloom.models.trees import LEAF, Trees

# Rows times features that are sorted in one go; about what a processor's cache holds.
_VALUES_PER_BATCH = 1 << 16
# Running sums in single precision are off by less than this share of a node's weight.
_ROUNDING_TOLERANCE = 1e-4
# From this many rows, in all and per node, adding them up by level is faster than sorting them.
_TALLIED_ROWS, _TALLIED_ROWS_PER_NODE = 5_000, 400


@dataclass(frozen=True)
class TreeGrower:
    """The rules for trees. `leaves` limits those that are grown in one call, together.

    Each node chooses among its own `feature_share` of the features, and with `random_splits` among
    one random split point in each. The penalties shrink values, as do the gains that follow.
    """

    depth: int
    feature_share: float = 1.0
    random_splits: bool = False
    leaves: int | None = None
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0

    def grow(
        self,
        levels: Levels,
        rows: list[np.ndarray],
        targets: np.ndarray,
        weights: np.ndarray,
        random: np.random.Generator,
    ) -> Trees:
        """Grow one tree on each list of `rows`; the thresholds are levels.

        `targets` and `weights` have a row for each listed row.
        """
        sizes, rows, layers = (
            np.array([len(own) for own in rows]),
            np.concatenate(rows),
            [],
        )
        roots = np.arange(len(sizes))
        made = len(sizes)
        classes = targets.shape[1]
        # One table moves with the rows: their targets, their weights, and the weights' sum.
        table = np.hstack([targets, weights, weights.sum(axis=1, keepdims=True)])
        values, scores = self._fit(sums := _segment_sums(table, sizes), classes)
        while count := len(sizes):
            feature, threshold, left, gain = *np.full(
                (3, count), LEAF, np.int32
            ), np.zeros(count)
            layers.append((feature, threshold, left, gain, values.astype(np.float32)))
            room = (
                count if self.leaves is None else self.leaves - (made + len(roots)) // 2
            )
            is_open = (sizes >= 2 * self.min_leaf_rows) & (
                sums[:, -1] > 2 * self.min_leaf_weight
            )
            if len(layers) > self.depth or room < 1 or not is_open.any():
                break
            residuals = _projected_residuals(table, sums, sizes, classes, random)
            is_open &= _segment_sums(np.abs(residuals), sizes) > 1e-9 * sums[:, -1]
            (nodes,), (kept,) = is_open.nonzero(), is_open.repeat(sizes).nonzero()
            if not len(nodes):
                break
            sizes, own = sizes[nodes], rows[kept]
            is_large = len(own) >= max(
                _TALLIED_ROWS, _TALLIED_ROWS_PER_NODE * len(nodes)
            )
            search = (
                self._search_tallies
                if is_large and not self.random_splits
                else self._search
            )
            splits = search(
                levels, own, sizes, residuals[kept], table[:, -1][kept], random
            )

            node = np.arange(len(nodes)).repeat(sizes)
            child = 2 * node + (levels.at(splits[0], own, sizes) > splits[1][node])
            kept = kept[
                child.astype(np.min_scalar_type(2 * len(nodes))).argsort(kind="stable")
            ]
            sizes = np.bincount(child, minlength=2 * len(nodes))
            rows, table, before = rows[kept], table.take(kept, axis=0), scores[nodes]
            values, scores = self._fit(sums := _segment_sums(table, sizes), classes)
            scores[
                (sizes < self.min_leaf_rows) | (sums[:, -1] < self.min_leaf_weight)
            ] = -np.inf
            gains = scores[::2] + scores[1::2] - before
            is_made = gains > self.min_gain
            is_made[(-gains).argsort(kind="stable")[room:]] = False

            nodes, is_child = nodes[is_made], is_made.repeat(2)
            (feature[nodes], threshold[nodes]), gain[nodes] = (
                splits[:, is_made],
                gains[is_made],
            )
            left[nodes], made = made + 2 * np.arange(len(nodes)), made + 2 * len(nodes)
            if not is_made.all():
                rows, table = (
                    by_row[is_child.repeat(sizes)] for by_row in (rows, table)
                )
                sizes, sums, values, scores = (
                    a[is_child] for a in (sizes, sums, values, scores)
                )
        return Trees(roots, *map(np.concatenate, zip(*layers)))

    def _fit(self, sums: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of nodes, and by how much each node's values lower the loss."""
        targets = sums[:, :classes]
        weights = sums[:, classes:-1]
        shrunk = np.copysign(np.maximum(np.abs(targets) - self.l1_penalty, 0), targets)
        values = shrunk / (weights + (self.l2_penalty + 1e-12))
        return values, np.vecdot(values, shrunk) / 2

    def _search(self, levels, rows, sizes, residuals, weight, random) -> np.ndarray:
        """Each node's best feature and threshold; without any, one that sends all rows left."""
        starts = sizes.cumsum() - sizes
        node = np.arange(len(sizes)).repeat(sizes)
        first = starts[node]
        size = sizes[node]
        total = np.add.reduceat(weight, starts)[node]
        place = np.arange(len(rows)) - first
        # Both parts sum to 0 in every node, so one running sum serves all nodes and both parts.
        amounts = np.empty(len(rows), np.complex64)
        amounts.real = residuals / np.add.reduceat(np.abs(residuals), starts)[node]
        amounts.imag = weight / total - 1 / size
        even_share = ((place + 1) / size - 0.5).astype(np.float32)
        widest = (0.25 + self.l2_penalty / total + _ROUNDING_TOLERANCE).astype(
            np.float32
        )
        most_skew = ((0.5 - self.min_leaf_weight / total) ** 2).astype(np.float32)
        is_allowed = np.minimum(place + 1, size - place - 1) >= self.min_leaf_rows

        # Sorting these keys orders the rows by node and level, and tells where each came from.
        shift = int(sizes.max()).bit_length()
        key_type = np.int32 if len(sizes) << 8 + shift < 1 << 31 else np.int64
        bare_keys = (node << 8 + shift | place).astype(key_type)
        place_mask = (1 << shift) - 1
        best = np.zeros(len(sizes))
        splits = np.tile([[0], [255]], len(sizes))
        for features, found in self._candidates(levels, rows, sizes, random):
            # This loop takes most of a fit's time, so its arrays are changed in place.
            keys = found.astype(key_type)
            keys <<= shift
            keys |= bare_keys
            keys.sort(axis=1)
            sources = keys & place_mask
            sources += first.astype(key_type)
            running = amounts.take(sources, mode="wrap")
            running.cumsum(axis=1, out=running)
            keys >>= shift
            skew = running.imag.copy()
            merits = running.real.copy()
            skew += even_share
            skew *= skew
            is_border = skew <= most_skew
            is_border.ravel()[:-1] &= keys.ravel()[:-1] != keys.ravel()[1:]
            merits *= merits
            merits /= np.subtract(widest, skew, out=skew)
            merits *= is_border
            if self.random_splits:
                low = keys[:, starts]
                high = keys[:, starts + sizes - 1]
                is_left = keys <= np.repeat(random.uniform(low, high), sizes, axis=1)
                merits[:, :-1] *= is_left[:, :-1] & ~is_left[:, 1:]

            by_place = merits.max(axis=0) * is_allowed
            top = np.maximum.reduceat(by_place, starts)
            better = np.flatnonzero(top > best)
            tops = np.flatnonzero(by_place == top[node])
            at = tops[np.searchsorted(tops, starts[better])]
            slot, best[better] = merits[:, at].argmax(axis=0), top[better]
            middle = ((keys[slot, at] & 255) + (keys[slot, at + 1] & 255) - 1) // 2
            splits[:, better] = features[slot, better], middle
        return splits

    def _search_tallies(
        self, levels, rows, sizes, residuals, weight, random
    ) -> np.ndarray:
        """Like `_search`, from the sums that each node's rows have at each of the 256 levels."""
        nodes = np.arange(len(sizes))
        starts = sizes.cumsum() - sizes
        node = nodes.repeat(sizes)
        total = np.add.reduceat(weight, starts)
        # A node's shares of weight sum to 1, so a 2 for each row counts them in the same sum.
        amounts = residuals + 1j * (weight / total[node] + 2)
        widest = (0.25 + self.l2_penalty / total + _ROUNDING_TOLERANCE)[:, None]
        most_skew = ((0.5 - self.min_leaf_weight / total) ** 2)[:, None]
        fewest = max(self.min_leaf_rows, 1)
        first_cells = node << 8
        cells = np.empty_like(node)
        best = np.zeros(len(sizes))
        splits = np.tile([[0], [255]], len(sizes))
        for features, found in self._candidates(levels, rows, sizes, random):
            tallies = np.zeros((len(found), len(sizes), 256), complex)
            for tally, own in zip(tallies, found):
                np.add.at(tally.ravel(), np.add(first_cells, own, out=cells), amounts)
            tallies.cumsum(axis=2, out=tallies)
            left_rows = np.floor(tallies.imag / 2 + 0.25)
            skew = (tallies.imag - 2 * left_rows - 0.5) ** 2
            is_allowed = (left_rows >= fewest) & (left_rows <= sizes[:, None] - fewest)
            merits = (
                tallies.real**2 / (widest - skew) * (is_allowed & (skew <= most_skew))
            )

            by_slot = merits.max(axis=2)
            better = np.flatnonzero(by_slot.max(axis=0) > best)
            slot = by_slot[:, better].argmax(axis=0)
            level, best[better] = (
                merits[slot, better].argmax(axis=1),
                by_slot[slot, better],
            )
            above = (
                left_rows[slot, better] > left_rows[slot, better, level, None]
            ).argmax(axis=1)
            splits[:, better] = features[slot, better], (level + above - 1) // 2
        return splits

    def _candidates(self, levels, rows, sizes, random):
        """A few at a time: features by node, and the levels that the node's rows have in them."""
        width = len(levels)
        step = max(_VALUES_PER_BATCH // len(rows), 4)
        if self.feature_share >= 1:
            features = np.broadcast_to(np.arange(width)[:, None], (width, len(sizes)))
            for start in range(0, width, step):
                yield features[start:], levels.of_features(
                    slice(start, start + step)
                ).table(rows)
            return
        count = max(int(self.feature_share * width), 1)
        drawn = (
            random.random((len(sizes), width), np.float32)
            .argpartition(count - 1)[:, :count]
            .T
        )
        for features in np.split(drawn, range(step, count, step)):
            yield features, levels.at(features, rows, sizes)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of rows. What an empty run gets has no meaning."""
    return np.add.reduceat(values, np.minimum(sizes.cumsum() - sizes, len(values) - 1))


def _projected_residuals(table, sums, sizes, classes, random) -> np.ndarray:
    """How far each row's targets lie from its share of the node's, along the node's direction."""
    directions = random.normal(size=(len(sizes), classes))
    means = np.vecdot(sums[:, :classes], directions) / np.maximum(sums[:, -1], 1e-12)
    projected = np.einsum(
        "ij,ij->i", table[:, :classes], directions.repeat(sizes, axis=0)
    )
    return projected - table[:, -1] * means.repeat(sizes)
