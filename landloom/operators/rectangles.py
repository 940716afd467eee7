"""Batched rectangular range counts and order statistics over one block of weighted points.

Counting uses a wavelet matrix over the point ranks, so its cost is independent of the number of
points in a rectangle. Rectangles are passed as four arrays: west, east, south and north. Bounds
are inclusive, and a rectangle with NaN bounds is empty.
"""

from typing import NamedTuple

import numpy as np

# Use brute force instead of recursing when at most this many point-rectangle tests are needed.
MAX_BRUTE_FORCE_TESTS = 60_000
# Ranks within a block fit in 32 bits, which halves the memory traffic of every step.
_RANK_DTYPE = np.int32


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    totals = np.empty(
        len(values) + 1, _RANK_DTYPE if values.dtype == bool else np.int64
    )
    totals[0], totals[1:] = 0, values
    return totals.cumsum(dtype=totals.dtype, out=totals)


class _Axis(NamedTuple):
    """Point ranks along one axis, and each rectangle's half-open rank interval."""

    ranks: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> "_Axis":
        order = np.argsort(values)
        ranks = np.empty(len(values), _RANK_DTYPE)
        sorted_vals = values[order]
        ranks[order] = np.arange(len(values))
        start = sorted_vals.searchsorted(low, "left")
        stop = sorted_vals.searchsorted(high, "right")
        return cls(ranks, np.array([start, np.maximum(start, stop)], _RANK_DTYPE))

    def of_points(self, indices: slice | np.ndarray) -> "_Axis":
        is_selected = np.zeros(len(self.ranks), bool)
        ranks = self.ranks[indices].astype(np.intp)
        is_selected[ranks] = True
        rank_map = _prefix_sums(is_selected)
        return _Axis(rank_map.take(ranks), rank_map.take(self.spans))

    def of_rectangles(self, mask: np.ndarray) -> "_Axis":
        return _Axis(self.ranks, self.spans.compress(mask, axis=1))

    def covers(self) -> np.ndarray:
        return (self.spans[0, :, None] <= self.ranks) & (
            self.ranks < self.spans[1, :, None]
        )


def _weigh(x: _Axis, y: _Axis, weights: np.ndarray) -> np.ndarray:
    y_ranks = np.empty_like(y.ranks)
    level_weights = np.empty_like(weights)
    y_ranks[x.ranks] = y.ranks
    if is_weighted := (weights != 1).any():
        level_weights[x.ranks] = weights
    spans = np.repeat(x.spans[:, None], 2, axis=1)
    weight_below = np.zeros(y.spans.shape, np.int64 if is_weighted else _RANK_DTYPE)
    for bit in reversed(range(len(weights).bit_length())):
        is_zero = (y_ranks & (1 << bit)) == 0
        set_bit_mask = -((y.spans >> bit) & 1)
        order = np.concatenate([np.flatnonzero(is_zero), np.flatnonzero(~is_zero)])
        y_ranks = y_ranks.take(order)
        zero_counts = _prefix_sums(is_zero)
        indices = spans.astype(np.intp)
        # With unit weights, the zero counts that remap a span are also its cumulative weights.
        cum_weights = zero_spans = zero_counts.take(indices)
        if is_weighted:
            cum_weights = _prefix_sums(level_weights * is_zero).take(indices)
            level_weights = level_weights.take(order)
        weight_below += (cum_weights[1] - cum_weights[0]) & set_bit_mask
        # Remap each span to `zero_spans`, or past all zero-bit points if its y bound's bit is set.
        spans += zero_counts[-1]
        spans -= 2 * zero_spans
        spans &= set_bit_mask
        spans += zero_spans
    return (weight_below[1] - weight_below[0]).astype(np.int64)


def count_inside(x, y, weights, west, east, south, north) -> np.ndarray:
    """Return the total weight of the points in each rectangle."""
    return _weigh(_Axis.of(x, west, east), _Axis.of(y, south, north), weights)


def _select_kth_indices(
    x: _Axis, y: _Axis, weights: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of the points at the given weighted `ranks` within each rectangle.

    Points must be sorted by value, and `ranks` has one ascending column per rectangle. Counting a
    rectangle's points in the lower half determines which half to search. Its ranks share that
    count for as long as they fall in the same half.
    """
    if len(weights) == 1 or len(weights) * ranks.shape[1] <= MAX_BRUTE_FORCE_TESTS:
        cum_weights = ((x.covers() & y.covers()) * weights).cumsum(axis=1)
        return (cum_weights > ranks[..., None]).argmax(axis=2)
    mid = len(weights) // 2
    lower_axes = [axis.of_points(slice(mid)) for axis in (x, y)]
    lower_counts = _weigh(*lower_axes, weights[:mid])
    in_upper, (lower_idx, upper_idx) = ranks >= lower_counts, np.zeros(
        (2, *ranks.shape), np.int64
    )
    if (mask := ~in_upper[0]).any():
        lower_axes = [axis.of_rectangles(mask) for axis in lower_axes]
        local_ranks = np.minimum(ranks, lower_counts - 1).compress(mask, axis=1)
        lower_idx[:, mask] = _select_kth_indices(
            *lower_axes, weights[:mid], local_ranks
        )
    if (mask := in_upper[-1]).any():
        upper_axes = [
            axis.of_rectangles(mask).of_points(slice(mid, None)) for axis in (x, y)
        ]
        local_ranks = np.maximum(ranks - lower_counts, 0).compress(mask, axis=1)
        upper_idx[:, mask] = mid + _select_kth_indices(
            *upper_axes, weights[mid:], local_ranks
        )
    return np.where(in_upper, upper_idx, lower_idx)


def select_kth_inside(
    x, y, weights, values, place, west, east, south, north
) -> np.ndarray:
    """Return the k-th smallest value in each rectangle, where `place` is the zero-based k.

    A point with weight w is counted w times.
    """
    order = np.argsort(values)
    axes = _Axis.of(x[order], west, east), _Axis.of(y[order], south, north)
    return values[order[_select_kth_indices(*axes, weights[order], place[None])[0]]]


class RangeQueryIndex:
    """An index of points and query rectangles, built once and reused across value columns."""

    def __init__(self, x, y, west, east, south, north):
        # Sort rectangles from west to east to improve the memory locality of lookups.
        order = np.argsort(west)
        self._as_given = np.argsort(order)
        self._axes = _Axis.of(x, west[order], east[order]), _Axis.of(
            y, south[order], north[order]
        )

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of the points in each rectangle."""
        return _weigh(*self._axes, weights)[self._as_given]

    def medians(
        self, weights: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each rectangle's median, ignoring NaN; `counts` must use the same weights."""
        order, nan_indices = np.split(
            np.argsort(values), [np.count_nonzero(~np.isnan(values))]
        )
        num_valid = np.empty_like(counts)
        medians = np.full(len(counts), np.nan)
        num_valid[self._as_given] = counts
        num_valid -= _weigh(
            *(axis.of_points(nan_indices) for axis in self._axes), weights[nan_indices]
        )
        if (non_empty := num_valid > 0).any():
            axes = [
                axis.of_rectangles(non_empty).of_points(order) for axis in self._axes
            ]
            ranks = np.array([num_valid[non_empty] - 1, num_valid[non_empty]]) // 2
            low, high = values[order[_select_kth_indices(*axes, weights[order], ranks)]]
            medians[non_empty] = np.where(
                num_valid[non_empty] % 2, high, high / 2 + low / 2
            )
        return medians[self._as_given]


def median_inside(x, y, weights, values, west, east, south, north) -> np.ndarray:
    """Return the median of the non-NaN values in each rectangle, or NaN if there are none."""
    index = RangeQueryIndex(x, y, west, east, south, north)
    return index.medians(weights, values, index.counts(weights))
