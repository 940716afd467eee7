"""A compact matrix of bin indices that packs each one-hot group into about one byte per row."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Samples larger than this many bytes are rejected.
MAX_BYTES = 1 << 30
SAMPLE_TOO_WIDE_MESSAGE = "The sample is too wide; lower fit_rows or encode by target"

_MAX_MARKERS = 255


@dataclass(frozen=True)
class Levels:
    """Bin indices with exclusive feature bundling. `line` maps features to bundles in `codes`.

    Mutually exclusive indicators share a bundle, in which each row stores the `mark` of its active
    indicator. Any other feature has mark 0 and a separate bundle holding its bin indices.
    """

    codes: np.ndarray
    line: np.ndarray
    mark: np.ndarray

    @classmethod
    def of(cls, columns: Iterable[np.ndarray]) -> "Levels":
        """Pack binned columns in order, bundling consecutive mutually exclusive indicators."""
        codes = []
        bundle_indices = []
        markers = []
        marker = 0
        for column in columns:
            is_indicator = column.max() == 1
            if (
                is_indicator
                and 0 < marker < _MAX_MARKERS
                and not (codes[-1] * column).any()
            ):
                marker += 1
                codes[-1] = codes[-1] + marker * column
            else:
                marker = int(is_indicator)
                codes.append(column)
            if len(codes) * len(column) > MAX_BYTES:
                raise ValueError(SAMPLE_TOO_WIDE_MESSAGE)
            bundle_indices.append(len(codes) - 1)
            markers.append(marker)
        return cls(
            np.array(codes), np.array(bundle_indices), np.array(markers, np.uint8)
        )

    def __len__(self) -> int:
        return len(self.line)

    def of_rows(self, rows: np.ndarray) -> "Levels":
        """Select a subset of rows."""
        return Levels(self.codes.take(rows, axis=1), self.line, self.mark)

    def of_features(self, features: np.ndarray | slice) -> "Levels":
        """Select a subset of features."""
        return Levels(self.codes, self.line[features], self.mark[features])

    def table(self, rows: np.ndarray) -> np.ndarray:
        """Return the bin indices of `rows`, with shape (features, rows)."""
        return _decode_bins(
            self.codes[self.line].take(rows, axis=1), self.mark[:, None]
        )

    def at(
        self, features: np.ndarray, rows: np.ndarray, run_lengths: np.ndarray | int = 1
    ) -> np.ndarray:
        """Look up bin indices, using separate `features` for each consecutive run of `rows`."""
        offsets = self.line[features] * self.codes.shape[1]
        markers = self.mark[features]
        codes = self.codes.take(offsets.repeat(run_lengths, axis=-1) + rows)
        return (
            _decode_bins(codes, markers.repeat(run_lengths, axis=-1))
            if markers.any()
            else codes
        )


def _decode_bins(codes: np.ndarray, markers: np.ndarray) -> np.ndarray:
    return (
        codes * (markers == 0) + ((codes == markers) & (markers != 0))
        if markers.any()
        else codes
    )
