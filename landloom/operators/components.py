"""Principal component analysis (PCA) of unscaled columns, with deterministic component signs."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import double, finite_or_null, quoted
from landloom.operators.statistics import Statistics, as_matrix, as_vectors
from landloom.storage import Folder


def _scatter_matrix(df: DataFrame, means: dict[str, float | None]) -> np.ndarray:
    """Compute the scatter matrix of the centred columns from per-partition partial sums."""
    mean_vector = np.array(list(means.values()), float)
    num_columns = len(means)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((num_columns, num_columns))
        for batch in batches:
            centred = np.nan_to_num(as_matrix(batch) - mean_vector, posinf=0, neginf=0)
            scatter += centred.T @ centred
        yield pa.record_batch(
            {"entry": np.arange(scatter.size), "product": scatter.ravel()}
        )

    partial_sums = as_vectors(df, list(means)).mapInArrow(
        compute_partial_scatter, "entry bigint, product double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("product")).collect()
    return np.reshape(
        [total for _, total in sorted(totals)], (num_columns, num_columns)
    )


def _centred(name: str, mean: float | None) -> str:
    return f"coalesce({finite_or_null(name)} - {double(mean)}, 0D)"


@dataclass(frozen=True)
class Components:
    """A fitted PCA model: column means and unit-length principal axes."""

    means: dict[str, float | None]
    axes: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], num_components: int = 3
    ) -> "Components":
        """Fit PCA, imputing missing values with the column mean.

        Each axis is oriented so that its largest-magnitude entry is positive.
        """
        statistics = Statistics.fit(df, columns)
        means = {name: summary.mean for name, summary in statistics.items()}
        if not any(summary.deviation for summary in statistics.values()):
            return cls(means, np.eye(num_components, len(columns)).tolist())
        axes = np.linalg.eigh(_scatter_matrix(df, means)).eigenvectors.T[::-1][
            :num_components
        ]
        return cls(
            means,
            [(axis * np.sign(axis[np.abs(axis).argmax()])).tolist() for axis in axes],
        )

    @property
    def names(self) -> list[str]:
        """Names of the columns that `transform` adds."""
        return [f"pca{i}" for i in range(1, len(self.axes) + 1)]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's projection onto the principal axes."""
        centred_exprs = [
            f"{_centred(name, mean)} AS _{name}" for name, mean in self.means.items()
        ]
        projections = [
            " + ".join(
                f"{double(weight)} * _{name}" for weight, name in zip(axis, self.means)
            )
            for axis in self.axes
        ]
        output_exprs = [
            f"{sql} AS {name}" for sql, name in zip(projections, self.names)
        ]
        return df.selectExpr("*", *centred_exprs).selectExpr(
            *map(quoted, df.columns), *output_exprs
        )

    def save(self, folder: Folder, name: str) -> None:
        """Save the means and axes for use on new plots."""
        folder.write_document(name, asdict(self))

    @classmethod
    def load(cls, folder: Folder, name: str) -> "Components":
        """Load saved components."""
        return cls(**folder.read_document(name))
