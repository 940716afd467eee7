"""Flat-array representation of fitted decision trees, with merging, serialization and scoring."""

import io
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF = -1
# Approximate batch size for tree traversal, in rows times trees.
MAX_VISITS_PER_BATCH = 100_000
# Approximate batch size for densifying sparse vectors, in rows times features.
MAX_CELLS_PER_BATCH = 1 << 24


class Trees(NamedTuple):
    """Decision trees stored as root indices plus each node's split, `gain` and per-class values.

    A row goes to node `left` if its `feature` is at most `threshold`, otherwise to `left + 1`.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, chunks: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of all chunks in order, offsetting their node indices."""
        offsets = np.cumsum([0, *(len(chunk.left) for chunk in chunks)]).tolist()
        shifted = [
            c._replace(roots=c.roots + n, left=c.left + n)
            for c, n in zip(chunks, offsets)
        ]
        return cls(*map(np.concatenate, zip(*shifted)))

    def split(self, chunk_size: int) -> Iterator["Trees"]:
        """Yield chunks of whole trees with about `chunk_size` nodes each.

        Each tree's nodes must be contiguous.
        """
        root_chunks = np.split(
            self.roots, np.flatnonzero(np.diff(self.roots // chunk_size)) + 1
        )
        starts = [int(roots[0]) for roots in root_chunks]
        for roots, start, end in zip(
            root_chunks, starts, [*starts[1:], len(self.left)]
        ):
            chunk = Trees(roots - start, *(column[start:end] for column in self[1:]))
            yield chunk._replace(left=chunk.left - start)

    def first(self, count: int) -> "Trees":
        """Return the first `count` trees. Each tree's nodes must be contiguous."""
        end = self.roots[count] if count < len(self.roots) else len(self.left)
        return Trees(self.roots[:count], *(column[:end] for column in self[1:]))

    def leaf_counts(self) -> np.ndarray:
        """Return the number of leaves per tree. Each tree's nodes must be contiguous."""
        return np.add.reduceat(self.feature == LEAF, self.roots, dtype=int)

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each row reaches in each tree, shaped (rows, trees)."""
        nodes = np.tile(self.roots, len(matrix))
        flat = matrix.ravel()
        active = np.flatnonzero(self.feature[nodes] != LEAF)
        current = nodes[active]
        row_start = active // len(self.roots) * matrix.shape[1]
        while len(active):
            current = self.left[current] + (
                flat[row_start + self.feature[current]] > self.threshold[current]
            )
            nodes[active] = current
            non_leaf = np.flatnonzero(self.feature[current] != LEAF)
            active = active[non_leaf]
            current = current[non_leaf]
            row_start = row_start[non_leaf]
        return nodes.reshape(len(matrix), len(self.roots))

    def sums(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's leaf values summed over all trees, shaped (rows, classes)."""
        batches = np.array_split(
            matrix, 1 + len(matrix) * len(self.roots) // MAX_VISITS_PER_BATCH
        )
        leaf_values = (
            self.values.take(self.leaves(batch).T, axis=0) for batch in batches
        )
        return np.concatenate(
            [values.sum(axis=0, dtype=float) for values in leaf_values]
        )


def serialize_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays to NumPy's `.npz` format."""
    archive = io.BytesIO()
    np.savez(archive, *arrays)
    return archive.getvalue()


def deserialize_arrays(content: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by `serialize_arrays`."""
    return list(np.load(io.BytesIO(content)).values())


def run_distributed(
    spark: SparkSession, func: Callable[[int], Sequence], count: int
) -> DataFrame:
    """Run `func(0)` to `func(count - 1)` on the cluster, returning `id` and serialized `arrays`."""

    def run_partition(batches):
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            yield pa.record_batch(
                {"id": [index], "arrays": [serialize_arrays(func(index))]}
            )

    ids_df = spark.range(
        count, numPartitions=min(count, spark.sparkContext.defaultParallelism)
    )
    return ids_df.mapInArrow(run_partition, "id bigint, arrays binary")


def with_selected_features(
    df: DataFrame, feature_indices: list[int], output_col: str
) -> DataFrame:
    """Add an array of the `features` at `feature_indices`, densifying only those entries."""
    sliced_df = VectorSlicer(
        inputCol="features", outputCol=output_col, indices=feature_indices
    ).transform(df)
    return sliced_df.withColumn(output_col, vector_to_array(output_col, "float32"))


def _iter_feature_matrices(
    indices: pa.Array, values: pa.Array, feature_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield bounded-size matrices of the selected features from dense or sparse vectors."""
    batch_size = 1 + MAX_CELLS_PER_BATCH // len(feature_indices)
    # Map all unselected features to one extra column.
    feature_to_col = np.full(feature_indices.max() + 2, len(feature_indices), np.int32)
    feature_to_col[feature_indices] = np.arange(len(feature_indices))
    for start in range(0, len(values), batch_size):
        batch_indices = indices.slice(start, batch_size)
        batch_values = values.slice(start, batch_size)
        if batch_indices.null_count == len(batch_values):
            yield batch_values.flatten().to_numpy().reshape(len(batch_values), -1).take(
                feature_indices, axis=1
            )
            continue
        rows, cols, data = to_coo_entries(batch_indices, batch_values)
        matrix = np.zeros((len(batch_values), len(feature_indices) + 1), np.float32)
        matrix[rows, feature_to_col.take(cols, mode="clip")] = data
        yield matrix


def to_coo_entries(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert vectors to COO (row, column, value) arrays. Dense vectors have null `indices`."""
    data = values.flatten().to_numpy()
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(values), dtype=np.int32), lengths)
    cols = np.arange(len(data)) - (np.cumsum(lengths) - lengths)[rows]
    is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)
    cols[is_sparse[rows]] = indices.flatten().to_numpy()
    return rows, cols, data


def with_probabilities(
    df: DataFrame, feature_indices: list[int], score_fn: Callable, output_col: str
) -> DataFrame:
    """Add class probabilities by applying `score_fn` to the selected features and normalizing."""

    @F.arrow_udf("array<double>")
    def predict_proba(indices: pa.Array, values: pa.Array) -> pa.Array:
        scores = np.concatenate(
            list(
                map(
                    score_fn,
                    _iter_feature_matrices(indices, values, np.array(feature_indices)),
                )
            )
        )
        scores = scores / scores.sum(axis=1, keepdims=True)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), scores.shape[1])

    vector = F.unwrap_udt("features")
    values = vector["values"].cast("array<float>")
    return df.withColumn(output_col, predict_proba(vector["indices"], values))
