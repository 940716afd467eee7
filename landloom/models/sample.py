"""The bounded sample of labelled rows that trees are fitted on, in the form that tasks get."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.models.levels import MAX_BYTES, SAMPLE_TOO_WIDE_MESSAGE, Levels
from landloom.models.trees import Trees, to_coo_entries
from landloom.storage import LARGE_ROW_WRITE_OPTIONS, SampleTable, TableFiles

MAX_BINS = 256
ROWS_PER_TASK = 25_000

_FEATURE_CHUNK_SCHEMA = "place bigint, first bigint, is_listed binary, values binary"
_BINNED_COLUMN_SCHEMA = "place bigint, borders binary, levels binary"


@dataclass(frozen=True)
class BinnedTableRef:
    """A `table` of levels by feature, which each task reads itself, and the rows' class codes."""

    table: TableFiles
    labels: np.ndarray

    def __reduce__(self):
        return BinnedTableRef, (self.table, self.labels)

    @cached_property
    def value(self) -> tuple[Levels, np.ndarray]:
        """The levels and class codes. Without a feature that varies, there is a constant one."""
        columns = [levels for _, levels in sorted(self.table.rows("place", "levels"))]
        columns = columns or [zlib.compress(bytes(len(self.labels)))]
        levels = Levels.of(
            np.frombuffer(zlib.decompress(own), np.uint8) for own in columns
        )
        return levels, self.labels


@dataclass(frozen=True)
class BinnedSample:
    """Rows whose values are replaced by their *level*, the number of `borders` below them.

    `shipped` holds the `Levels` of the `used` features, and the class codes. The features left out
    are only those that have the same value in all rows.
    """

    shipped: BinnedTableRef
    used: list[int]
    borders: np.ndarray
    class_rows: np.ndarray
    majority: int | None

    def thinned(self, percent: int, random: np.random.Generator) -> np.ndarray:
        """A random `percent` of the majority's row numbers, rounded down, and all others."""
        is_majority = self.shipped.labels == self.majority
        majority = np.flatnonzero(is_majority)
        others = np.flatnonzero(~is_majority)
        kept = len(majority) * percent // 100 if len(others) else len(majority)
        return np.sort(np.append(others, random.choice(majority, kept, replace=False)))

    def weights(self, rows: np.ndarray, balanced: bool) -> np.ndarray:
        """Weights for some rows; if `balanced`, such that all their classes count alike."""
        labels = self.shipped.labels[rows]
        counts = np.bincount(labels)
        even = len(rows) / np.count_nonzero(counts) / counts[labels]
        return even if balanced else np.ones(len(rows))

    def in_values(self, trees: Trees) -> Trees:
        """Turn trees that split levels into trees that split the values of the `used` features."""
        return trees._replace(threshold=self.borders[trees.feature, trees.threshold])


def bin_sample(
    rows: DataFrame, classes: int, majority: int | None, bins: int
) -> BinnedSample:
    """Cut each feature of a stored, bounded table of id, label and features into `bins`.

    The values are regrouped by feature and cut on the executors, which store the levels. They also
    sort the ids, so that only a number and a class code are fetched for each row.
    """
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"A feature takes 2 to {MAX_BINS} bins")
    rows = rows.withColumn("key", F.monotonically_increasing_id())
    by_id = rows.orderBy(F.asc_nulls_last("id"), "key")
    listed, labels = (
        own.to_numpy() for own in by_id.selectExpr("key", "int(label)").toArrow()
    )
    keys = np.sort(listed)
    order = keys.searchsorted(listed).astype(np.int32)
    class_rows = np.bincount(labels, None, classes)
    columns = _bin_nonconstant_features(rows, keys, order, bins)
    table = SampleTable(columns, LARGE_ROW_WRITE_OPTIONS)
    if table.size > MAX_BYTES:
        table.remove()
        raise ValueError(SAMPLE_TOO_WIDE_MESSAGE)
    shipped = BinnedTableRef(table.files(), labels.astype(np.min_scalar_type(classes)))
    constant = 0, _compute_bin_edges(np.zeros(1, np.float32), bins).tobytes()
    used, borders = zip(*sorted(shipped.table.rows("place", "borders")) or [constant])
    borders = np.frombuffer(b"".join(borders), np.float32).reshape(-1, MAX_BINS)
    return BinnedSample(shipped, list(used), borders, class_rows, majority)


def _bin_nonconstant_features(
    rows: DataFrame, keys: np.ndarray, order: np.ndarray, bins: int
) -> DataFrame:
    """The place and borders of each feature that varies, and its deflated levels in `order`."""
    vectors = rows.withColumn("vector", F.unwrap_udt("features"))
    vectors = vectors.selectExpr(
        "key", "vector.indices", "cast(vector.values AS array<float>)"
    )
    pieces = vectors.toDF("key", "indices", "values").mapInArrow(
        partial(_iter_feature_chunks, keys), _FEATURE_CHUNK_SCHEMA
    )
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    size = len(keys)
    by_feature = pieces.repartition(
        min(tasks, 1 + size // ROWS_PER_TASK), "place"
    ).groupBy("place")
    return by_feature.applyInArrow(
        lambda own: _bin_feature(own, order, bins), _BINNED_COLUMN_SCHEMA
    )


def _iter_feature_chunks(
    keys: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """By batch of dense or sparse vectors and feature: the rows from its `first`, and values."""
    for batch in batches:
        rows, places, values = to_coo_entries(batch["indices"], batch["values"])
        if not len(values):
            continue
        order = np.argsort(places, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(places[order])) + 1)
        yield pa.record_batch(
            {
                "place": [places[own[0]] for own in groups],
                "first": np.full(
                    len(groups), keys.searchsorted(batch["key"][0].as_py())
                ),
                "is_listed": [
                    np.packbits(np.bincount(rows[own])).tobytes() for own in groups
                ],
                "values": [values[own].tobytes() for own in groups],
            }
        )


def _bin_feature(pieces: pa.Table, order: np.ndarray, bins: int) -> pa.Table:
    """One row with a feature's borders and levels, or none if it does not vary."""
    column = np.zeros(len(order), np.float32)
    for piece in pieces.to_pylist():
        rows = np.flatnonzero(
            np.unpackbits(np.frombuffer(piece["is_listed"], np.uint8))
        )
        column[piece["first"] + rows] = np.frombuffer(piece["values"], np.float32)
    borders = _compute_bin_edges(column, bins)
    levels = zlib.compress(np.searchsorted(borders, column).astype(np.uint8)[order], 1)
    place = pieces["place"][:1]
    cut = pa.table({"place": place, "borders": [borders.tobytes()], "levels": [levels]})
    return cut if column.min() < column.max() else cut[:0]


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Borders between all distinct values if these are few, else at quantiles; then infinity."""
    distinct = np.unique(column)
    below = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        quantiles = np.quantile(column, np.linspace(0, 1, bins - 1), method="lower")
        below = np.unique(
            np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
        )
    middles = distinct[below] / 2 + distinct[below + 1] / 2
    middles = np.where(middles < distinct[below + 1], middles, distinct[below])
    return np.pad(middles, (0, MAX_BINS - len(middles)), constant_values=np.inf)
