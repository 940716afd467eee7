"""Materialized training data, with the sampled and weighted views that learners need."""

import threading
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.values import double
from landloom.models.sample import BinnedSample, bin_sample
from landloom.operators.encoding import Labels
from landloom.operators.sampling import exact_sample_condition
from landloom.schema import MAJORITY_CLASS
from landloom.storage import materialize

MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Examples:
    """Training rows (`id`, `clase` and a `features` vector) and their per-class counts."""

    rows: DataFrame
    labels: Labels
    is_stored: bool = True
    _samples: dict = field(default_factory=dict, init=False, repr=False)
    _sampling: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def store(cls, rows: DataFrame, labels: Labels) -> "Examples":
        """Materialize the rows, partitioned and sorted by id so that every fit is reproducible.

        `labels` may include classes with no rows, so that several fits can share a label encoding.
        """
        num_rows = sum(labels.counts.values())
        if num_rows == 0:
            raise ValueError("There is no labelled plot to learn from")
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(parallelism, 1 + num_rows // MIN_ROWS_PER_TASK),
            num_rows // MAX_ROWS_PER_TASK,
        )
        return cls(
            materialize(
                rows.repartition(num_partitions, "id").sortWithinPartitions("id")
            ),
            labels,
        )

    @classmethod
    def for_one_sample(
        cls, rows: DataFrame, labels: Labels, max_rows: int
    ) -> "Examples":
        """Create examples for use through `sample` alone, so only sampled rows are materialized."""
        if sum(labels.counts.values()) <= max_rows:
            return cls.store(rows, labels)
        return cls(rows, labels, is_stored=False)

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the rows belong to."""
        return self.rows.sparkSession

    @property
    def classes(self) -> int:
        """The number of classes, which is also the length of a probability array."""
        return len(self.labels.counts)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.labels.counts.values())

    def thinned(self, percent: int, seed: int) -> "Examples":
        """Randomly undersample the majority class to `percent` (rounded down), keeping other rows."""
        majority_count = self.labels.counts.get(MAJORITY_CLASS, 0)
        sample_size = majority_count * percent // 100
        if sample_size == majority_count or majority_count == self.size:
            return self
        is_majority = F.expr(f"clase = '{MAJORITY_CLASS}'")
        is_sampled = exact_sample_condition(
            self.rows.filter(is_majority), majority_count, sample_size, seed
        )
        labels = Labels(self.labels.counts | {MAJORITY_CLASS: sample_size})
        return replace(
            self, rows=self.rows.filter(~is_majority | is_sampled), labels=labels
        )

    def labelled(self, balanced: bool = False) -> DataFrame:
        """Add Spark ML's `label` and `weight` columns, using balanced class weights if `balanced`."""
        counts = self.labels.counts.values()
        mean_class_size = self.size / sum(count > 0 for count in counts)
        weights = ", ".join(
            double(mean_class_size / max(n, 1) if balanced else 1) for n in counts
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(self.classes, 2)}
        }
        label = (
            self.labels.code().cast("double").alias("label", metadata=label_metadata)
        )
        return self.rows.select("*", label).selectExpr(
            "*", f"array({weights})[int(label)] weight"
        )

    def sample(self, max_rows: int, bins: int) -> BinnedSample:
        """Return a binned uniform sample of up to `max_rows` rows, cached for reuse across fits."""
        with self._sampling:
            if (max_rows, bins) not in self._samples:
                rows, class_names = self.labelled(), self.labels.names
                if self.size > max_rows:
                    ids = rows if self.is_stored else materialize(rows.select("id"))
                    rows = rows.filter(
                        exact_sample_condition(ids, self.size, max_rows, seed=0)
                    )
                rows = rows if self.is_stored else materialize(rows)
                majority_index = (
                    class_names.index(MAJORITY_CLASS)
                    if MAJORITY_CLASS in class_names
                    else None
                )
                self._samples[max_rows, bins] = bin_sample(
                    rows, self.classes, majority_index, bins
                )
            return self._samples[max_rows, bins]
