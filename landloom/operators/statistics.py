"""Column statistics, and the imputation and scaling that are fitted from them."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.values import (
    clip_to_range,
    constant,
    double,
    finite_or_null,
    quoted,
    with_expressions,
)
from landloom.operators.ranking import ordered_rank
from landloom.storage import Folder

# A column with more missing values than this is flagged as sparse.
SPARSE_THRESHOLD = 20


def as_vectors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pack the columns into one array of doubles for faster transfer to Python."""
    return df.selectExpr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
    )


def as_matrix(vectors: pa.RecordBatch) -> np.ndarray:
    """Convert an `as_vectors` batch to a matrix with one row per record and NaN for nulls."""
    return (
        vectors[0]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(vectors.num_rows, -1)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with missing-value counts and summary statistics.

    Columns are unpivoted just before a partial aggregation, so the number of aggregates is
    independent of the table width and each task shuffles only one row per column.
    """
    values_df = as_vectors(df, columns).toDF("values").selectExpr("values", "1 AS rows")
    # Add a zero-count placeholder row so that every column is profiled even if the table is empty.
    null_array = f"array_repeat(double(NULL), {len(columns)})"
    values_df = values_df.union(
        df.sparkSession.range(1, numPartitions=1).selectExpr(null_array, "0")
    )
    agg_exprs = [
        "sum(rows) AS row_count",
        "sum(rows) - count(given) AS null_count",
        "count(given) - count(value) AS nonfinite_count",
        f"sum(rows) - count(value) > {SPARSE_THRESHOLD} AS is_sparse",
        "if(min(value) = max(value), min(value), avg(value)) AS mean_val",
        "if(min(value) = max(value), 0, stddev_pop(value)) AS std_val",
        "min(value) AS min_val",
        "max(value) AS max_val",
    ]
    return (
        values_df.selectExpr("rows", "posexplode(values) AS (column_name, given)")
        .withColumn("value", F.expr(finite_or_null("given")))
        .groupBy("column_name")
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "column_name",
            constant(list(columns), "array<string>")[F.col("column_name")],
        )
    )


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each `as_vectors` batch to one row per column.

    `squares` is the sum of squared deviations from the batch mean.
    """
    for values in map(as_matrix, batches):
        is_valid = np.isfinite(values)
        valid_counts = is_valid.sum(axis=0)
        with np.errstate(over="ignore", invalid="ignore"):
            total = values.sum(axis=0, where=is_valid)
            sum_squares = ((values - total / valid_counts) ** 2).sum(
                axis=0, where=is_valid
            )
        yield pa.record_batch(
            {
                "place": np.arange(len(valid_counts)),
                "present": valid_counts,
                "missing": len(values) - valid_counts,
                "total": total,
                "squares": sum_squares,
                "low": values.min(axis=0, where=is_valid, initial=np.inf),
                "high": values.max(axis=0, where=is_valid, initial=-np.inf),
            }
        )


def missing_counts(df: DataFrame) -> dict[str, int]:
    """Count the missing values in every column, regardless of data type."""
    exprs = [
        finite_or_null(quoted(n)) if dtype == "double" else quoted(n)
        for n, dtype in df.dtypes
    ]
    num_rows, *valid_counts = df.selectExpr(
        "count(*)", *[f"count({expr})" for expr in exprs]
    ).first()
    return {name: num_rows - count for name, count in zip(df.columns, valid_counts)}


@dataclass(frozen=True)
class Summary:
    """A column's valid and missing counts, and its statistics (None if it has no valid values)."""

    mean: float | None = None
    deviation: float | None = None
    low: float | None = None
    high: float | None = None
    present: int = 0
    missing: int = 0

    def filled_with(self, fill_value: float | None) -> "Summary":
        """Return the column's summary after imputing its missing values with `fill_value`."""
        if not (self.present and self.missing):
            return self
        num_rows = self.present + self.missing
        missing_rate = self.missing / num_rows
        delta = fill_value - self.mean
        stddev = math.sqrt(1 - missing_rate) * math.hypot(
            self.deviation, math.sqrt(missing_rate) * delta
        )
        bounds = min(self.low, fill_value), max(self.high, fill_value)
        return Summary(self.mean + missing_rate * delta, stddev, *bounds, num_rows)

    def imputed(self, expr: str) -> str:
        """Build SQL that replaces missing values with the mean."""
        return f"coalesce({finite_or_null(expr)}, {double(self.mean)})"

    def standardized(self, expr: str) -> str:
        """Build SQL for the z-score, using the population stddev (1 for a constant column)."""
        return f"({expr} - {double(self.mean)}) / {double(self.deviation or 1)}"

    def normalized(self, expr: str) -> str:
        """Build SQL for min-max scaling without clipping; a zero range is treated as 1."""
        value_range = 0 if self.low is None else self.high - self.low
        return f"({expr} - {double(self.low)}) / {double(value_range or 1)}"


class Statistics(dict[str, Summary]):
    """Summaries keyed by column name, fitted on one DataFrame and reusable on others."""

    @classmethod
    def fit(cls, df: DataFrame, columns: Iterable[str]) -> "Statistics":
        """Summarize the columns in one pass."""
        columns = list(columns)
        summaries = {
            name: Summary(
                *stats, present=num_rows - nulls - nonfinite, missing=nulls + nonfinite
            )
            for name, num_rows, nulls, nonfinite, _, *stats in profile_columns(
                df, columns
            ).collect()
        }
        return cls({name: summaries.get(name, Summary()) for name in columns})

    @classmethod
    def fit_wide(cls, df: DataFrame, columns: Sequence[str]) -> "Statistics":
        """Like `fit`, but for wide tables: aggregate Arrow batches instead of unpivoting."""
        moment_fields = "total double, squares double, low double, high double"
        schema = f"place bigint, present bigint, missing bigint, {moment_fields}"
        moments_df = as_vectors(df, columns).mapInArrow(_batch_moments, schema)
        column_window = Window.partitionBy("place")
        mean = F.try_divide(
            F.sum("total").over(column_window), F.sum("present").over(column_window)
        )
        sum_squares = (
            "sum(squares + present * pow(try_divide(total, present) - mean, 2))"
        )
        agg_exprs = [
            "if(min(low) = max(high), min(low), first(mean))",
            f"if(min(low) = max(high), 0, sqrt(try_divide({sum_squares}, sum(present))))",
            "min(low) FILTER (WHERE present > 0)",
            "max(high) FILTER (WHERE present > 0)",
            "sum(present)",
            "sum(missing)",
        ]
        stats_df = (
            moments_df.withColumn("mean", mean)
            .groupBy("place")
            .agg(*map(F.expr, agg_exprs))
        )
        summaries = {index: Summary(*stats) for index, *stats in stats_df.collect()}
        return cls(
            {
                name: summaries.get(index, Summary())
                for index, name in enumerate(columns)
            }
        )

    def impute(self, df: DataFrame, skip_cols: Sequence[str] = ()) -> DataFrame:
        """Replace missing values with the mean, or with null in `skip_cols`."""
        exprs = {
            n: finite_or_null(n) if n in skip_cols else summary.imputed(n)
            for n, summary in self.items()
        }
        return with_expressions(df, exprs)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Scale to zero mean and unit variance; missing values become null."""
        return with_expressions(
            df, {n: s.standardized(finite_or_null(n)) for n, s in self.items()}
        )

    def normalize(self, df: DataFrame) -> DataFrame:
        """Min-max scale the fitted range to [0, 1]; missing values become null."""
        return with_expressions(
            df, {n: s.normalized(finite_or_null(n)) for n, s in self.items()}
        )

    def save(self, folder: Folder, name: str) -> None:
        """Save the fitted statistics for use on new plots."""
        folder.write_document(
            name, {column: asdict(summary) for column, summary in self.items()}
        )

    @classmethod
    def load(cls, folder: Folder, name: str) -> "Statistics":
        """Load the fitted statistics."""
        return cls(
            {column: Summary(**s) for column, s in folder.read_document(name).items()}
        )


def clip(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Clip columns to their valid ranges."""
    return with_expressions(
        df, {name: clip_to_range(name, *bounds) for name, bounds in ranges.items()}
    )


def exact_totals(name: str) -> Column:
    """Aggregate an integer column to a struct of its exact, order-independent sum and its count."""
    return F.expr(f"struct(sum(cast({name} AS decimal(38))), count({name}))")


def pooled_mean(totals: Iterable[tuple]) -> float | None:
    """Return the overall mean of the (sum, count) pairs produced by `exact_totals`."""
    non_empty = [(int(total), count) for total, count in totals if count]
    return (
        sum(total for total, _ in non_empty) / sum(n for _, n in non_empty)
        if non_empty
        else None
    )


def exact_means(df: DataFrame, *columns: str) -> list[float | None]:
    """Compute the means of integer columns from exact sums."""
    return [
        pooled_mean([totals]) for totals in df.agg(*map(exact_totals, columns)).first()
    ]


def grouped_median(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the exact `median` of non-missing values per key, for groups of any size."""
    counts_df = (
        df.groupBy(key, F.expr(finite_or_null(column)).alias("value")).count().dropna()
    )
    middle_values_df = ordered_rank(counts_df, [key], ["value"], ["count"]).filter(
        "count_before <= count_total DIV 2 AND count_before + count > (count_total - 1) DIV 2"
    )
    return middle_values_df.groupBy(key).agg(F.avg("value").alias("median"))


def percentiles(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Compute approximate percentiles 1 to 99 and the exact count of values <= `threshold`."""
    probabilities = f"array({', '.join(double(p / 100) for p in range(1, 100))})"
    return df.selectExpr(
        f"percentile_approx({column}, {probabilities}, 10000) AS estimates",
        f"count({column}) AS value_count",
        f"count_if({column} <= {double(threshold)}) AS within_threshold",
    ).selectExpr(
        "inline(arrays_zip(sequence(1, 99), coalesce(estimates, array())))"
        " AS (percentile_no, estimate)",
        "value_count",
        "within_threshold",
    )
