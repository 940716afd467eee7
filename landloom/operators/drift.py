"""Distribution drift between the numeric columns of two tables.

Each column is binned at the training quantiles, and the rows of both tables are counted per bin.
Only quantile sketches and counts are shuffled, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.values import constant, double, finite_or_null
from landloom.operators.statistics import as_vectors

# Conventional population stability index (PSI) threshold for significant drift.
DRIFT_THRESHOLD = 0.25
# Lower bound on a bin's share, which keeps the PSI finite for empty bins.
MIN_BIN_SHARE = 1e-4

_MISSING_BIN = -1


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    vectors = as_vectors(df, columns).toDF("values")
    exploded_df = vectors.selectExpr("posexplode(values) AS (place, given)")
    return exploded_df.selectExpr("place", f"{finite_or_null('given')} AS value")


def _counts_by_bin(
    train: DataFrame, test: DataFrame, width: int, num_bins: int
) -> DataFrame:
    """Count train and test values per bin, using training quantiles from min to max as edges."""
    quantile_levels = ", ".join(double(i / num_bins) for i in range(num_bins + 1))
    quantiles_expr = F.expr(
        f"percentile_approx(value, array({quantile_levels}), {50 * num_bins})"
    )
    quantiles = dict(train.groupBy("place").agg(quantiles_expr).collect())
    bin_edges = [
        quantiles.get(column_idx) or [0.0] * (num_bins + 1)
        for column_idx in range(width)
    ]
    edges_exceeded = " + ".join(
        f"int(value > cuts[{i}])" for i in range(1, num_bins + 1)
    )
    return (
        train.selectExpr("*", "true AS is_train")
        .union(test.selectExpr("*", "false"))
        .withColumn("cuts", constant(bin_edges, "array<array<double>>")[F.col("place")])
        .withColumn(
            "bin",
            F.expr(
                f"coalesce(int(value >= cuts[0]) + {edges_exceeded}, {_MISSING_BIN})"
            ),
        )
        .groupBy("place", "bin")
        .agg(
            F.expr("count_if(is_train) AS train"),
            F.expr("count_if(NOT is_train) AS test"),
        )
    )


def compute_drift(
    train: DataFrame, test: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Return one row per column with its missing-value rates and two drift metrics.

    `largest_gap` is the Kolmogorov-Smirnov statistic of the non-missing values, evaluated at the
    bin edges; it is a lower bound on the exact statistic. `stability_index` is the PSI, with
    separate bins for missing values and for values below and above the training range. A metric is
    null if either table lacks the values to compute it. Two empty tables produce no rows.
    """
    if num_bins < 1:
        raise ValueError("A column needs at least one bin")
    counts = _counts_by_bin(
        _unpivot_values(train, columns),
        _unpivot_values(test, columns),
        len(columns),
        num_bins,
    )
    window = Window.partitionBy("place")
    is_missing = F.col("bin") == _MISSING_BIN
    for dataset in "train", "test":
        non_missing_count = F.sum(F.when(~is_missing, F.col(dataset)))
        cdf = F.try_divide(
            non_missing_count.over(window.orderBy("bin")),
            non_missing_count.over(window),
        )
        share = F.try_divide(dataset, F.sum(dataset).over(window))
        counts = counts.withColumns(
            {f"{dataset}_share": share, f"{dataset}_so_far": cdf}
        )
    ratio = f"greatest(test_share, {MIN_BIN_SHARE}) / greatest(train_share, {MIN_BIN_SHARE})"
    metrics_df = counts.groupBy(
        constant(list(columns), "array<string>")[F.col("place")].alias("column_name")
    ).agg(
        F.sum(F.col("train_share") * is_missing.cast("int")).alias(
            "train_missing_share"
        ),
        F.sum(F.col("test_share") * is_missing.cast("int")).alias("test_missing_share"),
        F.expr("max(abs(train_so_far - test_so_far)) AS largest_gap"),
        F.expr(f"sum((test_share - train_share) * ln({ratio})) AS stability_index"),
    )
    return metrics_df.withColumn(
        "has_drifted", F.col("stability_index") >= DRIFT_THRESHOLD
    )
