"""Tests for column drift between two tables, checked against exact Kolmogorov-Smirnov statistics."""

import math

import numpy as np
import pytest

from landloom.operators.drift import compute_drift
from landloom.queries.features import feature_drift
from landloom.schema import NUMERIC_COLUMNS
from tests.compare import collect_as_pandas


def exact_ks_statistic(sample_a, sample_b) -> float:
    pooled = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(sample), pooled, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_feature_drift_approximates_exact_ks_statistic(spark, inputs, expected):
    result = collect_as_pandas(feature_drift(spark, inputs))
    assert sorted(result.column_name) == sorted(NUMERIC_COLUMNS)
    assert result.stability_index.is_monotonic_decreasing
    datasets = expected.plots(), expected.plots("test")
    for row in result.itertuples():
        train, test = (plots[row.column_name].astype(float) for plots in datasets)
        assert row.train_missing_share == pytest.approx(train.isna().mean())
        assert row.test_missing_share == pytest.approx(test.isna().mean())
        assert (
            -1e-12
            <= exact_ks_statistic(train.dropna(), test.dropna()) - row.largest_gap
            <= 0.052
        )


def test_detects_distribution_shifts_and_new_missing_values(spark):
    df = spark.range(1000).selectExpr(
        "id AS same", "id AS moved", "1D AS gappy", "5D AS lower"
    )
    shifted_df = df.selectExpr(
        "same", "moved + 500", "if(same < 500, 1, double('nan'))", "4D"
    )
    drift_df = compute_drift(df, shifted_df.toDF(*df.columns), df.columns)
    metrics = {row.column_name: row for row in drift_df.collect()}
    assert metrics["same"][1:] == (0, 0, 0, 0, False)
    assert (
        metrics["moved"].largest_gap == pytest.approx(0.5)
        and metrics["moved"].has_drifted
    )
    assert metrics["lower"].largest_gap == 1 and metrics["lower"].has_drifted
    assert metrics["gappy"][1:5] == pytest.approx((0, 0.5, 0, math.log(2 * 5000) / 2))


def test_drift_metrics_are_null_for_empty_input(spark):
    df = spark.range(5)
    assert compute_drift(df.limit(0), df, ["id"]).collect() == [
        ("id", None, 0, None, None, None)
    ]
    assert compute_drift(df.limit(0), df.limit(0), ["id"]).count() == 0
