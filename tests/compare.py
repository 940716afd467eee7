"""Helpers for comparing actual and expected results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect to pandas, rejecting NaNs because they would be indistinguishable from nulls."""
    table = df.toArrow()
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            assert not pc.any(pc.is_nan(column)).as_py(), f"{name} holds NaN"
    return table.to_pandas()


def assert_frames_equal(
    actual, expected: pd.DataFrame, keys=("id",), atol: float = 1e-12
) -> None:
    """Assert that two DataFrames have the same columns and values after sorting by `keys`."""
    actual = collect_as_pandas(actual) if isinstance(actual, DataFrame) else actual
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    actual, expected = (
        df.sort_values(list(keys), ignore_index=True) for df in (actual, expected)
    )
    for name in expected.columns:
        np.testing.assert_array_equal(
            actual[name].isna(), expected[name].isna(), f"nulls of {name}"
        )
        actual_values = actual[name].dropna()
        expected_values = expected[name].dropna()
        if pd.api.types.is_float_dtype(actual_values):
            np.testing.assert_allclose(
                actual_values, expected_values.astype(float), 1e-11, atol, err_msg=name
            )
        else:
            assert actual_values.tolist() == expected_values.tolist(), name


def compute_macro_scores(y_true, y_pred) -> dict[str, float]:
    """Compute macro-averaged recall, F1 and F2 over all classes in `y_true` or `y_pred`."""
    y_true = np.asarray(y_true)
    y_pred = np.asarray(y_pred)
    recall, f1, f2 = [], [], []
    for label in {*y_true, *y_pred}:
        true_mask = y_true == label
        pred_mask = y_pred == label
        recall.append((true_mask & pred_mask).sum() / max(true_mask.sum(), 1))
        f1.append(
            2 * (true_mask & pred_mask).sum() / (true_mask.sum() + pred_mask.sum())
        )
        f2.append(
            5 * (true_mask & pred_mask).sum() / (4 * true_mask.sum() + pred_mask.sum())
        )
    return {"recall": np.mean(recall), "f1": np.mean(f1), "f2": np.mean(f2)}
