"""Tests for sampling, holdout splits, cross-validation folds and synthetic oversampling."""

import numpy as np
import pandas as pd
import pytest

from landloom.operators.blocks import BlockLimits
from landloom.operators.oversampling import oversample
from landloom.operators.principal_cells import find_k_nearest
from landloom.operators.ranking import ordered_rank, random_key
from landloom.operators.sampling import (
    MAX_SORT_ROWS,
    exact_sample_condition,
    with_folds,
    with_holdout,
)
from landloom.queries import sampling
from landloom.schema import MEASURE_COLUMNS
from landloom.sources.tables import Tables
from tests.compare import assert_frames_equal, collect_as_pandas

MAJORITY_FILTER = "clase == 'RESIDENTIAL'"
MINORITY_FILTER = "clase != 'RESIDENTIAL'"


def assert_contains_all_plots(result: pd.DataFrame, expected) -> None:
    plots = expected.plots().assign(
        class_rows=lambda pdf: pdf.groupby("clase").id.transform("size")
    )
    columns = [name for name in ("id", "clase", "class_rows") if name in result]
    assert_frames_equal(result[columns], plots[columns])


def assert_synthetic_rows(
    synthetic: pd.DataFrame, vectors: pd.DataFrame, classes: pd.Series
):
    """Assert that each synthetic row interpolates between nearest neighbours of the same class.

    `vectors` and `classes` must be indexed by id.
    """
    class_counts = classes.value_counts().drop("RESIDENTIAL", errors="ignore")
    assert set(synthetic.clase) == set(class_counts.index[class_counts > 1])
    for label, rows in synthetic.groupby("clase"):
        class_vectors = vectors[classes == label]
        assert sorted(rows.synthetic_no) == list(range(1, len(class_vectors) + 1))
        assert (rows.base_id != rows.neighbour_id).all() and rows.gap.between(
            0, 1
        ).all()
        base = class_vectors.loc[rows.base_id].values
        neighbour = class_vectors.loc[rows.neighbour_id].values
        interpolated = base + rows[["gap"]].values * (neighbour - base)
        np.testing.assert_allclose(np.stack(rows.features), interpolated, atol=1e-9)
        distances = np.sort(
            np.linalg.norm(base[:, None] - class_vectors.values, axis=2)
        )
        assert (
            np.linalg.norm(base - neighbour, axis=1) <= distances[:, :6].max(1) + 1e-9
        ).all()


def test_undersampling_keeps_exact_fraction_of_majority_class(
    spark, inputs, expected, output
):
    result = collect_as_pandas(
        sampling.undersample_majority_class(spark, inputs, output.path)
    )
    assert_contains_all_plots(result, expected)
    majority = result.query(MAJORITY_FILTER)
    assert majority.kept.sum() == 11 * len(majority) // 100
    assert result.query(MINORITY_FILTER).kept.all()
    assert (result.class_kept == result.groupby("clase").kept.transform("sum")).all()
    assert (
        abs(np.corrcoef(majority.id.rank(), majority.kept)[0, 1])
        < 4 / len(majority) ** 0.5
    )
    assert_frames_equal(
        output.read_table("kept_plots").select("id"), result.query("kept")[["id"]]
    )


def test_holdout_split(spark, inputs, expected, output):
    result = collect_as_pandas(
        sampling.stratified_holdout_split(spark, inputs, output.path)
    )
    assert_contains_all_plots(result, expected)
    by_class = result.groupby("clase").held_out
    assert ((by_class.sum() - 0.15 * by_class.size()).abs() < 1).all()
    holdout = result.query("held_out")
    assert result.evaluated.sum() == holdout.evaluated.sum()
    assert holdout.query(MINORITY_FILTER).evaluated.all()
    assert (
        holdout.query(MAJORITY_FILTER).evaluated.sum()
        == 11 * len(holdout.query(MAJORITY_FILTER)) // 100
    )
    assert_frames_equal(
        output.read_table("holdout_plots").select("id"), holdout[["id"]]
    )


def test_folds_are_stratified_and_undersampled_with_replacement(
    spark, inputs, expected
):
    result = collect_as_pandas(sampling.stratified_folds(spark, inputs))
    assert_contains_all_plots(result, expected)
    counts = pd.crosstab(result.clase, result.fold)
    assert (
        list(counts.columns) == [0, 1, 2]
        and (counts.max(axis=1) - counts.min(axis=1) <= 1).all()
    )
    assert (result.query(MINORITY_FILTER).eval_weight == 1).all()
    weights_by_fold = result.query(MAJORITY_FILTER).groupby("fold").eval_weight
    assert (weights_by_fold.sum() == 11 * weights_by_fold.size() // 100).all()


@pytest.mark.parametrize("size", [1000, 200_000])
def test_sample_is_numbered_without_gaps(spark, inputs, expected, size):
    result = collect_as_pandas(sampling.sample_plots(spark, inputs, size))
    plots = expected.plots()
    assert sorted(result.pop("draw_no")) == list(range(1, min(size, len(plots)) + 1))
    result = result.replace([np.inf, -np.inf], np.nan)
    assert_frames_equal(result, plots[plots.id.isin(result.id)][result.columns])


@pytest.mark.parametrize("deal", [with_holdout, with_folds])
def test_split_assignment_is_independent_of_row_order(spark, inputs, deal):
    plots = Tables(spark, inputs)["plots"].select("id", "clase")
    shuffled = plots.repartition(5).sortWithinPartitions("clase")
    assert_frames_equal(deal(shuffled), collect_as_pandas(deal(plots)))


def test_large_exact_sample_matches_sort_and_limit(spark):
    df = spark.range(2 * MAX_SORT_ROWS)
    sample_size = 70_001
    sampled_df = df.where(
        exact_sample_condition(df, 2 * MAX_SORT_ROWS, sample_size, seed=1)
    )
    assert_frames_equal(
        sampled_df,
        collect_as_pandas(df.orderBy(random_key(1, "id")).limit(sample_size)),
    )


def test_running_sums_carry_across_partitions_of_skewed_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 7) key", "id % 5 amount"
    )
    result = collect_as_pandas(
        ordered_rank(df, ["key"], ["id"], ["amount"])
    ).sort_values("id")
    groups = result.groupby("key").amount
    assert (result["rank"] == groups.cumcount()).all()
    assert (result.amount_before == groups.cumsum() - result.amount).all()
    assert (result.amount_total == groups.transform("sum")).all()


def test_oversampling_interpolates_between_same_class_neighbours(
    spark, inputs, expected, output
):
    result = collect_as_pandas(
        sampling.oversample_minority_classes(spark, inputs, output.path)
    )
    scaled = expected.sql("standard_scale_features").query("dataset == 'train'")
    vectors = scaled.set_index("id")[MEASURE_COLUMNS].fillna(0).sort_index()
    assert_synthetic_rows(result, vectors, expected.plots().set_index("id").clase)
    assert output.read_table("oversampled_plots").count() == len(vectors) + len(result)


def test_oversampling_handles_classes_exceeding_block_limits(spark):
    values = np.random.default_rng(1).normal(size=(900, 4))
    values[::3] = 0.5
    vectors = pd.DataFrame(values, index=[f"plot-{n}" for n in range(len(values))])
    classes = pd.Series(["OFFICE"] * 896 + ["RETAIL"] * 3 + ["OTHER"], vectors.index)
    plots = spark.createDataFrame(zip(vectors.index, classes, values.tolist()))
    result = oversample(
        plots.toDF("id", "clase", "features"), limits=BlockLimits(100, 100)
    )
    assert_synthetic_rows(collect_as_pandas(result), vectors, classes)


def test_knn_compares_smaller_fraction_of_pairs_as_class_size_grows(test_data):
    plots = pd.read_parquet(test_data / "sf0.1" / "plots.parquet")[MEASURE_COLUMNS]
    plots = plots.replace([np.inf, -np.inf], np.nan).sample(frac=1, random_state=0)
    vectors = ((plots - plots.mean()) / plots.std()).fillna(0).to_numpy()
    pair_fractions = []
    for size in 1000, 4000, 16_000:
        neighbours, pair_count = find_k_nearest(
            vectors[:200], vectors[:size], 6, np.full(200, np.inf)
        )
        for vector, indices in zip(vectors[:20], neighbours):
            distances = np.linalg.norm(vectors[:size] - vector, axis=1)
            np.testing.assert_allclose(
                np.sort(distances[indices]), np.sort(distances)[:6], atol=1e-6
            )
        pair_fractions.append(pair_count / (200 * size))
    assert (
        pair_fractions[1] < 0.8 * pair_fractions[0]
        and pair_fractions[2] < 0.8 * pair_fractions[1]
    )


def test_oversampling_supports_per_class_factors(spark):
    class_expr = "elt(int(id % 3) + 1, 'OFFICE', 'RETAIL', 'OTHER') AS clase"
    plots = spark.range(30).selectExpr(
        "string(id) AS id", class_expr, "array(double(id)) AS features"
    )
    synthetic = oversample(plots, {"OFFICE": 2.5, "RETAIL": 0.35})
    expected_counts = {"OFFICE": 25, "RETAIL": 3, "OTHER": 10}
    assert dict(synthetic.groupBy("clase").count().collect()) == expected_counts
