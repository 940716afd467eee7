"""Tests for the learners, stacking and hyperparameter search on small synthetic datasets."""

import pickle
import tracemalloc
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from landloom.models import catalog, growing
from landloom.models.bagging import BaggedBoosting
from landloom.models.base import Classifier
from landloom.models.boosting import BoostedTrees
from landloom.models.examples import Examples
from landloom.models.folds import make_example_folds
from landloom.models.forests import BalancedForest, ExtraTrees, RandomForest
from landloom.models.land_use import TrainingSet
from landloom.models.levels import Levels
from landloom.models.logistic import Logistic
from landloom.models.search import Choice, Range, search
from landloom.models.spark_ml import DistributedForest
from landloom.models.stacking import Stack, out_of_fold_predictions
from landloom.models.trees import LEAF
from landloom.operators.encoding import Labels
from landloom.operators.metrics import confusion_matrix, macro_scores
from landloom.plans import insights
from landloom.schema import GEO_CATEGORIES
from landloom.storage import Folder, shared_folder
from tests.compare import collect_as_pandas

CLASSES = ["ABSENT", "OFFICE", "RESIDENTIAL", "RETAIL"]
BOOSTING = BoostedTrees(rounds=8, learning_rate=0.25, feature_share=1.0, patience=None)
FOREST = RandomForest(trees=10, depth=5, feature_share=0.5)
SEARCH_SPACE = {"share": Range(0.1, 1.0)}
LEARNERS = {
    "forest": replace(FOREST, trees=60),
    "extra": ExtraTrees(trees=10, depth=6, feature_share=0.5),
    "balanced": BalancedForest(trees=10, depth=5),
    "boosted": BOOSTING,
    "bagged": BaggedBoosting(bags=2, feature_share=0.75, boosting=BOOSTING),
    "distributed": DistributedForest(trees=10, depth=5, feature_share=0.5),
    "logistic": Logistic(iterations=15),
    "stack": Stack((FOREST,), BOOSTING, folds=2, passthrough=True),
}


def make_examples(spark, values: np.ndarray, classes: np.ndarray) -> Examples:
    pdf = pd.DataFrame(
        {"id": range(len(values)), "clase": classes, "values": values.tolist()}
    )
    df = spark.createDataFrame(pdf.astype({"id": str}))
    df = df.select("id", "clase", array_to_vector("values").alias("features"))
    return Examples.store(
        df, Labels({name: int(sum(classes == name)) for name in CLASSES})
    )


def make_blobs(spark, seed: int, separation: float = 3) -> Examples:
    rng = np.random.default_rng(seed)
    codes = rng.choice([1, 2, 3], 1500, p=[0.1, 0.8, 0.1])
    values = (
        rng.normal(size=(len(codes), 4))
        + separation * np.eye(4)[codes]
        + codes[:, None]
    )
    return make_examples(spark, values, np.take(CLASSES, codes))


def probabilities(
    model: Classifier, examples: Examples
) -> tuple[np.ndarray, np.ndarray]:
    scored = collect_as_pandas(
        model.predict(examples.rows).drop("features")
    ).sort_values("id")
    return np.stack(scored.probabilities), scored.clase.map(CLASSES.index).to_numpy()


def measure_peak_memory_mb(action) -> float:
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", LEARNERS)
def test_model_generalizes_and_round_trips_through_storage(spark, output, name):
    model = LEARNERS[name].fit(make_blobs(spark, 1))
    holdout = make_blobs(spark, 2)
    probs, y_true = probabilities(model, holdout)
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert probs.min() >= 0 and (name == "logistic" or not probs[:, 0].any())
    assert (probs.argmax(axis=1) == y_true).mean() > 0.9

    model.save(output)
    np.testing.assert_array_equal(
        probabilities(Classifier.load(output), holdout)[0], probs
    )


@pytest.mark.parametrize("learner", [replace(BOOSTING, min_leaf_rows=1), FOREST])
def test_trees_learn_from_rare_indicator_feature(spark, learner):
    def make_one_hot_examples(ids: range) -> Examples:
        rows = [
            (
                str(n),
                CLASSES[1 if n % 500 == 7 else 3],
                Vectors.sparse(100_000, {n % 500 * 99: 1}),
            )
            for n in ids
        ]
        df = spark.createDataFrame(rows, ["id", "clase", "features"])
        return Examples.store(
            df, Labels(dict.fromkeys(CLASSES, 0) | Labels.fit(df).counts)
        )

    model = replace(learner, feature_share=1.0).fit(make_one_hot_examples(range(5000)))
    probs, y_true = probabilities(model, make_one_hot_examples(range(5000, 6000)))
    assert len(model.used) == 500 and (probs.argmax(axis=1) == y_true).all()


def test_boosting_reduces_loss_stops_early_and_respects_leaf_limit(spark):
    training = make_blobs(spark, 3, separation=1)
    holdout = make_blobs(spark, 4, separation=1)
    learner = replace(
        BOOSTING, rounds=400, leaves=5, patience=8, kept_percent=100, balanced=False
    )
    model = learner.fit(training)
    summary = model.summary()
    assert (
        4 < summary["rounds_run"] - 8 == summary["rounds_kept"]
        and summary["rounds_run"] < 100
    )
    assert set(model.trees.leaf_counts()) == {5} and (np.diff(model.losses) < 0).all()

    def log_loss(classifier: Classifier) -> float:
        probs, y_true = probabilities(classifier, holdout)
        return -np.log(probs[range(len(y_true)), y_true]).mean()

    assert log_loss(model) < log_loss(model.as_of(4))
    labelled_df = holdout.rows.withColumn("label", holdout.labels.code())
    outcomes = collect_as_pandas(model.outcomes_by_round(labelled_df)).query(
        "round_no == 4"
    )
    assert outcomes.loss.sum() / outcomes.plots.sum() == pytest.approx(
        log_loss(model.as_of(4))
    )


def test_boosting_hyperparameters_take_effect(spark):
    training = make_blobs(spark, 3, separation=1)

    def fit(**settings):
        return replace(BOOSTING, **settings).fit(training)

    low_lr_probs, high_lr_probs = (
        probabilities(fit(learning_rate=lr), training)[0] for lr in (0.005, 0.5)
    )
    assert (low_lr_probs.argmax(axis=1) != high_lr_probs.argmax(axis=1)).any()
    trees = fit(feature_share=0.25).trees
    tree_features = [
        set(features) - {LEAF} for features in np.split(trees.feature, trees.roots[1:])
    ]
    assert {len(features) for features in tree_features} == {1} and len(
        set().union(*tree_features)
    ) > 1
    baseline = fit()
    for settings in (
        {"min_leaf_rows": 100},
        {"min_leaf_weight": 60.0},
        {"min_gain": 20.0},
    ):
        assert (
            1
            < fit(**settings).summary()["most_leaves"]
            < baseline.summary()["most_leaves"]
        )
    for settings in {"l1_penalty": 5.0}, {"l2_penalty": 50.0}:
        assert fit(**settings).losses[-1] > baseline.losses[-1]
    assert fit(sampling="gradient").losses != baseline.losses
    assert list(BOOSTING.fit_in_stages(training, 3))[-1].losses == baseline.losses


@pytest.mark.parametrize("feature_share", [0.5, 1.0])
def test_histogram_splits_match_sort_based_splits_on_large_nodes(
    monkeypatch, feature_share
):
    rng = np.random.default_rng(8)
    codes = 3 * rng.integers(80, size=(6, 8000), dtype=np.uint8)
    weights = rng.uniform(0.5, 2, (8000, 1))
    targets = weights * (codes[:3].T // 70 + codes[3:].T // 150)
    grower = growing.TreeGrower(
        3, feature_share, min_leaf_rows=300, min_leaf_weight=500, l2_penalty=9
    )

    def compute_splits() -> list:
        binned = Levels.of(codes)
        rng = np.random.default_rng(1)
        tree = grower.grow(binned, [np.arange(8000)], targets, weights, rng)
        return list(zip(tree.feature, tree.threshold))

    with monkeypatch.context() as patch:
        patch.setattr(growing, "_TALLIED_ROWS", 10_000)
        sort_based_splits = compute_splits()
    monkeypatch.delattr(growing.TreeGrower, "_search")
    assert compute_splits() == sort_based_splits and len(sort_based_splits) > 7


def test_outcomes_by_round_skips_already_evaluated_rounds(spark):
    examples = make_blobs(spark, 3, separation=1)
    model = BOOSTING.fit(examples)
    df = examples.rows.withColumn("label", examples.labels.code())
    expected_df = model.outcomes_by_round(df).where("round_no > 5")
    assert sorted(model.outcomes_by_round(df, 5).collect()) == sorted(
        expected_df.collect()
    )


def test_boosting_stops_early_with_too_few_rows_for_validation(spark):
    examples = make_examples(spark, np.eye(4), np.array(["OFFICE", "RETAIL"] * 2))
    assert (
        replace(BOOSTING, rounds=3000, patience=4).fit(examples).summary()["rounds_run"]
        == 5
    )


def test_only_extra_trees_randomize_split_thresholds(spark):
    values = np.linspace(0, 1, 2000)[:, None]
    examples = make_examples(
        spark, values, np.where(values[:, 0] > 0.5, "OFFICE", "RETAIL")
    )
    rf_trees, extra_trees = (
        cls(trees=40).fit(examples).trees for cls in (RandomForest, ExtraTrees)
    )
    assert np.ptp(rf_trees.threshold[rf_trees.roots]) < 0.02
    assert np.ptp(extra_trees.threshold[extra_trees.roots]) > 0.7
    assert len(set(extra_trees.threshold[extra_trees.roots])) > 30


def test_only_balanced_forest_undersamples_per_tree(spark):
    sample = FOREST.sample_of(make_blobs(spark, 1))
    rng = np.random.default_rng(0)
    majority = set(np.flatnonzero(sample.shipped.value[1] == sample.majority))
    for forest, coverage in (RandomForest(), 0.11), (BalancedForest(), 1):
        draws = [
            majority & set(forest.bootstrap(sample).draw(rng)[0]) for _ in range(100)
        ]
        assert max(map(len, draws)) <= 0.11 * len(majority)
        assert len(set().union(*draws)) / len(majority) == pytest.approx(
            coverage, abs=0.01
        )


def test_forest_leaf_count_grows_with_sample_size_capped_by_fit_rows(spark):
    examples = make_blobs(spark, 1, separation=0)
    forest = replace(FOREST, depth=120, kept_percent=100)
    low_cap, high_cap = (replace(forest, fit_rows=max_rows) for max_rows in (300, 5000))
    assert [f.sample_of(examples).class_rows.sum() for f in (low_cap, high_cap)] == [
        300,
        1500,
    ]
    mean_leaves = [
        f.fit(examples).summary()["mean_leaves"] for f in (low_cap, high_cap)
    ]
    assert mean_leaves[1] > 3 * mean_leaves[0]


def test_large_forest_fits_saves_and_predicts_in_bounded_driver_memory(spark, output):
    rng = np.random.default_rng(6)
    examples = make_examples(
        spark, rng.normal(size=(5000, 4)), rng.choice(CLASSES[1::2], 5000)
    )

    def fit_save_and_predict() -> None:
        model = ExtraTrees(trees=400).fit(examples)
        model.save(output)
        probs, y_true = probabilities(Classifier.load(output), examples)
        np.testing.assert_array_equal(probabilities(model, examples)[0], probs)
        assert (probs.argmax(axis=1) == y_true).mean() > 0.9
        assert model.summary()["trees"] == 400 and model.summary()["mean_leaves"] > 1000

    assert measure_peak_memory_mb(fit_save_and_predict) < 25


def list_intermediate_tables(spark) -> list[str]:
    return Folder(spark, shared_folder(spark)).names("tables-*/*")


def test_trial_bounds_driver_memory_and_cleans_up_tables(spark):
    fold, *_ = make_example_folds(make_blobs(spark, 1, separation=0))
    tables_before = list_intermediate_tables(spark)
    forest = RandomForest(trees=2000, kept_percent=100)
    assert measure_peak_memory_mb(lambda: fold.scores(forest)) < 15
    assert list_intermediate_tables(spark) == tables_before


def test_out_of_fold_predictions_bound_driver_memory_and_clean_up_tables(spark):
    folds = make_example_folds(make_blobs(spark, 1, separation=0), 2)
    tables_before = list_intermediate_tables(spark)
    forest = RandomForest(trees=2000, kept_percent=100)
    assert (
        measure_peak_memory_mb(lambda: out_of_fold_predictions(folds, [forest]).count())
        < 20
    )
    assert list_intermediate_tables(spark) == tables_before


@pytest.fixture(scope="module")
def noisy(spark) -> Examples:
    """Examples with random features and labels, which produce large trees."""
    rng = np.random.default_rng(8)
    return make_examples(
        spark, rng.normal(size=(5000, 4)), rng.choice(CLASSES[1::2], 5000)
    )


def test_random_forest_fits_and_saves_in_bounded_driver_memory(noisy, output):
    assert (
        measure_peak_memory_mb(lambda: RandomForest(trees=400).fit(noisy).save(output))
        < 20
    )
    assert Classifier.load(output).summary()["trees"] == 400


def test_saved_forest_scores_stream_in_bounded_driver_memory(spark, noisy, output):
    model = RandomForest(trees=400).fit(noisy)
    model.save(output / "model")
    source_df = output.write_table("arrived", noisy.rows.limit(100))

    def load_and_score() -> None:
        stream = spark.readStream.schema(source_df.schema).parquet(
            output.path_of("arrived")
        )
        scored = Classifier.load(output / "model").predict(stream).drop("features")
        writer = scored.writeStream.option(
            "checkpointLocation", output.path_of("progress")
        )
        writer.trigger(availableNow=True).start(
            output.path_of("scored")
        ).awaitTermination()

    assert measure_peak_memory_mb(load_and_score) < 25
    streamed_rows = spark.read.parquet(output.path_of("scored")).collect()
    assert sorted(streamed_rows) == sorted(
        model.predict(source_df).drop("features").collect()
    )


def test_stack_fits_saves_and_predicts_in_bounded_driver_memory(noisy, output):
    def fit_save_and_predict() -> None:
        Stack((RandomForest(trees=400),), BOOSTING, folds=2).fit(noisy).save(output)
        probs, _ = probabilities(Classifier.load(output), noisy)
        assert probs.shape == (noisy.size, len(CLASSES))

    assert measure_peak_memory_mb(fit_save_and_predict) < 35


def test_features_are_binned_without_collecting_raw_values(spark):
    values = np.random.default_rng(7).integers(200, size=(12_000, 100)).astype(float)
    values[:, 3] = 1
    examples = make_examples(spark, values, np.resize(CLASSES[1:], len(values)))
    assert measure_peak_memory_mb(lambda: FOREST.sample_of(examples)) < 12
    sample = FOREST.sample_of(examples)
    id_order = np.argsort(np.arange(len(values)).astype(str))
    assert sample.used == [index for index in range(100) if index != 3]
    np.testing.assert_array_equal(
        sample.shipped.value[0].codes, values[id_order].T[sample.used]
    )


def make_small_feature_matrix(spark):
    return spark.range(900, numPartitions=3).selectExpr(
        "string(id) AS id",
        "if(id % 3 = 0, 'OFFICE', 'RETAIL') AS clase",
        "int(id % 3 > 0) AS label_code",
        "sin(id) + id % 3 AS area",
        *[
            f"string(id % {cardinality}) AS {name}"
            for cardinality, name in enumerate(GEO_CATEGORIES, 4)
        ],
    )


@pytest.fixture
def stored_vectors(spark, monkeypatch) -> list[int]:
    """Record the row count of each checkpointed DataFrame that has a `features` column."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if "features" in df.columns:
            row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    return row_counts


def test_feature_importances_checkpoint_only_the_training_sample(spark, stored_vectors):
    matrix = make_small_feature_matrix(spark)
    learner = replace(BOOSTING, fit_rows=200)
    ranking = collect_as_pandas(insights.feature_importances(matrix, learner))
    assert stored_vectors == [200]
    feature_usage = learner.fit(TrainingSet.of(matrix, "target").examples).feature_use()
    gains = np.sort([gain for _, gain in feature_usage.values()])
    np.testing.assert_allclose(np.sort(ranking.gain_share), gains / gains.sum())


def test_binned_one_hot_features_serialize_compactly(spark):
    codes = np.arange(6000) % 600
    vectors = [
        Vectors.sparse(601, {0: n % 7, 1 + code: 1}) for n, code in enumerate(codes)
    ]
    rows = [(f"{n:04}", "OFFICE", vector) for n, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, ["id", "clase", "features"])
    binned, _ = FOREST.sample_of(Examples.store(df, Labels.fit(df))).shipped.value
    assert len(pickle.dumps(binned)) < 8 * len(rows)
    expected_bins = np.vstack([np.arange(6000) % 7, np.eye(600)[:, codes]])
    np.testing.assert_array_equal(binned.table(np.arange(6000)), expected_bins)


def test_distributed_forest_splits_trees_across_available_tasks(spark, output):
    examples = make_blobs(spark, 1)
    holdout = make_blobs(spark, 2)
    model = LEARNERS["distributed"].fit(
        replace(examples, rows=examples.rows.repartition(3, "id"))
    )
    assert (
        [member.model.getNumTrees for member in model.members]
        == model.weights
        == [4, 3, 3]
    )
    probs, y_true = probabilities(model, holdout)
    assert (probs.argmax(axis=1) == y_true).mean() > 0.9 and model.summary()[
        "mean_leaves"
    ] > 2
    model.save(output)
    np.testing.assert_array_equal(
        probabilities(Classifier.load(output), holdout)[0], probs
    )


def test_distributed_stack_does_not_collect_a_sample(spark, monkeypatch):
    monkeypatch.delattr(Examples, "sample")
    stack = catalog.custom_stack(
        ["distributed_forest"], "logistic", {"iterations": 15}, folds=2
    )
    model = catalog.with_settings(stack, {"base": {"trees": 10, "depth": 5}}).fit(
        make_blobs(spark, 1)
    )
    probs, y_true = probabilities(model, make_blobs(spark, 2))
    assert (probs.argmax(axis=1) == y_true).mean() > 0.9
    with pytest.raises(ValueError, match="at most 30 levels"):
        DistributedForest(depth=31)


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    rng = np.random.default_rng(5)
    examples = make_examples(
        spark, rng.normal(size=(300, 4)), rng.choice(CLASSES[1::2], 300)
    )
    overfit_forest = replace(FOREST, depth=12)
    probs, y_true = probabilities(overfit_forest.fit(examples), examples)
    assert (probs.argmax(axis=1) == y_true).mean() > 0.85

    folds = make_example_folds(examples)
    assert [fold.training.size for fold in folds] == [
        fold.training.rows.count() for fold in folds
    ]
    oof_preds = collect_as_pandas(out_of_fold_predictions(folds, [overfit_forest]))
    assert oof_preds.id.nunique() == len(oof_preds) == 300
    assert (
        np.stack(oof_preds.vote_0).argmax(axis=1) == oof_preds.clase.map(CLASSES.index)
    ).mean() < 0.62


@pytest.mark.parametrize("name", ["extra", "boosted", "distributed", "logistic"])
def test_single_class_model_always_predicts_that_class(spark, name):
    examples = make_examples(spark, np.ones((3, 2)), np.array(["RESIDENTIAL"] * 3))
    examples = replace(examples, labels=Labels({"RESIDENTIAL": 3}))
    probs, _ = probabilities(LEARNERS[name].fit(examples), examples)
    assert probs.tolist() == [[1]] * 3


def test_metrics_include_both_actual_and_predicted_classes(spark):
    rows = [("a", "a", 3), ("a", "b", 1), ("c", "a", 1), ("d", "d", 0)]
    df = spark.createDataFrame(rows, ["clase", "predicted", "times"])
    expected_scores = dict.fromkeys(
        ["precision", "recall", "f1", "f05", "f2"], 0.25
    ) | {"accuracy": 0.6}
    assert macro_scores(df, "times") == pytest.approx(expected_scores)
    cells = {(row[0], row[1]): row[2:] for row in confusion_matrix(df).collect()}
    assert (
        len(cells) == 16 and cells["a", "b"] == (1, 0.5) and cells["b", "a"] == (0, 0)
    )


@dataclass
class StubFold:
    """Fold stub that scores settings by their distance from a fixed optimum, without training."""

    height: float
    calls: int = 0

    def scores(self, settings: dict) -> dict:
        self.calls += 1
        return {"accuracy": self.height - abs(settings["share"] - 0.3) / 2}


def test_search_resumes_after_last_logged_trial(output):
    def run_search(num_trials: int, log_name: str, fold: StubFold) -> list[dict]:
        return search(
            dict, SEARCH_SPACE, [fold], "accuracy", num_trials, output / log_name, {}
        )

    baseline_trials = run_search(25, "unbroken", StubFold(0.9))
    resumed_fold = StubFold(0.9)
    run_search(13, "stopped", StubFold(0.9))
    assert (
        run_search(25, "stopped", resumed_fold) == baseline_trials
        and resumed_fold.calls == 12
    )
    scores = [trial["score"] for trial in baseline_trials]
    assert np.mean(scores[10:]) > np.mean(scores[:10])
    assert (output / "stopped").read_document("best_settings")["score"] == max(scores)

    *earlier_trials, last_trial = run_search(50, "early", StubFold(1.0))
    assert last_trial["score"] >= 0.98 and all(
        trial["score"] < 0.98 for trial in earlier_trials
    )


def test_search_rejects_log_from_different_model_or_space(output):
    def run_search(space: dict, model: str) -> list[dict]:
        return search(
            dict, space, [StubFold(0.9)], "accuracy", 20, output, {"model": model}
        )

    space = SEARCH_SPACE | {"kind": Choice(("a", "b"))}
    assert {trial["settings"]["kind"] for trial in run_search(space, "forest")} == {
        "a",
        "b",
    }
    with pytest.raises(ValueError, match="another model"):
        run_search(space, "extra trees")
    with pytest.raises(ValueError, match="another space"):
        run_search(space | {"share": Range(0.2, 1.0)}, "forest")


def test_with_settings_overrides_nested_models_without_mutating_catalog():
    original = catalog.STACKS["full"]
    updated = catalog.with_settings(
        original, {"leaves": 9, "base": {"rounds": 16, "trees": 24}}
    )
    assert (
        catalog.with_settings(original, None) == original
        and original.base[0].rounds == 2732
    )
    assert updated.base[0].rounds == updated.base[2].boosting.rounds == 16
    assert updated.base[3].trees == 24 and updated.final == replace(
        original.final, leaves=9
    )


@pytest.mark.parametrize(
    "arguments",
    [(["oak"],), (["boosted"], "oak"), (["boosted"], "logistic", {"oak": 1})],
)
def test_unknown_names_are_rejected(arguments):
    with pytest.raises(ValueError, match="Unknown.*oak"):
        catalog.custom_stack(*arguments)
