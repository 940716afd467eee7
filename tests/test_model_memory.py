"""Tests that training samples and trees are not collected to the driver. All examples are synthetic."""

import gc
import re
import time
import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from landloom import storage
from landloom.models import boosting
from landloom.models.bagging import BaggedBoosting
from landloom.models.base import Classifier
from landloom.models.examples import Examples
from landloom.models.folds import make_example_folds
from landloom.models.forests import RandomForest
from landloom.models.logistic import Logistic
from landloom.models.stacking import BaseLayer, Stack, out_of_fold_predictions
from landloom.models.trees import serialize_arrays
from landloom.operators.encoding import Labels
from landloom.session import MAX_CONCURRENT_ACTIONS, release_unused_resources
from landloom.storage import Folder
from tests.test_models import (
    BOOSTING,
    FOREST,
    measure_peak_memory_mb,
    probabilities,
    list_intermediate_tables,
)

DEEP_BOOSTING = replace(
    BOOSTING, rounds=50, learning_rate=0.01, leaves=1 << 24, min_leaf_rows=1
)


def noise(spark, num_rows: int, width: int) -> Examples:
    df = spark.range(num_rows).selectExpr(
        "string(id) AS id",
        "if(id % 2 = 0, 'OFFICE', 'RETAIL') AS clase",
        f"transform(sequence(1, {width}), place -> double(hash(id, place))) AS values",
    )
    df = df.select("id", "clase", array_to_vector("values").alias("features"))
    return Examples.store(
        df, Labels({"OFFICE": num_rows // 2, "RETAIL": num_rows // 2})
    )


@pytest.fixture(scope="module", autouse=True)
def narrow(spark) -> Examples:
    """Return examples that produce large trees. A warm-up keeps lazy imports out of peak memory readings."""
    examples = noise(spark, 5000, 4)
    probabilities(BOOSTING.fit(examples), examples)
    return examples


def test_shared_base_layer_predicts_without_collecting_boosted_trees(narrow):
    stacks = [
        Stack(base, BOOSTING, folds=2)
        for base in ((DEEP_BOOSTING,), (DEEP_BOOSTING, BOOSTING))
    ]

    def fit_and_predict() -> None:
        predictions = BaseLayer.fit(narrow, stacks).with_votes(narrow.rows)
        assert (
            predictions.filter("(vote_0[0] > 0.5) = (clase = 'OFFICE')").count()
            > 0.9 * narrow.size
        )

    assert measure_peak_memory_mb(fit_and_predict) < 3


def test_bagged_model_tables_are_deleted_after_out_of_fold_prediction(spark, narrow):
    folds = make_example_folds(narrow, 2)
    tables_before = list_intermediate_tables(spark)
    predictions = out_of_fold_predictions(
        folds, [BaggedBoosting(bags=2, boosting=BOOSTING)]
    )
    assert (
        list_intermediate_tables(spark) == tables_before
        and predictions.count() == narrow.size
    )


@pytest.fixture
def wide(spark) -> Examples:
    """Return examples whose binned features take 6 MB."""
    return noise(spark, 40_000, 150)


def test_fold_scoring_does_not_collect_samples(wide):
    folds = make_example_folds(wide)
    assert measure_peak_memory_mb(lambda: [fold.scores(FOREST) for fold in folds]) < 6


def test_tuning_trial_samples_rows_on_executor(spark):
    examples = noise(spark, 200_000, 1)
    BOOSTING.sample_of(examples)
    assert measure_peak_memory_mb(lambda: replace(BOOSTING, rounds=1).fit(examples)) < 3


def test_boosting_save_load_and_predict_do_not_collect_trees(narrow, output):
    model = DEEP_BOOSTING.fit(narrow)

    def save_load_and_predict() -> None:
        model.save(output / "model")
        scored = Classifier.load(output / "model").predict(narrow.rows)
        output.write_table("scored", scored.drop("features"))

    assert measure_peak_memory_mb(save_load_and_predict) < 2
    expected_df = model.predict(narrow.rows).drop("features")
    assert sorted(output.read_table("scored").collect()) == sorted(
        expected_df.collect()
    )


def test_loads_boosted_trees_from_legacy_single_archive(narrow, output):
    model = BOOSTING.fit(narrow)
    metadata = {
        "used": model.used,
        "is_present": model.is_present,
        "losses": model.losses,
    }
    output.write_file("trees.npz", serialize_arrays(model.trees))
    output.write_document(
        "classifier", {"kind": [".boosting", "BoostedModel"]} | metadata
    )
    loaded_probabilities, _ = probabilities(Classifier.load(output), narrow)
    np.testing.assert_array_equal(loaded_probabilities, probabilities(model, narrow)[0])


def test_stack_summary_does_not_collect_final_model(narrow):
    def fit_and_summarize() -> None:
        summary = (
            Stack((FOREST,), DEEP_BOOSTING, folds=2, passthrough=True)
            .fit(narrow)
            .summary()
        )
        assert summary["rounds_kept"] == 50 and summary["most_leaves"] > 500

    assert measure_peak_memory_mb(fit_and_summarize) < 3


def test_bagged_stack_fit_save_and_predict_do_not_collect_models(narrow, output):
    stack = Stack((BaggedBoosting(2, 1.0, DEEP_BOOSTING),), BOOSTING, folds=2)

    def fit_save_and_predict() -> None:
        model = stack.fit(narrow)
        model.save(output)
        assert (
            model.predict(narrow.rows).filter("size(probabilities) = 2").count()
            == narrow.size
        )

    assert measure_peak_memory_mb(fit_save_and_predict) < 4


def test_stack_fit_garbage_collects_unreachable_jvm_objects(spark, narrow):
    gc.disable()
    try:
        ref_cycle = [spark._jvm.java.util.ArrayList()]
        ref_cycle.append(ref_cycle)
        weak_ref = spark._jvm.java.lang.ref.WeakReference(ref_cycle[0])
        del ref_cycle
        for _ in range(2):
            BaseLayer.fit(narrow, [Stack((Logistic(iterations=2),), BOOSTING, folds=2)])
        assert weak_ref.get() is None
    finally:
        gc.enable()


def test_forest_fit_and_save_do_not_collect_sample(wide, output):
    assert measure_peak_memory_mb(lambda: FOREST.fit(wide).save(output)) < 6
    assert Classifier.load(output).summary()["trees"] == FOREST.trees


def test_forest_training_and_stream_scoring_do_not_collect_sample(spark, wide, output):
    source_df = output.write_table("arrived", wide.rows.limit(100))

    def train_and_score() -> None:
        FOREST.fit(wide).save(output / "model")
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

    assert measure_peak_memory_mb(train_and_score) < 6
    expected_rows = (
        Classifier.load(output / "model").predict(source_df).drop("features").collect()
    )
    assert sorted(spark.read.parquet(output.path_of("scored")).collect()) == sorted(
        expected_rows
    )


@pytest.fixture
def remote(spark, tmp_path) -> Folder:
    """Return a ViewFs folder that is accessible only through Spark."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./shared"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return Folder(spark, f"viewfs://{mount_table}/shared")


def test_forest_on_remote_storage_is_not_collected(narrow, remote, monkeypatch):
    forest = RandomForest(trees=600, depth=60)
    expected_rows = forest.fit(narrow).predict(narrow.rows).drop("features").collect()
    monkeypatch.setattr(storage, "shared_folder", lambda _: remote.path)
    model = forest.fit(narrow)
    assert model.table.size > storage.CARRIED_BYTES

    def write_predictions() -> None:
        remote.write_table("scored", model.predict(narrow.rows).drop("features"))

    assert measure_peak_memory_mb(write_predictions) < 2
    model.release()
    assert not remote.names("tables-*/*") and len(remote.names("fetched-*/*")) == 1
    assert sorted(remote.read_table("scored").collect()) == sorted(expected_rows)


def test_stack_limits_concurrent_fits(spark, narrow, monkeypatch):
    active_fits, concurrency_counts = [], []

    def create_tracked_table(*args) -> storage.OwnTable:
        active_fits.append(None)
        concurrency_counts.append(len(active_fits))
        time.sleep(1)
        table = storage.OwnTable(*args)
        active_fits.pop()
        return table

    monkeypatch.setattr(boosting, "OwnTable", create_tracked_table)
    BaseLayer.fit(narrow, [Stack((BaggedBoosting(8, 1.0, BOOSTING),), BOOSTING)])
    assert len(concurrency_counts) == 32
    assert (
        1
        < max(concurrency_counts)
        <= max(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_ACTIONS)
    )


def test_freed_off_heap_memory_is_returned_to_os(spark):
    status_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000

    def release_and_measure_rss_mb() -> float:
        release_unused_resources(spark)
        return int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1]) / 1000

    release_and_measure_rss_mb()
    blocks = [platform.allocateMemory(block_size) for _ in range(4000)]
    for block in blocks:
        platform.setMemory(block, 1, block_size)
    peak_rss_mb = release_and_measure_rss_mb()
    # Keep some blocks allocated so the allocator cannot trim its heap automatically.
    in_use = set(blocks[::50])
    for block in set(blocks) - in_use:
        platform.freeMemory(block)
    released_mb = peak_rss_mb - release_and_measure_rss_mb()
    for block in in_use:
        platform.freeMemory(block)
    assert released_mb > 200


def test_sample_is_sorted_without_collecting_ids(narrow):
    padded_df = narrow.rows.selectExpr("rpad(id, 2000, ' ') AS id", "clase", "features")
    long_id_examples = Examples.store(padded_df, narrow.labels)
    assert measure_peak_memory_mb(lambda: FOREST.sample_of(long_id_examples)) < 2
    binned_features, labels = FOREST.sample_of(long_id_examples).shipped.value
    assert labels.tolist() == [
        row_id % 2 for row_id in sorted(range(narrow.size), key=str)
    ]
    np.testing.assert_array_equal(
        binned_features.codes, FOREST.sample_of(narrow).shipped.value[0].codes
    )
