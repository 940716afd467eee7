"""Tests for streaming jobs with out-of-order input and restarts between micro-batches."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from landloom.queries import streams
from landloom.sources.tables import Tables
from landloom.storage import Folder
from landloom.streaming import deliveries, new_plots
from landloom.streaming.runner import publish_table, read_batches, read_published
from tests.compare import assert_frames_equal, compute_macro_scores, collect_as_pandas


def run_in_batches(
    spark, input_dir: str, table_name: str, output: Folder, start_query
) -> None:
    """Split a table randomly into two files and run the streaming query after writing each.

    Checkpoint commits are deleted before the restart to simulate an interrupted first batch.
    """
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    splits = np.array_split(np.random.default_rng(0).permutation(len(table)), 2)
    source_dir = Path(output.path, "arrivals", f"{table_name}.parquet")
    source_dir.mkdir(parents=True)
    for batch_no, row_indices in enumerate(splits):
        pq.write_table(table.take(row_indices), source_dir / f"{batch_no}.parquet")
        for commit_file in Path(output.path).glob("progress/*/commits/*"):
            commit_file.unlink()
        start_query(
            Tables(spark, str(source_dir.parent)).stream(table_name)
        ).awaitTermination()


def test_late_records_are_counted_by_export_day(spark, inputs, expected, output):
    def start_query(lines_df):
        return deliveries.start_class_distribution(lines_df, output)

    run_in_batches(spark, inputs, "plot_lines", output, start_query)
    expected_df = expected.sql("stream_daily_class_mix")
    assert_frames_equal(
        read_published(output, "daily_class_mix"), expected_df, ["export_day", "clase"]
    )


def test_plot_enrichment_is_independent_of_batch_boundaries(
    spark, inputs, expected, output
):
    def start_query(plots_df):
        return new_plots.start_enrichment(plots_df, Tables(spark, inputs), output)

    run_in_batches(spark, inputs, "new_plots", output, start_query)
    expected_df = expected.enriched("test").assign(
        postal_code=expected.postal_codes("test").postal_code
    )
    columns = ["id", *new_plots.STREAMED_FEATURES]
    assert_frames_equal(
        read_batches(output, "enriched").select(columns), expected_df[columns]
    )


def test_saved_model_stream_predictions_match_batch_predictions(
    spark, inputs, expected, output
):
    result = collect_as_pandas(
        streams.stream_classify_new_plots(spark, inputs, output.path)
    )
    assert_frames_equal(
        streams.stream_classify_new_plots(spark, inputs, output.path), result
    )
    assert sorted(result.id) == expected.plots("test").id.tolist()
    assert (result.predicted == result.batch_predicted).all()
    assert result.predicted.isin(expected.plots().clase).all()
    assert result.confidence.between(0, 1, "right").all()


def test_stream_classification_exceeds_macro_recall_threshold(
    spark, test_data, tmp_path, output
):
    train_plots = pq.read_table(test_data / "sf0.01" / "plots.parquet")
    holdout_plots = pq.read_table(test_data / "sf0.1" / "plots.parquet")
    holdout_plots = holdout_plots.filter(~pc.field("id").isin(train_plots["id"]))[:3000]
    pq.write_table(train_plots, tmp_path / "plots.parquet")
    pq.write_table(holdout_plots.drop("clase"), tmp_path / "new_plots.parquet")
    result = collect_as_pandas(
        streams.stream_classify_new_plots(spark, str(tmp_path), output.path)
    )
    result = result.merge(holdout_plots.to_pandas(), on="id")
    assert compute_macro_scores(result.clase, result.predicted)["recall"] > 0.5


def test_failed_write_preserves_published_table(spark, output):
    for row_count in 1, 2, 3:
        publish_table(output, "table", spark.range(row_count))
    with pytest.raises(Exception, match="stopped"):
        publish_table(
            output,
            "table",
            spark.range(1).selectExpr("string(raise_error('stopped')) AS id"),
        )
    assert read_published(output, "table").count() == 3


def test_streaming_job_leaves_session_config_unchanged(spark, inputs, output):
    session = spark.newSession()
    original_conf = session.conf.getAll
    streams.stream_daily_class_mix(session, inputs, output.path)
    assert session.conf.getAll == original_conf
    assert (
        "RocksDB"
        in Path(output.path, "progress", "class_mix", "offsets", "0").read_text()
    )
