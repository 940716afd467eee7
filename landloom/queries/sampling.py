"""Queries that balance, split and sample the labelled plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.operators import sampling
from landloom.operators.oversampling import oversample
from landloom.operators.statistics import Statistics
from landloom.schema import MEASURE_COLUMNS
from landloom.session import run_concurrently
from landloom.sources.tables import Tables
from landloom.storage import Folder, prepare_lookup_table, materialize_columns


def undersample_majority_class(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Flag the plots retained after undersampling the residential class to exactly 11% of its rows."""
    plots = Tables(spark, sf_dir)["plots"]
    keep_condition = sampling.undersample_condition(plots)
    Folder.for_output(spark, output).write_table(
        "kept_plots", plots.filter(keep_condition)
    )
    flagged = plots.select("id", "clase", keep_condition.alias("kept"))
    class_counts = flagged.groupBy("clase").agg(F.expr("count_if(kept) AS class_kept"))
    return flagged.join(prepare_lookup_table(class_counts), "clase").select(
        "id", "clase", "kept", "class_kept"
    )


def oversample_minority_classes(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    growth: dict | None = None,
) -> DataFrame:
    """Return synthetic plots that double each minority class, and write them with the originals.

    `growth` overrides the number of synthetic plots per original plot, by class.
    """
    plots = Tables(spark, sf_dir)["plots"]
    scaled = Statistics.fit(plots, MEASURE_COLUMNS).standardize(plots)
    features_expr = f"array({', '.join(f'coalesce({name}, 0D)' for name in MEASURE_COLUMNS)}) AS features"
    vectors = scaled.selectExpr("id", "clase", features_expr)
    synthetic = oversample(vectors, growth)
    training_plots = vectors.unionByName(synthetic, allowMissingColumns=True)
    saved_plots = Folder.for_output(spark, output).write_table(
        "oversampled_plots", training_plots
    )
    return saved_plots.filter("synthetic_no IS NOT NULL").select(synthetic.columns)


def stratified_holdout_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out 15% of each class and flag the holdout rows used for evaluation."""
    folder = Folder.for_output(spark, output)
    split = sampling.with_evaluated(
        sampling.with_holdout(Tables(spark, sf_dir)["plots"])
    )
    run_concurrently(
        spark,
        lambda: folder.write_table("training_plots", split.filter("NOT held_out")),
        lambda: folder.write_table("holdout_plots", split.filter("held_out")),
    )
    return split.select("id", "clase", "class_rows", "held_out", "evaluated")


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each plot to one of three stratified folds and compute its evaluation weight."""
    fold_assignments = sampling.with_folds(
        Tables(spark, sf_dir)["plots"].select("id", "clase")
    )
    weighted = sampling.with_eval_weights(materialize_columns(fold_assignments))
    return weighted.select("id", "clase", "class_rows", "fold", "eval_weight")


def sample_plots(spark: SparkSession, sf_dir: str, size: int = 1000) -> DataFrame:
    """Return a uniform random sample of the labelled plots for quick experiments."""
    columns = ["id", "clase", "codigo_municipio", "area"]
    plots = Tables(spark, sf_dir)["plots"].select(columns)
    return sampling.uniform_sample(plots, size).select("draw_no", *columns)
