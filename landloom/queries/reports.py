"""Queries that evaluate saved predictions from previous model runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.operators.metrics import (
    CLASS_METRICS,
    F_BETAS,
    calibration,
    class_scores,
    roc_auc,
)
from landloom.schema import LAND_USES
from landloom.sources.tables import Tables


def _scores_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled_predictions = Tables(spark, sf_dir)["predictions"].filter(
        "clase IS NOT NULL"
    )
    return class_scores(labelled_predictions, by=["run_name"])


def class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and F-scores per run and class, over labelled rows only."""
    return _scores_by_run(spark, sf_dir).selectExpr(
        "run_name",
        "clase",
        "actual AS true_count",
        "claimed AS predicted_count",
        "hits AS correct_count",
        "precision AS class_precision",
        "recall AS class_recall",
        *F_BETAS,
    )


def run_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy and macro-averaged metrics per run, sorted by descending macro F2."""
    grouped_scores = _scores_by_run(spark, sf_dir).groupBy("run_name")
    return grouped_scores.agg(
        F.sum("actual").alias("scored_rows"),
        (F.sum("hits") / F.sum("actual")).alias("accuracy"),
        *[F.avg(name).alias(f"macro_{name}") for name in CLASS_METRICS],
    ).orderBy(F.desc("macro_f2"), "run_name")


def class_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC per run and land-use class."""
    return roc_auc(Tables(spark, sf_dir)["predictions"], LAND_USES, by=["run_name"])


def class_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute calibration curves per run and land-use class, using ten probability bins."""
    return calibration(Tables(spark, sf_dir)["predictions"], LAND_USES, by=["run_name"])
