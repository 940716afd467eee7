"""Queries that train, evaluate and tune land-use classifiers.

Models default to their tuned hyperparameters. `settings` overrides them by name, e.g.
`{"trees": 100}`. In a stack, overrides apply to the final model, or to the base models if nested
under the `base` key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.names import get_option
from landloom.models import catalog
from landloom.models.boosting import BoostedTrees
from landloom.models.folds import make_plot_folds
from landloom.models.stacking import Stack, out_of_fold_predictions, vote_column
from landloom.plans import classify, insights, tune
from landloom.plans.end_to_end import files_to_submission
from landloom.plans.evaluate import Holdout
from landloom.plans.matrix import training_matrix
from landloom.sources.tables import Tables
from landloom.storage import Folder

_STACK_RESULT_COLUMNS = ["id", "clase", "held_out", "evaluated", "predicted"]


def _evaluate_single_model(
    tables: Tables, output: str | None, name: str, settings: dict | None
) -> DataFrame:
    estimator = catalog.with_settings(catalog.MODELS[name], settings)
    holdout = Holdout.of_plots(
        tables.spread("plots"), Folder.for_output(tables.spark, output)
    )
    return holdout.evaluate(estimator, name).predictions.drop("evaluated")


def _get_stack(name: str, settings: dict | None) -> Stack:
    return catalog.with_settings(get_option(catalog.STACKS, name, "stack"), settings)


def random_forest_classifier(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions from a class-weighted random forest."""
    return _evaluate_single_model(
        Tables(spark, sf_dir), output, "random_forest", settings
    )


def extra_trees_classifier(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions from a forest of extremely randomized trees."""
    return _evaluate_single_model(
        Tables(spark, sf_dir), output, "extra_trees", settings
    )


def boosted_trees_classifier(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions from gradient-boosted trees with early stopping."""
    return _evaluate_single_model(Tables(spark, sf_dir), output, "boosted", settings)


def balanced_forest_classifier(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions from a balanced forest with per-tree undersampling."""
    return _evaluate_single_model(
        Tables(spark, sf_dir), output, "balanced_forest", settings
    )


def distributed_forest_classifier(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions from a distributed forest with no limit on training set size."""
    return _evaluate_single_model(
        Tables(spark, sf_dir), output, "distributed_forest", settings
    )


def logistic_classifier(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions from a multinomial logistic regression baseline."""
    return _evaluate_single_model(Tables(spark, sf_dir), output, "logistic", settings)


def out_of_fold_probabilities(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Compute each labelled plot's out-of-fold class probabilities from six base models."""
    estimators = _get_stack("full", settings).base
    predictions = out_of_fold_predictions(
        make_plot_folds(Tables(spark, sf_dir)["plots"]), estimators
    )
    model_names = {
        vote_column(index): name for index, name in enumerate(catalog.BASE_MODELS)
    }
    probabilities = predictions.withColumnsRenamed(model_names).unpivot(
        ["id", "clase", "fold"], list(model_names.values()), "model", "probabilities"
    )
    probabilities = probabilities.select(
        "id", "model", "clase", "fold", "probabilities"
    )
    return Folder.for_output(spark, output).write_table("probabilities", probabilities)


def _build_holdout(
    spark: SparkSession, sf_dir: str, output: str | None, **options
) -> Holdout:
    return Holdout.of_matrix(
        Tables(spark, sf_dir), Folder.for_output(spark, output), **options
    )


def evaluate_stack(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stack: str = "full",
    run: str = "stack",
    encoder: str = "target",
    thin_majority: bool = True,
    settings: dict | None = None,
) -> DataFrame:
    """Return a named stack's holdout predictions and macro F1, reusing any saved matrix and split.

    If `thin_majority` is set, metrics are computed on the class distribution expected for new plots.
    """
    estimator = _get_stack(stack, settings)
    holdout = _build_holdout(
        spark, sf_dir, output, encoder=encoder, thin_majority=thin_majority
    )
    return holdout.evaluate(estimator, run).with_macro_f1(*_STACK_RESULT_COLUMNS)


def evaluate_custom_stack(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    base_models: Sequence[str] = ("random_forest", "boosted"),
    final_model: str = "logistic",
    final_settings: dict | None = None,
    folds: int = 3,
    encoder: str = "one_hot",
    passthrough: bool = True,
    run: str = "custom_stack",
    settings: dict | None = None,
) -> DataFrame:
    """Build a stack from model names and return its holdout predictions and macro F1."""
    stack = catalog.custom_stack(
        base_models, final_model, final_settings, folds, passthrough
    )
    stack = catalog.with_settings(stack, settings)
    evaluation = _build_holdout(spark, sf_dir, output, encoder=encoder).evaluate(
        stack, run
    )
    return evaluation.with_macro_f1(*_STACK_RESULT_COLUMNS)


def evaluate_bagged_boosting(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run: str = "bagged_boosting",
    settings: dict | None = None,
) -> DataFrame:
    """Return holdout predictions and macro F1 for five boosted models bagged with undersampling."""
    ensemble = catalog.with_settings(catalog.MODELS["bagged_boosting"], settings)
    holdout = _build_holdout(
        spark, sf_dir, output, thin_majority=False, fit_rows=ensemble.boosting.fit_rows
    )
    evaluation = holdout.evaluate(ensemble, run)
    return evaluation.with_macro_f1("id", "clase", "held_out", "predicted")


def compare_stack_variants(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Rank the five stack variants by their holdout metrics."""
    stacks = {name: _get_stack(name, settings) for name in catalog.STACKS}
    return _build_holdout(spark, sf_dir, output).compare(stacks)


def tune_stack(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stack: str = "full",
    run: str = "stack_search",
    trials: int = 50,
    reuse: bool = True,
    settings: dict | None = None,
) -> DataFrame:
    """Run a hyperparameter search for a stack's final model and return the trials."""
    estimator = _get_stack(stack, settings)
    holdout = _build_holdout(spark, sf_dir, output, reuse=reuse)
    results = tune.Tuning(holdout, catalog.FINAL_MODEL_SPACE, run, trials).final_model(
        estimator
    )
    return results.drop(
        *catalog.FINAL_MODEL_SPACE.keys() - {"rounds", "learning_rate", "leaves"}
    )


def tune_base_model(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    model: str = "random_forest",
    run: str = "base_model_search",
    trials: int = 50,
    settings: dict | None = None,
) -> DataFrame:
    """Run a hyperparameter search for one base model and return the trials."""
    search_space = get_option(catalog.BASE_MODEL_SPACES, model, "base model")
    estimator = catalog.with_settings(catalog.BASE_MODELS[model], settings)
    return tune.Tuning(
        _build_holdout(spark, sf_dir, output), search_space, run, trials
    ).base_model(estimator)


def tune_boosted_trees(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run: str = "boosting_search",
    trials: int = 40,
    settings: dict | None = None,
) -> DataFrame:
    """Run a hyperparameter search for class-weighted boosted trees and return the trials."""
    estimator = catalog.with_settings(catalog.BASE_MODELS["boosted"], settings)
    tuner = tune.Tuning(
        _build_holdout(spark, sf_dir, output), catalog.BOOSTING_SPACE, run, trials
    )
    return tuner.weighted_model(estimator)


def tune_undersampling_share(
    spark: SparkSession, sf_dir: str, settings: dict | None = None
) -> DataFrame:
    """Evaluate a random forest at each majority-class sampling fraction."""
    forest = catalog.with_settings(catalog.BASE_MODELS["random_forest"], settings)
    return tune.compare_kept_shares(Tables(spark, sf_dir)["plots"], forest)


def boosting_learning_curve(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    run: str = "learning_curve",
    rounds: int = BoostedTrees.rounds,
    l1_penalty: float = BoostedTrees.l1_penalty,
    l2_penalty: float = BoostedTrees.l2_penalty,
    min_leaf_rows: int = BoostedTrees.min_leaf_rows,
    min_leaf_weight: float = BoostedTrees.min_leaf_weight,
    min_gain: float = BoostedTrees.min_gain,
    settings: dict | None = None,
) -> DataFrame:
    """Return the losses and holdout macro F2 after each boosting round."""
    estimator = BoostedTrees(
        rounds=rounds,
        row_share=1.0,
        l1_penalty=l1_penalty,
        l2_penalty=l2_penalty,
        min_leaf_rows=min_leaf_rows,
        min_leaf_weight=min_leaf_weight,
        min_gain=min_gain,
    )
    estimator = catalog.with_settings(estimator, settings)
    return insights.learning_curve(
        _build_holdout(spark, sf_dir, output), estimator, run
    )


def feature_importances(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    reuse: bool = False,
    settings: dict | None = None,
) -> DataFrame:
    """Rank all training features by their gain importance in the boosted model."""
    estimator = catalog.with_settings(catalog.BASE_MODELS["boosted"], settings)
    matrix = training_matrix(
        Tables(spark, sf_dir), Folder.for_output(spark, output), reuse
    )
    return insights.feature_importances(matrix, estimator)


def classify_new_plots(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stack: str = "full",
    reuse: bool = False,
    settings: dict | None = None,
) -> DataFrame:
    """Train a stack on the labelled plots and predict the land use of every unlabelled plot.

    Set `reuse` to load the feature matrices from a previous run.
    """
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    predictions = classify.classify(
        tables, _get_stack(stack, settings), folder, stack, reuse
    )
    return predictions.drop("probabilities")


def score_delivery(
    spark: SparkSession, sf_dir: str, output: str, delivery: str = "latest"
) -> DataFrame:
    """Predict land use for unlabelled plots using the fitted state saved in the output folder.

    Does not fit anything, and fails if the saved state is missing or incomplete. The predictions
    and the submission are written to `deliveries/<delivery>`.
    """
    state_folder = Folder(spark, output)
    feature_columns = ("area", "year_residual", "postal_code_encoded")
    results_folder = state_folder / "deliveries" / delivery
    predictions = classify.score_delivery(
        Tables(spark, sf_dir), state_folder, results_folder, *feature_columns
    )
    predictions = predictions.select(
        "id", "clase", "confidence", "probabilities", *feature_columns
    )
    return predictions.withColumnRenamed("postal_code_encoded", "postal_enc")


def score_with_saved_model(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stack: str = "full",
    settings: dict | None = None,
) -> DataFrame:
    """Run `score_delivery`, first training and saving the stack if none exists for these inputs."""
    state_folder = Folder.for_output(spark, output)
    classify.ensure_trained(
        Tables(spark, sf_dir), _get_stack(stack, settings), state_folder, stack
    )
    return score_delivery(spark, sf_dir, state_folder.path)


def plot_files_to_submission(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    stack: str = "full",
    settings: dict | None = None,
) -> DataFrame:
    """Return coordinates, zone and predicted land use for each unlabelled plot in the raw files."""
    estimator = _get_stack(stack, settings)
    return files_to_submission(
        Tables(spark, sf_dir), estimator, Folder.for_output(spark, output)
    )
