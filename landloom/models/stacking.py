"""Stacking: train a final model on the out-of-fold class probabilities of base models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.models.base import (
    Classifier,
    Learner,
    load_ensemble_members,
    save_ensemble_members,
)
from landloom.models.examples import Examples
from landloom.models.folds import Fold, make_example_folds
from landloom.operators.sampling import NUM_FOLDS
from landloom.session import (
    release_unused_resources,
    map_concurrently,
    run_concurrently,
)
from landloom.storage import Folder, materialize


def vote_column(place: int) -> str:
    """Return the name of the probability column for the base model at index `place`."""
    return f"vote_{place}"


def _with_base_predictions(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    for index, model in enumerate(models):
        df = model.predict(df, vote_column(index))
    return df


def _fit_all(learners: Sequence[Learner], examples: Examples) -> list[Classifier]:
    return map_concurrently(
        examples.spark, lambda learner: learner.fit(examples), learners
    )


def _meta_features(model_indices: Sequence[int], passthrough: bool) -> Column:
    original_features = [vector_to_array("features")] if passthrough else []
    return array_to_vector(
        F.concat(*map(vote_column, model_indices), *original_features)
    )


def out_of_fold_predictions(
    folds: list[Fold], learners: Sequence[Learner], *extra_cols: str
) -> DataFrame:
    """Return id, clase, fold, `extra_cols` and each learner's out-of-fold probabilities."""
    columns = [
        "id",
        "clase",
        "fold",
        *extra_cols,
        *map(vote_column, range(len(learners))),
    ]

    def predict_fold(fold: Fold) -> DataFrame:
        models = _fit_all(learners, fold.training)
        predictions = materialize(
            _with_base_predictions(fold.scored, models).selectExpr(*columns)
        )
        for model in models:
            model.release()
        return predictions

    return reduce(
        DataFrame.union, map_concurrently(folds[0].training.spark, predict_fold, folds)
    )


@dataclass(frozen=True)
class BaseLayer:
    """Base models fitted on all examples, together with their out-of-fold predictions.

    One layer can be shared by stacks that differ only in their final model or in which of these
    base learners they use.
    """

    learners: list[Learner]
    models: list[Classifier]
    votes: Examples

    @classmethod
    def fit(cls, examples: Examples, stacks: Sequence["Stack"]) -> "BaseLayer":
        """Fit each distinct base learner of the stacks once per fold and once on all examples."""
        if len({stack.folds for stack in stacks}) != 1:
            raise ValueError(
                "Stacks can share their base models only if they share their folds"
            )
        learners = list(
            dict.fromkeys(learner for stack in stacks for learner in stack.base)
        )
        extra_cols = ["features"] if any(stack.passthrough for stack in stacks) else []

        def predict_oof() -> DataFrame:
            return out_of_fold_predictions(
                make_example_folds(examples, stacks[0].folds), learners, *extra_cols
            )

        release_unused_resources(examples.spark)
        models, oof_df = run_concurrently(
            examples.spark, lambda: _fit_all(learners, examples), predict_oof
        )
        release_unused_resources(examples.spark)
        return cls(learners, models, Examples(oof_df, examples.labels))

    def with_votes(self, df: DataFrame) -> DataFrame:
        """Add predictions for new rows from the base models fitted on all examples."""
        return _with_base_predictions(df, self.models)


@dataclass(frozen=True)
class StackModel(Classifier):
    """A fitted stacking ensemble of base models and a final model."""

    base: list[Classifier]
    final: Classifier
    passthrough: bool

    def predict(self, df: DataFrame, output_col: str = "probabilities") -> DataFrame:
        """Add the final model's class probabilities."""
        features = _meta_features(range(len(self.base)), self.passthrough)
        meta_df = _with_base_predictions(df, self.base)
        meta_df = meta_df.withColumns(
            {"_given": F.col("features"), "features": features}
        )
        scored_df = self.final.predict(meta_df, output_col).withColumn(
            "features", F.col("_given")
        )
        return scored_df.select(*df.columns, output_col)

    def summary(self) -> dict[str, float]:
        """Return the final model's summary statistics."""
        return self.final.summary()

    def _write(self, folder: Folder) -> dict:
        save_ensemble_members([*self.base, self.final], folder)
        return {"base_models": len(self.base), "passthrough": self.passthrough}

    @classmethod
    def _read(cls, folder: Folder, metadata: dict) -> "StackModel":
        *base_models, final_model = load_ensemble_members(
            folder, metadata["base_models"] + 1
        )
        return cls(base_models, final_model, metadata["passthrough"])


@dataclass(frozen=True)
class Stack(Learner):
    """A stacking learner. With `passthrough`, the final model also gets the original features."""

    base: tuple[Learner, ...]
    final: Learner
    folds: int = NUM_FOLDS
    passthrough: bool = False

    def __post_init__(self):
        if not self.base or self.folds < 2:
            raise ValueError("A stack needs a base model and at least two folds")

    def fit(self, examples: Examples) -> StackModel:
        """Train the base models and then the final model."""
        return self.complete(BaseLayer.fit(examples, [self]))

    def final_inputs(self, layer: BaseLayer, predictions: DataFrame) -> DataFrame:
        """Return id, clase and the final model's `features`, built from a layer's predictions."""
        model_indices = [layer.learners.index(learner) for learner in self.base]
        features = _meta_features(model_indices, self.passthrough)
        return predictions.select("id", "clase", features.alias("features"))

    def final_examples(self, layer: BaseLayer) -> Examples:
        """Build the final model's training set from the layer's out-of-fold predictions."""
        return Examples.store(
            self.final_inputs(layer, layer.votes.rows), layer.votes.labels
        )

    def complete(self, layer: BaseLayer) -> StackModel:
        """Train the final model on a layer that contains this stack's base models."""
        final_model = self.final.fit(self.final_examples(layer))
        base_models = [
            layer.models[layer.learners.index(learner)] for learner in self.base
        ]
        return StackModel(base_models, final_model, self.passthrough)
