"""A land-use model that bundles the feature transformer, labels and classifier to score plots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.functions.names import get_option
from landloom.models.base import Classifier, Learner
from landloom.models.examples import Examples
from landloom.models.features import FEATURE_SETS, FeatureTransformer
from landloom.operators.encoding import Labels
from landloom.operators.metrics import with_predicted_class
from landloom.session import run_concurrently
from landloom.storage import Folder


@dataclass(frozen=True)
class LandUseModel:
    """A fitted feature transformer, class labels and classifier."""

    feature_set: str
    features: FeatureTransformer
    labels: Labels
    classifier: Classifier

    def predict(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return id, `passthrough_cols`, the `predicted` class and its probability, `confidence`."""
        return self.predict_probabilities(df, *passthrough_cols).drop("probabilities")

    def predict_probabilities(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the `predict` columns plus all class `probabilities`, ordered by class name."""
        scored_df = self.classifier.predict(
            self.features.transform(df, *passthrough_cols)
        )
        predictions_df = with_predicted_class(scored_df, self.labels)
        return predictions_df.select(
            "id", *passthrough_cols, "predicted", "confidence", "probabilities"
        )

    def save(self, folder: Folder) -> None:
        """Save all model components to `folder`."""
        run_concurrently(
            folder.spark,
            lambda: self.classifier.save(folder / "classifier"),
            lambda: self.features.save(folder / "features"),
        )
        self.labels.save(folder)
        folder.write_document("feature_set", self.feature_set)

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether `folder` contains a fully saved model."""
        return folder.has_document("feature_set")

    @classmethod
    def load(cls, folder: Folder) -> "LandUseModel":
        """Load a saved model."""
        feature_set = folder.read_document("feature_set")
        transformer = FEATURE_SETS[feature_set].load(folder / "features")
        classifier = Classifier.load(folder / "classifier")
        return cls(feature_set, transformer, Labels.load(folder), classifier)


@dataclass(frozen=True)
class TrainingSet:
    """A feature transformer fitted on labelled rows, and the resulting training examples."""

    feature_set: str
    features: FeatureTransformer
    examples: Examples

    @classmethod
    def of(
        cls, df: DataFrame, feature_set: str, fit_rows: int | None = None
    ) -> "TrainingSet":
        """Fit the named feature set on all rows and transform them into training examples.

        For a single tree learner, pass its `fit_rows` to avoid storing vectors it never reads.
        """
        transformer_cls = get_option(FEATURE_SETS, feature_set, "encoder")
        transformer, labels = run_concurrently(
            df.sparkSession, lambda: transformer_cls.fit(df), lambda: Labels.fit(df)
        )
        features_df = transformer.transform_training(df, "clase")
        if fit_rows is None:
            return cls(feature_set, transformer, Examples.store(features_df, labels))
        return cls(
            feature_set,
            transformer,
            Examples.for_one_sample(features_df, labels, fit_rows),
        )

    def model(self, classifier: Classifier) -> LandUseModel:
        """Wrap a classifier fitted on these examples in a `LandUseModel`."""
        return LandUseModel(
            self.feature_set, self.features, self.examples.labels, classifier
        )

    def train(self, learner: Learner) -> LandUseModel:
        """Fit a learner on these examples and return the resulting model."""
        return self.model(learner.fit(self.examples))
