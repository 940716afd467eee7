"""Multinomial logistic regression."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel

from landloom.models.base import Learner
from landloom.models.examples import Examples
from landloom.models.spark_ml import COLUMNS, SparkModel
from landloom.schema import MAJORITY_SAMPLE_PERCENT


class LogisticModel(SparkModel):
    """A fitted Spark ML logistic regression."""

    kind = LogisticRegressionModel


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimizes the summed log loss plus `l2_penalty` times half the squared weights."""

    l2_penalty: float = 1.0
    iterations: int = 100
    balanced: bool = False
    kept_percent: int = MAJORITY_SAMPLE_PERCENT
    seed: int = 1

    def fit(self, examples: Examples) -> LogisticModel:
        """Undersample the majority class and train the model."""
        undersampled = examples.thinned(self.kept_percent, self.seed)
        model = LogisticRegression(
            **COLUMNS,
            family="multinomial",
            regParam=self.l2_penalty / undersampled.size,
            standardization=False,
            maxIter=self.iterations,
            tol=1e-4,
        ).fit(undersampled.labelled(self.balanced))
        return LogisticModel(model, undersampled.classes)
