"""Base classes for fitting, persisting and ensembling classifiers."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from importlib import import_module

from pyspark.sql import DataFrame

from landloom.models.examples import Examples
from landloom.models.sample import MAX_BINS, BinnedSample
from landloom.operators.metrics import soft_vote
from landloom.schema import MAJORITY_SAMPLE_PERCENT
from landloom.session import map_concurrently
from landloom.storage import Folder


class Classifier(ABC):
    """A fitted model that can be saved to and loaded from a folder."""

    @abstractmethod
    def predict(self, rows: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add an array column of class probabilities predicted from the `features` column."""

    @abstractmethod
    def _write(self, folder: Folder) -> dict:
        """Write any large artifacts to the folder and return the remaining state as metadata."""

    @classmethod
    @abstractmethod
    def _read(cls, folder: Folder, metadata: dict) -> "Classifier":
        """Restore a model from the artifacts and metadata produced by `_write`."""

    def summary(self) -> dict[str, float]:
        """Return training metrics for logging."""
        return {}

    def release(self) -> None:
        """Delete the model's data from the shared folder. The model is unusable afterwards."""

    def save(self, folder: Folder) -> None:
        """Save the model. The metadata is written last and serves as the completion marker."""
        class_path = (
            type(self).__module__.removeprefix(__package__),
            type(self).__name__,
        )
        folder.write_document("classifier", {"kind": class_path} | self._write(folder))

    @staticmethod
    def load(folder: Folder) -> "Classifier":
        """Load a saved model of any `Classifier` subclass."""
        metadata = folder.read_document("classifier")
        module_name, class_name = metadata.pop("kind")
        return getattr(import_module(__package__ + module_name), class_name)._read(
            folder, metadata
        )


class Learner(ABC):
    """An estimator with immutable hyperparameters."""

    @abstractmethod
    def fit(self, examples: Examples) -> Classifier:
        """Train a model."""


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner):
    """Trains trees on at most `fit_rows` labelled rows, sampled uniformly if there are more.

    Within that sample, the majority class is undersampled to `kept_percent`. Each feature is
    discretized into at most `bins` quantile bins, computed before undersampling.
    """

    fit_rows: int = 200_000
    bins: int = MAX_BINS
    kept_percent: int = MAJORITY_SAMPLE_PERCENT

    def sample_of(self, examples: Examples) -> BinnedSample:
        """Return the binned training sample."""
        return examples.sample(self.fit_rows, self.bins)


def save_ensemble_members(members: list[Classifier], folder: Folder) -> None:
    """Save the members of an ensemble concurrently."""
    indices = range(len(members))
    map_concurrently(
        folder.spark, lambda i: members[i].save(folder / f"member_{i}"), indices
    )


def load_ensemble_members(folder: Folder, num_members: int) -> list[Classifier]:
    """Load the members of an ensemble concurrently."""
    indices = range(num_members)
    return map_concurrently(
        folder.spark, lambda i: Classifier.load(folder / f"member_{i}"), indices
    )


@dataclass(frozen=True)
class Vote(Classifier):
    """A soft-voting ensemble that takes the weighted mean of its members' class probabilities."""

    members: list[Classifier]
    weights: list[int]
    classes: int

    def predict(self, rows: DataFrame, output: str = "probabilities") -> DataFrame:
        """Add the weighted mean of the members' class probabilities."""
        if len(self.members) == 1:
            return self.members[0].predict(rows, output)
        member_cols = [f"_{output}_{i}" for i in range(len(self.members))]
        for member, member_col in zip(self.members, member_cols):
            rows = member.predict(rows, member_col)
        return rows.withColumn(
            output, soft_vote(member_cols, self.classes, self.weights)
        ).drop(*member_cols)

    def summary(self) -> dict[str, float]:
        """Return each member's metrics, with names suffixed by the member's index."""
        return {
            f"{name}_{i}": value
            for i, member in enumerate(self.members)
            for name, value in member.summary().items()
        }

    def release(self) -> None:
        """Release all members."""
        for member in self.members:
            member.release()

    def _write(self, folder: Folder) -> dict:
        save_ensemble_members(self.members, folder)
        return {"weights": self.weights, "classes": self.classes}

    @classmethod
    def _read(cls, folder: Folder, metadata: dict) -> "Vote":
        return cls(load_ensemble_members(folder, len(metadata["weights"])), **metadata)
