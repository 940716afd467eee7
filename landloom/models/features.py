"""Transformers that build feature vectors from raw plot columns or a prepared feature matrix."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.plot_features import quality_grades
from landloom.functions.values import finite_or_null
from landloom.operators.encoding import Indicators, TargetMeans
from landloom.operators.statistics import Statistics
from landloom.schema import GEO_CATEGORIES, NUMERIC_COLUMNS
from landloom.storage import Folder


def _assemble_vectors(
    rows: DataFrame, feature_exprs: list[str], passthrough_cols: tuple[str, ...]
) -> DataFrame:
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    return rows.select("id", *passthrough_cols, vector.alias("features"))


def _with_quality(plots: DataFrame) -> DataFrame:
    return plots.selectExpr("*", f"{quality_grades()['quality']} AS quality")


def _numeric_columns(matrix: DataFrame) -> list[str]:
    return [name for name, dtype in matrix.dtypes if dtype == "double"]


class FeatureTransformer(ABC):
    """A fitted transformer that outputs `id`, any `passthrough_cols` and a `features` vector."""

    @abstractmethod
    def transform(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build feature vectors for the given rows."""

    @abstractmethod
    def save(self, folder: Folder) -> None:
        """Save the fitted state."""

    def transform_training(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build feature vectors for the rows that the transformer was fitted on."""
        return self.transform(rows, *passthrough_cols)


@dataclass(frozen=True)
class RegisterFeatures(FeatureTransformer):
    """Standardized coordinates, measurements and building quality, with mean imputation."""

    statistics: Statistics

    @classmethod
    def fit(cls, plots: DataFrame) -> "RegisterFeatures":
        """Fit the means and standard deviations."""
        return cls(Statistics.fit(_with_quality(plots), [*NUMERIC_COLUMNS, "quality"]))

    def transform(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build feature vectors for a batch or streaming DataFrame of plots."""
        scaled_exprs = [
            summary.standardized(finite_or_null(name))
            for name, summary in self.statistics.items()
        ]
        feature_exprs = [f"coalesce({expr}, 0D)" for expr in scaled_exprs]
        return _assemble_vectors(_with_quality(rows), feature_exprs, passthrough_cols)

    def save(self, folder: Folder) -> None:
        """Save the fitted statistics."""
        self.statistics.save(folder, "statistics")

    @classmethod
    def load(cls, folder: Folder) -> "RegisterFeatures":
        """Load the saved statistics."""
        return cls(Statistics.load(folder, "statistics"))


@dataclass(frozen=True)
class TargetEncodedFeatures(FeatureTransformer):
    """A feature matrix's numeric columns plus its target-encoded categorical columns."""

    numeric: list[str]
    encoder: TargetMeans

    @classmethod
    def fit(cls, matrix: DataFrame) -> "TargetEncodedFeatures":
        """Fit the target mean of each category."""
        output_cols = {name: f"{name}_encoded" for name in GEO_CATEGORIES}
        return cls(_numeric_columns(matrix), TargetMeans.fit(matrix, output_cols))

    def _assemble(
        self, encoded: DataFrame, passthrough_cols: tuple[str, ...]
    ) -> DataFrame:
        return _assemble_vectors(
            encoded, [*self.numeric, *self.encoder.outputs.values()], passthrough_cols
        )

    def transform(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build feature vectors using target means from the full training set."""
        return self._assemble(self.encoder.transform(rows), passthrough_cols)

    def transform_training(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build feature vectors with ordered target encoding, using only preceding rows' labels."""
        encodings = self.encoder.transform_ordered(rows).drop("label_code")
        return self._assemble(rows.join(encodings, "id", "left"), passthrough_cols)

    def save(self, folder: Folder) -> None:
        """Save the column order and the target encoder."""
        self.encoder.save(folder)
        folder.write_document("numeric_columns", self.numeric)

    @classmethod
    def load(cls, folder: Folder) -> "TargetEncodedFeatures":
        """Load the saved column order and target encoder."""
        return cls(folder.read_document("numeric_columns"), TargetMeans.load(folder))


@dataclass(frozen=True)
class OneHotFeatures(FeatureTransformer):
    """A feature matrix's numeric columns plus its one-hot encoded categorical columns."""

    numeric: list[str]
    encoder: Indicators

    @classmethod
    def fit(cls, matrix: DataFrame) -> "OneHotFeatures":
        """Fit the one-hot encoder."""
        return cls(_numeric_columns(matrix), Indicators.fit(matrix, GEO_CATEGORIES))

    def transform(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Build sparse feature vectors."""
        encoded = _assemble_vectors(
            self.encoder.transform(rows),
            self.numeric,
            (*passthrough_cols, "indicators"),
        )
        encoded = encoded.withMetadata(
            "features", {"ml_attr": {"num_attrs": len(self.numeric)}}
        )
        assembler = VectorAssembler(
            inputCols=["features", "indicators"], outputCol="joined"
        )
        features_col = F.col("joined").alias("features", metadata={})
        return assembler.transform(encoded).select(
            "id", *passthrough_cols, features_col
        )

    def save(self, folder: Folder) -> None:
        """Save the column order and the one-hot encoder."""
        self.encoder.save(folder)
        folder.write_document("numeric_columns", self.numeric)

    @classmethod
    def load(cls, folder: Folder) -> "OneHotFeatures":
        """Load the saved column order and one-hot encoder."""
        return cls(folder.read_document("numeric_columns"), Indicators.load(folder))


ENCODERS = {"target": TargetEncodedFeatures, "one_hot": OneHotFeatures}
FEATURE_SETS = ENCODERS | {"register": RegisterFeatures}
