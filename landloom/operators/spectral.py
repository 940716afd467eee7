"""Spectral features of plots, with min-max scaling and mean imputation fitted on labelled plots."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.plot_features import band_means
from landloom.functions.spectral import spectral_indices, yuv_colours
from landloom.functions.values import double, finite_or_null, with_expressions
from landloom.operators.statistics import Statistics
from landloom.schema import BAND_COLUMNS, BANDS, QUANTILES, band_column
from landloom.storage import Folder

INDICES = list(spectral_indices())
QUANTILE_ONLY_INDICES = ["mgrvi"]
IMPUTED_MEAN_INDICES = ["npcri", "avi"]
INDEX_QUANTILES = [quantile for quantile in QUANTILES if quantile != "0_5"]


def mean_bands(plots: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols`, id and the mean of each band as r, g, b and nir."""
    mean_exprs = [f"{sql} AS {band}" for band, sql in zip(BANDS, band_means().values())]
    return plots.selectExpr(*extra_cols, "id", *mean_exprs)


def _with_indices(scaled_df: DataFrame, overflow: float | None = None) -> DataFrame:
    indices_df = with_expressions(scaled_df, spectral_indices(overflow))
    return with_expressions(
        indices_df, {name: finite_or_null(name) for name in INDICES}
    )


def with_yuv_colours(bands_df: DataFrame, band_stats: Statistics) -> DataFrame:
    """Scale the `mean_bands` columns and replace them with YUV luma and chroma components."""
    return with_expressions(band_stats.normalize(bands_df), yuv_colours()).drop(*BANDS)


@dataclass(frozen=True)
class MeanIndices:
    """Spectral indices computed from each plot's min-max scaled `mean_bands`."""

    extremes: Statistics
    fill_ins: Statistics

    @classmethod
    def fit(cls, bands_df: DataFrame) -> "MeanIndices":
        """Fit the band ranges, then the imputation means for indices that are often undefined."""
        band_stats = Statistics.fit(bands_df, BANDS)
        indices_df = _with_indices(band_stats.normalize(bands_df))
        return cls(band_stats, Statistics.fit(indices_df, IMPUTED_MEAN_INDICES))

    def transform(self, bands_df: DataFrame) -> DataFrame:
        """Replace the band columns with the 22 spectral indices."""
        indices_df = _with_indices(self.extremes.normalize(bands_df))
        return self.fill_ins.impute(indices_df).drop(*BANDS, *QUANTILE_ONLY_INDICES)

    def save(self, folder: Folder) -> None:
        """Save the fitted statistics for use on new plots."""
        self.extremes.save(folder, "band_extremes")
        self.fill_ins.save(folder, "index_means")

    @classmethod
    def load(cls, folder: Folder) -> "MeanIndices":
        """Load the fitted statistics."""
        return cls(
            Statistics.load(folder, "band_extremes"),
            Statistics.load(folder, "index_means"),
        )


@dataclass(frozen=True)
class QuantileIndices:
    """Spectral indices computed for each plot at every band quantile except the median."""

    extremes: Statistics
    means: dict[str, list[float | None]]

    @classmethod
    def fit(cls, plots: DataFrame) -> "QuantileIndices":
        """Fit the range of each band column, then the mean of each index at each quantile."""
        band_stats = Statistics.fit(plots, BAND_COLUMNS)
        rows = _mean_indices(_indices_by_quantile(plots, band_stats), "place").collect()
        rows.sort(key=lambda row: row.place)
        return cls(band_stats, {name: [row[name] for row in rows] for name in INDICES})

    def transform(self, plots: DataFrame) -> DataFrame:
        """Return one row per plot and quantile, mean-imputing undefined indices per quantile."""
        impute_exprs = [
            f"coalesce({name}, get(array({', '.join(map(double, means))}), place)) AS {name}"
            for name, means in self.means.items()
        ]
        return _indices_by_quantile(plots, self.extremes).selectExpr(
            "id", "band_quantile", *impute_exprs
        )

    def averages(self, plots: DataFrame) -> DataFrame:
        """Return one row per plot, with each index averaged over the quantiles."""
        return _mean_indices(self.transform(plots), "id")

    def save(self, folder: Folder) -> None:
        """Save the fitted statistics for use on new plots."""
        self.extremes.save(folder, "band_column_extremes")
        folder.write_document("quantile_index_means", self.means)

    @classmethod
    def load(cls, folder: Folder) -> "QuantileIndices":
        """Load the fitted statistics."""
        band_stats = Statistics.load(folder, "band_column_extremes")
        return cls(band_stats, folder.read_document("quantile_index_means"))


def _indices_by_quantile(plots: DataFrame, band_stats: Statistics) -> DataFrame:
    stack_args = ", ".join(
        f"{position}, '{quantile}', {', '.join(band_column(band, quantile) for band in BANDS)}"
        for position, quantile in enumerate(INDEX_QUANTILES)
    )
    scaled_df = band_stats.normalize(plots).selectExpr(
        "id",
        f"stack({len(INDEX_QUANTILES)}, {stack_args}) AS (place, band_quantile, {', '.join(BANDS)})",
    )
    return _with_indices(scaled_df, overflow=0)


def _mean_indices(indices_df: DataFrame, key: str) -> DataFrame:
    return indices_df.groupBy(key).agg(
        *[F.expr(f"avg({name}) AS {name}") for name in INDICES]
    )
