"""Build feature matrices from enriched plots, fitting all preprocessing on the labelled plots."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import plot_features
from landloom.functions.names import get_option, normalize_names
from landloom.functions.plot_features import VALID_RANGES
from landloom.functions.values import (
    category_or_placeholder,
    clip_to_range,
    finite_or_null,
    with_expressions,
)
from landloom.operators.components import Components
from landloom.operators.encoding import MAX_CLASSES, Labels
from landloom.operators.sampling import uniform_sample
from landloom.operators.statistics import Statistics, Summary, exact_totals, pooled_mean
from landloom.plans import neighbourhood
from landloom.plans.enrich import PlotEnricher, enrich
from landloom.plans.postal import POPULATION_DENSITY
from landloom.schema import BAND_COLUMNS, GEO_CATEGORIES
from landloom.session import (
    release_unused_resources,
    map_concurrently,
    run_concurrently,
)
from landloom.sources.tables import Tables
from landloom.storage import Folder, collect_bounded, materialize, materialize_columns

LOG = logging.getLogger(__name__)

STATE_NAME = "matrix_state"
SCALERS = {
    "standard": Summary.standardized,
    "minmax": Summary.normalized,
    "none": lambda _, value: value,
}
# Numeric identifier and location columns that are not used as features.
NON_FEATURE_COLUMNS = {
    "codigo_municipio",
    "lon",
    "lat",
    "postal_code",
    "cluster_no",
    "line_no",
}

_NUMERIC_TYPES = {"double", "float", "bigint", "int", "boolean"}


def _normalize_column_names(df: DataFrame) -> DataFrame:
    names = normalize_names(df.columns)
    return df.toDF(*[names[name] for name in df.columns])


def _numeric_features(df: DataFrame) -> list[str]:
    numeric_columns = {name for name, dtype in df.dtypes if dtype in _NUMERIC_TYPES}
    return sorted(numeric_columns - NON_FEATURE_COLUMNS)


def _derive_features(
    enriched: DataFrame, origin: list, components: Components
) -> DataFrame:
    features = (
        plot_features.coordinate_features(origin)
        | plot_features.band_summaries()
        | plot_features.shape_interactions()
        | plot_features.quality_grades()
        | {"population_density": POPULATION_DENSITY}
    )
    return with_expressions(components.transform(enriched), features)


def _labels_and_origin(enriched: DataFrame) -> tuple[Labels, list[float | None]]:
    """Compute the class labels and mean cadastral coordinates in a single aggregation."""
    totals = enriched.groupBy("clase").agg(
        F.count("*"), exact_totals("x"), exact_totals("y")
    )
    rows = sorted(collect_bounded(totals, MAX_CLASSES, "classes"))
    origin = [pooled_mean(row[index] for row in rows) for index in (2, 3)]
    return Labels(dict(row[:2] for row in rows)), origin


def _fit_statistics(
    features_df: DataFrame, residuals: DataFrame
) -> tuple[Statistics, Statistics]:
    """Compute feature statistics before and after imputation and clipping.

    One pass is enough because each feature is imputed with a constant. Residuals are aggregated
    separately to avoid joining or materializing the wide DataFrame.
    """
    clipped_exprs = {
        f"clipped_{n}": clip_to_range(finite_or_null(n), *bounds)
        for n, bounds in VALID_RANGES.items()
    }
    feature_stats, residual_stats = map_concurrently(
        features_df.sparkSession,
        lambda df: Statistics.fit_wide(df, _numeric_features(df)),
        [with_expressions(features_df, clipped_exprs), residuals],
    )
    stats = feature_stats | residual_stats
    names = sorted(stats.keys() - clipped_exprs.keys())
    imputed_stats = Statistics(
        {name: stats[name].filled_with(stats[name].mean) for name in names}
    )
    for name, (low, high) in VALID_RANGES.items():
        if stats[name].present:
            fill_value = min(max(stats[name].mean, low), high)
            imputed_stats[name] = stats[f"clipped_{name}"].filled_with(fill_value)
    return Statistics({name: stats[name] for name in names}), imputed_stats


@dataclass(frozen=True)
class Recipe:
    """Preprocessing parameters fitted on the training data."""

    origin: list[float | None]
    components: Components
    fill_ins: Statistics
    scaling: Statistics
    scaler: str
    keep_gaps: bool = False

    def _finished(self, name: str) -> str:
        value = self.fill_ins[name].imputed(name)
        if name in VALID_RANGES:
            value = clip_to_range(value, *VALID_RANGES[name])
        scaled = f"coalesce({SCALERS[self.scaler](self.scaling[name], value)}, 0D)"
        if self.keep_gaps and name in VALID_RANGES:
            scaled = f"if({finite_or_null(name)} IS NULL, NULL, {scaled})"
        return f"{scaled} AS {name}"

    def finish(self, features_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Impute, clip and scale the available fitted features, and fill missing categoricals."""
        available = set(_numeric_features(features_df))
        return features_df.selectExpr(
            "id",
            *passthrough_cols,
            *[self._finished(name) for name in self.scaling if name in available],
            *[f"{category_or_placeholder(name)} AS {name}" for name in GEO_CATEGORIES],
        )

    def save(self, state_dir: Folder) -> None:
        """Save the recipe for scoring."""
        self.components.save(state_dir, "band_components")
        self.fill_ins.save(state_dir, "fill_ins")
        self.scaling.save(state_dir, "scaling")
        options = {"scaler": self.scaler, "keep_gaps": self.keep_gaps}
        state_dir.write_document("recipe", {"origin": self.origin} | options)

    @classmethod
    def load(cls, state_dir: Folder) -> "Recipe":
        """Load a saved recipe."""
        return cls(
            **state_dir.read_document("recipe"),
            components=Components.load(state_dir, "band_components"),
            fill_ins=Statistics.load(state_dir, "fill_ins"),
            scaling=Statistics.load(state_dir, "scaling"),
        )


def prepare_training(
    enriched: DataFrame,
    output: Folder,
    scaler: str = "standard",
    keep_gaps: bool = False,
) -> DataFrame:
    """Write and return `training_matrix`, also saving its recipe and missing-value reports.

    With `keep_gaps`, missing floors and building qualities stay null in both matrices.
    """
    release_unused_resources(output.spark)
    get_option(SCALERS, scaler, "scaler")
    state_dir, enriched = output / STATE_NAME, _normalize_column_names(enriched)
    ungraded = enriched.filter(plot_features.quality_grades()["is_unknown"])
    unknown_grades = ungraded.groupBy("cadastralqualityid").count()
    residuals, components, (labels, origin), *_ = run_concurrently(
        output.spark,
        lambda: materialize_columns(neighbourhood.residuals(enriched, enriched)),
        lambda: Components.fit(enriched, BAND_COLUMNS),
        lambda: _labels_and_origin(enriched),
        lambda: state_dir.write_table(
            "neighbours", neighbourhood.select_comparison_columns(enriched)
        ),
        lambda: output.write_table("unknown_grades", unknown_grades),
    )
    raw_stats, imputed_stats = _fit_statistics(
        _derive_features(enriched, origin, components), residuals
    )
    recipe = Recipe(origin, components, raw_stats, imputed_stats, scaler, keep_gaps)
    missing_counts = {
        name: {"before": raw_stats[name].missing, "after": imputed_stats[name].missing}
        for name in raw_stats
    }
    output.write_document("missing_values_training_matrix", missing_counts)
    labels.save(state_dir)
    recipe.save(state_dir)
    release_unused_resources(output.spark)
    # Derive features after the join to avoid shuffling the derived columns.
    features_df = _derive_features(enriched.join(residuals, "id"), origin, components)
    labelled = features_df.withColumn("label_code", labels.code())
    return output.write_table(
        "training_matrix", recipe.finish(labelled, "clase", "label_code")
    )


def prepare_scoring(
    enriched: DataFrame, output: Folder, saved_in: Folder | None = None
) -> DataFrame:
    """Write and return `scoring_matrix` using the saved recipe and the training column order."""
    release_unused_resources(output.spark)
    state_dir = (saved_in or output) / STATE_NAME
    enriched = _normalize_column_names(enriched)
    recipe = Recipe.load(state_dir)
    neighbours = state_dir.read_table("neighbours")
    # Materialize first to avoid replanning the wide projection after each median computation stage.
    residuals = materialize_columns(neighbourhood.residuals(enriched, neighbours))
    features_df = _derive_features(
        enriched.join(residuals, "id"), recipe.origin, recipe.components
    )
    training_cols = set(recipe.scaling)
    scoring_cols = set(_numeric_features(features_df))
    schema_diff = {
        "training_only": sorted(training_cols - scoring_cols),
        "scoring_only": sorted(scoring_cols - training_cols),
    }
    output.write_document("one_sided_columns", schema_diff)
    if training_cols != scoring_cols:
        LOG.warning("Dropping columns that only one matrix has: %s", schema_diff)
    return output.write_table("scoring_matrix", recipe.finish(features_df))


def align_training_columns(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Select the training matrix's labels and the columns it shares with the scoring matrix."""
    columns_to_keep = set(scoring_df.columns) | {"clase", "label_code"}
    return training_df.selectExpr(
        *[name for name in training_df.columns if name in columns_to_keep]
    )


def training_matrix(
    tables: Tables,
    output: Folder,
    reuse: bool = False,
    sample_size: int = 0,
    **recipe_options,
) -> DataFrame:
    """Enrich and prepare the labelled plots, optionally sampling `sample_size` for a quick run.

    With `reuse`, return an existing up-to-date matrix. Pass `recipe_options` to `prepare_training`.
    """
    if reuse and output.has_table("training_matrix", newer_than="enriched_train"):
        return output.read_table("training_matrix")
    plots = tables.spread("plots")
    if sample_size:
        plots = materialize(
            uniform_sample(tables["plots"], sample_size).drop("draw_no")
        )
    return prepare_training(
        enrich(tables, plots, "train", output), output, **recipe_options
    )


def scoring_matrix(
    tables: Tables, output: Folder, saved_in: Folder | None = None
) -> DataFrame:
    """Enrich and prepare the unlabelled plots using the state saved by `training_matrix`."""
    enricher = PlotEnricher(tables, output, saved_in=saved_in)
    return prepare_scoring(
        enricher.write(tables.spread("new_plots"), "test"), output, saved_in
    )


def build_feature_matrices(
    tables: Tables, output: Folder, reuse: bool = False
) -> list[DataFrame]:
    """Build the training and scoring matrices; with `reuse`, rebuild only missing or stale ones."""
    if reuse and output.has_table("training_matrix", newer_than="enriched_train"):
        if not output.has_table("scoring_matrix", newer_than="training_matrix"):
            scoring_matrix(tables, output)
        return [
            output.read_table("training_matrix"),
            output.read_table("scoring_matrix"),
        ]
    enricher = PlotEnricher(tables, output, tables["plots"])
    train_df, test_df = enricher.write_both(
        tables.spread("plots"), tables.spread("new_plots")
    )
    return [prepare_training(train_df, output), prepare_scoring(test_df, output)]
