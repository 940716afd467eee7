"""Neighbourhood features that compare each plot with nearby labelled plots."""

from pyspark.sql import DataFrame

from landloom.functions.values import finite_or_null
from landloom.operators.box_counts import SiteIndex
from landloom.operators.box_medians import approximate_box_medians, box_medians
from landloom.schema import SHAPE_COLUMNS

MEDIAN_KM = 7
DENSITY_KM = 5

# Plot attributes that are compared with the neighbourhood median.
AGE_AND_SHAPE_COLUMNS = ["contructionyear", *SHAPE_COLUMNS]
# Source column -> residual column name.
RESIDUAL_COLUMNS = {
    "contructionyear": "year_residual",
    **{name: f"{name}_residual" for name in SHAPE_COLUMNS},
    "transit_dist2": "transit_residual",
}


def select_comparison_columns(plots: DataFrame) -> DataFrame:
    """Select the columns required on either side of a neighbourhood comparison."""
    return plots.selectExpr("id", "lon", "lat", *RESIDUAL_COLUMNS)


def residuals(
    plots: DataFrame, neighbours: DataFrame, km: float = MEDIAN_KM
) -> DataFrame:
    """Return id, neighbour count and residuals from exact neighbourhood medians (0 if missing)."""
    residual_exprs = [
        f"coalesce({finite_or_null(name)} - {name}_median, 0) AS {residual}"
        for name, residual in RESIDUAL_COLUMNS.items()
    ]
    medians = box_medians(
        select_comparison_columns(plots), neighbours, list(RESIDUAL_COLUMNS), km
    )
    return medians.selectExpr("id", "neighbours", *residual_exprs)


def estimated_residuals(plots: DataFrame, km: float = MEDIAN_KM) -> DataFrame:
    """Return residuals from approximate medians, one row per plot and age or shape feature."""
    stack_args = ", ".join(
        f"'{name}', {finite_or_null(name)}, {name}_median"
        for name in AGE_AND_SHAPE_COLUMNS
    )
    unpivot_expr = f"stack({len(AGE_AND_SHAPE_COLUMNS)}, {stack_args}) AS (feature, own_value, median_estimate)"
    return (
        approximate_box_medians(
            plots.select("id", "lon", "lat", *AGE_AND_SHAPE_COLUMNS),
            AGE_AND_SHAPE_COLUMNS,
            km,
        )
        .selectExpr("id", unpivot_expr)
        .selectExpr("*", "coalesce(own_value - median_estimate, 0) AS residual")
    )


def neighbour_counts(plots: DataFrame, km: float = DENSITY_KM) -> DataFrame:
    """Return the exact number of plots in the bounding box around each plot, including itself."""
    positions = plots.select("id", "lon", "lat")
    index = SiteIndex(positions.selectExpr("*", "0 AS layer"), layers=1)
    return index.count_near(positions, km).selectExpr("id", "counts[0] AS neighbours")
