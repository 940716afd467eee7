"""Row-level plot features, returned as mappings from feature name to SQL expression."""

from itertools import combinations

from landloom.functions.values import double, finite_or_null, is_finite
from landloom.schema import BANDS, QUANTILES, SHAPE_COLUMNS, band_column

# Madrid city centre, in degrees.
CENTRE_LAT = 40.418460
CENTRE_LON = -3.706529

# Ordinal scores for cadastral building grades, from best to worst.
GRADE_SCORES = {
    "A": 12,
    "B": 11,
    "C": 10,
    "1": 9,
    "2": 8,
    "3": 7,
    "4": 6,
    "5": 4,
    "6": 3,
    "7": 2,
    "8": 1,
    "9": 0,
}

# Valid (min, max) ranges for floor counts and grade scores.
VALID_RANGES = {"maxbuildingfloor": (0, 25), "quality": (0, 12)}


def centre_distances(absolute: bool = False) -> dict[str, str]:
    """Compute the Euclidean and Manhattan distances to the city centre.

    Unless `absolute` is set, the Manhattan distance sums signed offsets, which distinguishes
    north-east from south-west.
    """
    dlat = f"(lat - {double(CENTRE_LAT)})"
    dlon = f"(lon - {double(CENTRE_LON)})"
    return {
        "dist_eucl": finite_or_null(f"hypot({dlat}, {dlon})"),
        "dist_taxi": finite_or_null(
            f"abs{dlat} + abs{dlon}" if absolute else f"{dlat} + {dlon}"
        ),
    }


def coordinate_features(origin: tuple[float | None, float | None]) -> dict[str, str]:
    """Compute centre distances and spherical, rotated and quadratic cadastral coordinates."""
    x, y = "double(x)", "double(y)"
    origin_x, origin_y = map(double, origin)
    return centre_distances() | {
        "geo_x": f"cos({x}) * cos({y})",
        "geo_y": f"cos({x}) * sin({y})",
        "geo_z": f"sin({x})",
        "x_rot_90": f"{origin_x} - ({y} - {origin_y})",
        "y_rot_90": f"{origin_y} + ({x} - {origin_x})",
        "x_rot_180": f"2 * {origin_x} - {x}",
        "y_rot_180": f"2 * {origin_y} - {y}",
        "x_sq": f"{x} * {x}",
        "y_sq": f"{y} * {y}",
        "xy": f"{x} * {y}",
    }


def shape_interactions() -> dict[str, str]:
    """Compute the shape descriptors' pairwise products, products with area, and squares."""
    pairs = [
        *combinations(SHAPE_COLUMNS, 2),
        *[(name, "area") for name in SHAPE_COLUMNS],
    ]
    products = {
        f"{left}_x_{right}": finite_or_null(f"{left} * {right}")
        for left, right in pairs
    }
    return products | {
        f"{name}_sq": finite_or_null(f"{name} * {name}") for name in SHAPE_COLUMNS
    }


def band_means() -> dict[str, str]:
    """Compute the mean of each band's quantiles, ignoring missing values."""
    means = {}
    for band in BANDS:
        columns = [band_column(band, quantile) for quantile in QUANTILES]
        sum_expr = " + ".join(f"if({is_finite(name)}, {name}, 0D)" for name in columns)
        count_expr = " + ".join(f"if({is_finite(name)}, 1D, 0D)" for name in columns)
        means[f"mean_{band}"] = f"try_divide({sum_expr}, {count_expr})"
    return means


def band_summaries() -> dict[str, str]:
    """Compute each band's mean and interdecile range (p90 - p10)."""
    return band_means() | {
        f"spread_{band}": finite_or_null(
            f"{band_column(band, '0_9')} - {band_column(band, '0_1')}"
        )
        for band in BANDS
    }


def quality_grades(strict: bool = False) -> dict[str, str]:
    """Encode the building grade as a score and flag grades that are present but unrecognized.

    With `strict`, an unrecognized grade fails the job instead of producing a null score.
    """
    scores = GRADE_SCORES | {
        f"{g}.0": score for g, score in GRADE_SCORES.items() if g.isdigit()
    }
    cases = " ".join(
        f"WHEN '{grade}' THEN {double(score)}" for grade, score in scores.items()
    )
    quality = f"CASE cadastralqualityid {cases} END"
    is_unknown = f"(coalesce(cadastralqualityid, 'nan') != 'nan' AND {quality} IS NULL)"
    if strict:
        error_expr = (
            "raise_error(concat('Unknown building grade: ', cadastralqualityid))"
        )
        quality = f"if({is_unknown}, {error_expr}, {quality})"
    return {"quality": quality, "is_unknown": is_unknown}
