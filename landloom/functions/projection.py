"""Inverse transverse Mercator projection from EPSG:25830 to degrees, in Spark SQL.

Uses the Krueger series in the third flattening (Karney 2011, "Transverse Mercator with an
accuracy of a few nanometers"), truncated where the terms fall well below a micrometre.
"""

from landloom.functions.values import double

# GRS80 ellipsoid and UTM zone 30N parameters.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500000.0
CENTRAL_MERIDIAN = -3.0

_N = FLATTENING / (2 - FLATTENING)
_RADIUS = SCALE_FACTOR * SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_TO_SPHERE = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_TO_LATITUDE = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45 + 26 * _N**5 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45 + 2704 * _N**5 / 315,
    56 * _N**3 / 15 - 136 * _N**4 / 35 - 1262 * _N**5 / 105,
    4279 * _N**4 / 630 - 332 * _N**5 / 35,
    4174 * _N**5 / 315,
)


def _series_expr(coefficients: tuple[float, ...], template: str) -> str:
    terms = (
        f"{double(c)} * {template.format(k=2 * j)}"
        for j, c in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"


def path_to_degrees(path: str) -> str:
    """Convert an array of (x, y) vertices from metres to longitude (x) and latitude (y)."""
    radius = double(_RADIUS)
    steps = (
        f"'xi', v.y / {radius}, 'eta', (v.x - {double(FALSE_EASTING)}) / {radius}",
        f"'xi', v.xi - {_series_expr(_TO_SPHERE, 'sin({k} * v.xi) * cosh({k} * v.eta)')}, "
        f"'eta', v.eta - {_series_expr(_TO_SPHERE, 'cos({k} * v.xi) * sinh({k} * v.eta)')}",
        "'east', atan2(sinh(v.eta), cos(v.xi)), 'chi', asin(sin(v.xi) / cosh(v.eta))",
        f"'x', {double(CENTRAL_MERIDIAN)} + degrees(v.east), "
        f"'y', degrees(v.chi + {_series_expr(_TO_LATITUDE, 'sin({k} * v.chi)')})",
    )
    for fields in steps:
        path = f"transform({path}, v -> named_struct({fields}))"
    return path


def parts_to_degrees(parts: str) -> str:
    """Convert every vertex of a parsed geometry to degrees, preserving its ring structure."""
    return f"transform({parts}, part -> transform(part, path -> {path_to_degrees('path')}))"
