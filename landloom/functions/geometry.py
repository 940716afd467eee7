"""Parse and measure geometries as nested arrays using built-in Spark SQL functions.

A geometry's `parts` column is an array of parts. A part is an array of paths (a polygon's exterior
ring and holes, or linestrings), and a path is an array of (x, y) vertices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landloom.functions.values import (
    WHITESPACE_PATTERN,
    NUMBER_PATTERN,
    evaluate_once,
    is_finite,
    matches,
    trim_whitespace,
)
from landloom.schema import LINES, POLYGONS

VERTICES = "flatten(flatten(parts))"

# Projected coordinates outside these bounds are placeholder values rather than real locations.
_IN_PROJECTED_RANGE = (
    "v.x BETWEEN 200000 AND 800000 AND v.y BETWEEN 3000000 AND 6000000"
)

_OPTIONAL_WHITESPACE = f"{WHITESPACE_PATTERN}*+"
_VERTEX = f"{NUMBER_PATTERN}{WHITESPACE_PATTERN}++{NUMBER_PATTERN}"


def _list_pattern(item: str) -> str:
    return rf"\({_OPTIONAL_WHITESPACE}{item}(?:{_OPTIONAL_WHITESPACE},{_OPTIONAL_WHITESPACE}{item})*+{_OPTIONAL_WHITESPACE}\)"


_WKT_BODY_PATTERNS = {
    "POINT": rf"\({_OPTIONAL_WHITESPACE}{_VERTEX}{_OPTIONAL_WHITESPACE}\)",
    "LINESTRING": _list_pattern(_VERTEX),
    "MULTILINESTRING": _list_pattern(_list_pattern(_VERTEX)),
    "POLYGON": _list_pattern(_list_pattern(_VERTEX)),
    "MULTIPOLYGON": _list_pattern(_list_pattern(_list_pattern(_VERTEX))),
}


def _geometry_type_expr(wkt: str) -> str:
    cases = (
        f"WHEN {matches(wkt, f'{_OPTIONAL_WHITESPACE}(?i:{geom_type}){_OPTIONAL_WHITESPACE}{body}{_OPTIONAL_WHITESPACE}')} THEN '{geom_type}'"
        for geom_type, body in _WKT_BODY_PATTERNS.items()
    )
    return f"CASE {' '.join(cases)} END"


def _geometry_parts_expr(wkt: str) -> str:
    body = f"translate(substring({wkt}, instr({wkt}, '(')), '\t\r\n', '   ')"
    return rf"""
        transform(split({body}, r'\) *+\) *+,'), part ->
            transform(split(part, r'\) *+,'), path ->
                transform(split(path, ','), pair -> named_struct(
                    'x', try_cast(substring_index(btrim(pair, '() '), ' ', 1) AS double),
                    'y', try_cast(substring_index(btrim(pair, '() '), ' ', -1) AS double)))))"""


def _is_geometry_type(geom_types: Sequence[str]) -> str:
    return f"kind IN ({', '.join(map(repr, geom_types))})"


def parse_geometries(
    features: DataFrame, geom_types: Sequence[str], projected: bool
) -> DataFrame:
    """Parse the `wkt` column into `kind` and `parts`.

    `problem` holds the validation error, if any. The raw WKT is kept only for invalid geometries.
    """
    in_range = (
        f"forall({VERTICES}, v -> {_IN_PROJECTED_RANGE})" if projected else "true"
    )
    error_expr = f"""CASE
        WHEN wkt IS NULL OR {trim_whitespace("wkt")} = '' THEN 'missing'
        WHEN {matches("wkt", f"{_OPTIONAL_WHITESPACE}(?i:[a-z]++{_OPTIONAL_WHITESPACE}EMPTY){_OPTIONAL_WHITESPACE}")} THEN 'empty'
        WHEN kind IS NULL THEN 'malformed'
        WHEN NOT {_is_geometry_type(geom_types)} THEN 'wrong_kind'
        WHEN NOT forall({VERTICES}, v -> {is_finite("v.x")} AND {is_finite("v.y")})
            THEN 'not_finite'
        WHEN kind != 'POINT'
            AND exists(flatten(parts), path -> size(path) < if({_is_geometry_type(LINES)}, 2, 4))
            THEN 'too_few_vertices'
        WHEN {_is_geometry_type(POLYGONS)}
            AND exists(flatten(parts), ring -> ring[0] != element_at(ring, -1)) THEN 'open_ring'
        WHEN NOT {in_range} THEN 'out_of_range'
    END"""
    parsed = evaluate_once(features, kind=_geometry_type_expr("wkt"))
    parsed = evaluate_once(
        parsed, parts=f"if(kind IS NULL, NULL, {_geometry_parts_expr('wkt')})"
    )
    parsed = evaluate_once(parsed, problem=error_expr)
    return parsed.selectExpr("* EXCEPT (wkt)", "if(problem IS NULL, NULL, wkt) AS wkt")


def edges(path: str) -> str:
    """Split a path into (x1, y1, x2, y2) segments. A single point yields a zero-length segment."""
    return f"""transform(slice({path}, 1, greatest(size({path}) - 1, 1)), (v, i) -> named_struct(
        'x1', v.x, 'y1', v.y,
        'x2', coalesce(get({path}, i + 1).x, v.x), 'y2', coalesce(get({path}, i + 1).y, v.y)))"""


def total(items: str, term: str) -> str:
    """Sum the expression `term` over an array, with `e` bound to each element."""
    return f"aggregate({items}, 0D, (so_far, e) -> so_far + {term})"


def _ring_moments(parts: str) -> str:
    """Compute each ring's area (negative for holes) and first moments of area.

    The shoelace formula uses the ring's first vertex as the origin to avoid precision loss on
    large coordinates.
    """
    cross = "((e.x1 - ring[0].x) * (e.y2 - ring[0].y) - (e.x2 - ring[0].x) * (e.y1 - ring[0].y))"
    sums = f"""flatten(transform({parts}, part -> transform(part, (ring, ring_no) -> named_struct(
        'role', if(ring_no = 0, 1, -1),
        'origin', ring[0],
        'area', {total(edges("ring"), cross)} / 2,
        'x', {total(edges("ring"), f"{cross} * (e.x1 + e.x2 - 2 * ring[0].x)")} / 6,
        'y', {total(edges("ring"), f"{cross} * (e.y1 + e.y2 - 2 * ring[0].y)")} / 6))))"""
    return f"""transform({sums}, s -> named_struct(
        'area', s.role * abs(s.area),
        'x', s.role * (signum(s.area) * s.x + abs(s.area) * s.origin.x),
        'y', s.role * (signum(s.area) * s.y + abs(s.area) * s.origin.y)))"""


def planar_area(parts: str) -> str:
    """Compute the area of the exterior rings minus the holes, regardless of winding order."""
    return total(_ring_moments(parts), "e.area")


def anchor(geom_type: str, parts: str) -> str:
    """Compute a geometry's representative point, or null for a zero-area multipolygon.

    Points are returned as is. Polygons use the mean of the exterior ring's vertices (counting the
    closing vertex twice), and multipolygons use the area-weighted centroid.
    """
    exterior = f"{parts}[0][0]"
    vertex_mean = f"""named_struct(
        'x', {total(exterior, "e.x")} / size({exterior}),
        'y', {total(exterior, "e.y")} / size({exterior}))"""
    centroid = f"""aggregate(
        {_ring_moments(parts)},
        named_struct('area', 0D, 'gross', 0D, 'x', 0D, 'y', 0D),
        (m, r) -> named_struct(
            'area', m.area + r.area, 'gross', m.gross + abs(r.area),
            'x', m.x + r.x, 'y', m.y + r.y),
        m -> if(abs(m.area) <= 1e-14 * m.gross, NULL,
            named_struct('x', m.x / m.area, 'y', m.y / m.area)))"""
    return f"if({geom_type} = 'MULTIPOLYGON', {centroid}, {vertex_mean})"
