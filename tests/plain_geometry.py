"""Pure-Python reference geometry, using different algorithms from the library's."""

import json
import re
from fractions import Fraction

import numpy as np

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NESTING_DEPTHS = {
    "POINT": 1,
    "LINESTRING": 1,
    "MULTILINESTRING": 2,
    "POLYGON": 2,
    "MULTIPOLYGON": 3,
}


def number(text: str | None) -> float:
    """Parse `text` as a finite float, or return NaN if it is missing or invalid."""
    is_numeric = text is not None and re.fullmatch(
        NUMBER_PATTERN, text.strip(" \t\r\n")
    )
    return float(text) if is_numeric and np.isfinite(float(text)) else np.nan


def parse_wkt(
    wkt: str | None, allowed_types: str, projected: bool
) -> tuple[str, list] | None:
    """Return the geometry type and parts (lists of vertex arrays), or None if invalid or not allowed."""
    match = re.fullmatch(r"\s*([a-zA-Z]+)\s*(\(.*\))\s*", wkt or "", re.DOTALL)
    if not match or match[1].upper() not in allowed_types.split():
        return None
    geom_type = match[1].upper()
    coord_pattern = rf"({NUMBER_PATTERN})\s+({NUMBER_PATTERN})"
    body = (
        re.sub(coord_pattern, r'{"x": "\1", "y": "\2"}', match[2])
        .replace("(", "[")
        .replace(")", "]")
    )
    missing_levels = 3 - NESTING_DEPTHS[geom_type]
    try:
        parts = [
            [np.array([(float(v["x"]), float(v["y"])) for v in path]) for path in part]
            for part in json.loads("[" * missing_levels + body + "]" * missing_levels)
        ]
    except (ValueError, TypeError):
        return None
    is_valid = all(
        part and all(_is_valid_path(path, geom_type, projected) for path in part)
        for part in parts
    )
    return (geom_type, parts) if parts and is_valid else None


def _is_valid_path(path: np.ndarray, geom_type: str, projected: bool) -> bool:
    if "POLYGON" in geom_type:
        is_well_formed = len(path) >= 4 and (path[0] == path[-1]).all()
    else:
        is_well_formed = len(path) == 1 if geom_type == "POINT" else len(path) >= 2
    if not (is_well_formed and np.isfinite(path).all()):
        return False
    return not projected or bool(((path >= (2e5, 3e6)) & (path <= (8e5, 6e6))).all())


def to_degrees(metres: np.ndarray) -> np.ndarray:
    """Invert the transverse Mercator by solving for the meridian arc in the complex plane."""
    flattening = 1 / 298.257222101
    e = np.sqrt(flattening * (2 - flattening))
    nodes, weights = np.polynomial.legendre.leggauss(12)

    def meridional_radius(phi):
        return 6378137 * (1 - e * e) / (1 - (e * np.sin(phi)) ** 2) ** 1.5

    arc = (metres[:, 1] + 1j * (metres[:, 0] - 500000)) / 0.9996
    phi = arc / 6378137
    for _ in range(4):
        arc_estimate = (
            phi
            / 2
            * (meridional_radius(np.outer(phi, (nodes + 1) / 2)) * weights).sum(1)
        )
        phi = phi - (arc_estimate - arc) / meridional_radius(phi)
    isometric = np.arctanh(np.sin(phi)) - e * np.arctanh(e * np.sin(phi))
    sin_lat = np.tanh(isometric.real)
    for _ in range(8):
        sin_lat = np.tanh(isometric.real + e * np.arctanh(e * sin_lat))
    return np.column_stack(
        [np.degrees(isometric.imag) - 3, np.degrees(np.arcsin(sin_lat))]
    )


def compute_area_and_moment(parts: list) -> tuple[Fraction, np.ndarray]:
    """Return the exact polygon area, excluding holes, and its first moment."""
    area, moment = 0, 0
    for part in parts:
        for ring_no, ring in enumerate(part):
            exact_ring = np.vectorize(Fraction)(ring)
            cross = (
                exact_ring[:-1, 0] * exact_ring[1:, 1]
                - exact_ring[1:, 0] * exact_ring[:-1, 1]
            )
            sign = np.sign(cross.sum()) * (-1 if ring_no else 1)
            area += sign * cross.sum() / 2
            moment += sign * cross @ (exact_ring[:-1] + exact_ring[1:]) / 6
    return area, moment


def anchor(geom_type: str, parts: list) -> np.ndarray:
    """Return a multipolygon's centroid (NaN for zero area), or the first path's vertex mean otherwise."""
    if geom_type != "MULTIPOLYGON":
        return parts[0][0].mean(axis=0)
    area, moment = compute_area_and_moment(parts)
    return (moment / area).astype(float) if area else np.full(2, np.nan)


def distance_to_shape(points: np.ndarray, parts: list) -> np.ndarray:
    """Return the distance from each point to the geometry's nearest vertex or segment."""
    min_dist = np.full(len(points), np.inf)
    z = (points @ (1, 1j))[:, None]
    for path in (path @ (1, 1j) for part in parts for path in part):
        min_dist = np.minimum(min_dist, np.abs(z - path).min(axis=1))
        segments = np.diff(path)
        local_coords = (z - path[:-1][segments != 0]) / segments[segments != 0]
        projects_onto_segment = (local_coords.real > 0) & (local_coords.real < 1)
        perp_dist = np.abs(local_coords.imag) * np.abs(segments[segments != 0])
        min_dist = np.minimum(
            min_dist, perp_dist.min(axis=1, where=projects_onto_segment, initial=np.inf)
        )
    return min_dist


def _locate_in_ring(points: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Classify each point as inside (-1), on (0) or outside (1) a ring using its winding number."""
    rays = ring @ (1, 1j) - (points @ (1, 1j))[:, None]
    start, end = rays[:, :-1], rays[:, 1:]
    cross = start.real * end.imag - start.imag * end.real
    dot = start.real * end.real + start.imag * end.imag
    windings = np.rint(np.arctan2(cross, dot).sum(axis=1) / (2 * np.pi))
    return np.where(
        ((cross == 0) & (dot <= 0)).any(axis=1), 0, np.where(windings % 2 == 1, -1, 1)
    )


def contains(points: np.ndarray, parts: list) -> np.ndarray:
    """Return a mask of the points strictly inside any of the polygons, excluding holes."""
    inside = [
        np.all(
            [
                _locate_in_ring(points, ring) == (1 if n else -1)
                for n, ring in enumerate(part)
            ],
            axis=0,
        )
        for part in parts
    ]
    return np.any(inside, axis=0)


def bounding_box_mask(points: np.ndarray, targets: np.ndarray, km: float) -> np.ndarray:
    """Return a mask of the targets in the bounding box extending `km` each way from each point."""
    x, y = np.ascontiguousarray(targets.T)
    return np.array(
        [(abs(x - lon) <= km / 85) & (abs(y - lat) <= km / 111) for lon, lat in points]
    )


def compute_masked_medians(values, mask: np.ndarray) -> np.ndarray:
    """Return the median of the finite values each `bounding_box_mask` row selects, or NaN if none."""
    values = np.asarray(values, float)
    groups = (values[row] for row in mask & np.isfinite(values))
    return np.array([np.median(group) if len(group) else np.nan for group in groups])
