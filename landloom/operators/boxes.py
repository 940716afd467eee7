"""Bounding boxes around points, and the map tiles used to partition them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from landloom.functions.values import HAS_COORDINATES, double, drop_missing_coordinates

# Kilometres per degree at the register's latitude.
KM_PER_DEGREE = {"lon": 85, "lat": 111}

TILE_KM = 20
TILE_KEY = ["tile_lon", "tile_lat"]
BOUND_COLUMNS = ["west", "east", "south", "north"]

# Coordinates beyond this many degrees are clamped to the outermost tiles. Points without
# coordinates get a sentinel tile outside that range.
_MAX_COORDINATE = 1e6
_NO_TILE = 2**62
# Shifting a double by this fraction of its magnitude gives the adjacent double (Rump et al., 2009).
_ULP_FACTOR = 2.0**-53 * (1 + 2.0**-52)


@dataclass(frozen=True)
class Box:
    """A bounding box extending `km` from its centre along both axes, with inclusive bounds."""

    km: float

    def reach(self, axis: str) -> float:
        """Return the box's half-width along an axis, in degrees."""
        return self.km / KM_PER_DEGREE[axis]

    def _tile(self, axis: str, offset: float = 0.0) -> str:
        tile_size = max(TILE_KM, 2 * self.km) / KM_PER_DEGREE[axis]
        clamped = f"least(greatest({axis} + {double(offset)}, -{_MAX_COORDINATE}D), {_MAX_COORDINATE}D)"
        return f"floor({clamped} / {double(tile_size)})"

    def _side(self, axis: str, direction: int) -> str:
        """Build SQL for the outermost double inside the box; a plain sum may round just outside."""
        half_width = self.reach(axis)
        bound = f"({axis} + {double(direction * half_width)})"
        inner_bound = f"{bound} - {double(direction * _ULP_FACTOR)} * abs({bound})"
        return (
            f"if(abs({bound} - {axis}) > {double(half_width)}, {inner_bound}, {bound})"
        )

    def around(self, points: DataFrame) -> DataFrame:
        """Add each point's tile key and box bounds. Bounds are null if coordinates are missing."""
        bounds = [
            self._side(axis, direction)
            for axis in KM_PER_DEGREE
            for direction in (-1, 1)
        ]
        tiles = map(self._tile, KM_PER_DEGREE)
        return points.selectExpr(
            "*",
            *[
                f"if({HAS_COORDINATES}, {tile}, {_NO_TILE}) AS {name}"
                for tile, name in zip(tiles, TILE_KEY)
            ],
            *[
                f"if({HAS_COORDINATES}, {bound}, NULL) AS {name}"
                for bound, name in zip(bounds, BOUND_COLUMNS)
            ],
        )

    def spread(self, targets: DataFrame, *columns: str) -> DataFrame:
        """Replicate each target, as x and y, to the few tiles whose boxes could contain it.

        Targets without coordinates are dropped.
        """
        targets = drop_missing_coordinates(targets)
        for axis in KM_PER_DEGREE:
            margin = self.reach(axis) + 1e-9
            tiles = f"sequence({self._tile(axis, -margin)}, {self._tile(axis, margin)})"
            targets = targets.selectExpr("*", f"explode({tiles}) AS tile_{axis}")
        return targets.selectExpr(*TILE_KEY, "lon AS x", "lat AS y", *columns)
