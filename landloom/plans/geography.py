"""Spatial lookups against the map layers: nearest features, containing areas and amenity counts.

Each lookup builds one index over its selected layers, so it needs a single spatial join regardless
of the number of layers. The `of` methods take distinct rows with id, lon and lat, and return
exactly one row per input row: its id, any `passthrough_cols` and the lookup results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.geometry import edges
from landloom.functions.names import normalize_names
from landloom.functions.values import constant, double, finite_or_null
from landloom.operators.box_counts import SiteIndex
from landloom.operators.containment import PolygonIndex
from landloom.operators.nearest import SEGMENT_COLUMNS, SegmentIndex
from landloom.sources.map_layers import MapLayers
from landloom.storage import collect_bounded

AMENITY_KM = 2
# Maximum squared distance, in square degrees, at which a noise zone applies to a plot.
MAX_NOISE_DIST2 = 0.0016
# Capped because each point-of-interest (POI) layer becomes a column.
MAX_POI_LAYERS = 10_000

# Station layers in tie-breaking order, highest priority first.
STATION_LAYERS = ("metro_entrances", "rail_stations")
# Company names that identify stores of the retail brand and its home line.
BRANDS = {"brand": "ZUNDRA ESPAÑA", "brand_home": "ZUNDRA HOME ESPAÑA"}
ROADS = ("inner_ring", "outer_ring", "avenue")

# Default labels for plots outside every zone of a layer.
NO_NOISE_ZONE = "ruido_No_Registrado"
ZONE_COLUMNS = {
    "metropolitan": ("metro_zone", "no_registrada"),
    "education": ("education_zone", "No Educativa"),
    "air": ("air_zone", "No_Registrada"),
}


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _as_points(features: DataFrame, layer: str, *attributes: str) -> DataFrame:
    endpoints = ("lon AS x1", "lat AS y1", "lon AS x2", "lat AS y2")
    return features.selectExpr(f"{layer} AS layer", *attributes, *endpoints)


def _as_lines(shapes: DataFrame, layer: str, *attributes: str) -> DataFrame:
    segments = f"inline(flatten(transform(flatten(parts), path -> {edges('path')})))"
    return shapes.selectExpr(f"{layer} AS layer", *attributes, segments)


def _bus_stop_segments(layers: MapLayers) -> DataFrame:
    return _as_points(layers.bus_stops(), "'bus'", "0L AS fid")


def _station_segments(layers: MapLayers) -> DataFrame:
    stations = layers.anchors("pois").filter(f"layer IN {STATION_LAYERS}")
    priority = f"array_position(array{STATION_LAYERS}, layer) AS priority"
    return _as_points(stations, "'transit'", priority, "fid", "layer AS label")


def _store_segments(layers: MapLayers) -> DataFrame:
    brand_exprs = (
        f"if(contains(etiqueta, '{name}'), '{brand}', NULL)"
        for brand, name in BRANDS.items()
    )
    brand_filter = " OR ".join(
        f"contains(etiqueta, '{name}')" for name in BRANDS.values()
    )
    stores = layers.anchors("pois").filter(f"layer = 'businesses' AND ({brand_filter})")
    stores = stores.selectExpr(
        "*", f"explode(array_compact(array({', '.join(brand_exprs)}))) AS brand"
    )
    return _as_points(stores, "brand", "fid")


def _noise_zone_segments(layers: MapLayers) -> DataFrame:
    zones = layers.anchors("zones").filter("layer = 'noise'")
    return _as_points(zones, "layer", "fid", "zone_label AS label")


def _sensor_segments(layers: MapLayers) -> DataFrame:
    return _as_lines(
        layers.traffic_sites(), "'traffic'", "fid", "peak_hour", "peak_volume"
    )


def _contour_segments(layers: MapLayers) -> DataFrame:
    return _as_lines(
        layers.shapes("contours"),
        "'contour'",
        "fid",
        f"{finite_or_null('nm_cota')} height",
    )


def _main_road_segments(layers: MapLayers) -> DataFrame:
    roads = layers.shapes("roads").filter(f"road IN {ROADS}")
    first_per_road = roads.groupBy("road").agg(F.expr("min_by(parts, fid) AS parts"))
    return _as_lines(first_per_road, "road", "0L AS fid")


def _dist2(layer: str) -> str:
    return f"nearest['{layer}'].dist2"


def _nearest_attribute(layer: str, name: str) -> str:
    return f"nearest['{layer}'].feature.{name}"


@dataclass(frozen=True)
class NearestFeatureSpec:
    """The segment source and output column expressions for a nearest-feature lookup."""

    segments: Callable[[MapLayers], DataFrame]
    columns: dict[str, str]


_IS_NOISY = f"{_dist2('noise')} <= {double(MAX_NOISE_DIST2)}"

NEAREST_FEATURE_SPECS = {
    "bus": NearestFeatureSpec(
        _bus_stop_segments,
        {"bus_dist2": _dist2("bus"), "bus_dist": f"sqrt({_dist2('bus')})"},
    ),
    "transit": NearestFeatureSpec(
        _station_segments,
        {
            "station_fid": _nearest_attribute("transit", "fid"),
            "station_layer": _nearest_attribute("transit", "label"),
            "transit_dist2": _dist2("transit"),
        },
    ),
    "brands": NearestFeatureSpec(
        _store_segments, {f"{brand}_dist2": _dist2(brand) for brand in BRANDS}
    ),
    "noise": NearestFeatureSpec(
        _noise_zone_segments,
        {
            "noise": f"if({_IS_NOISY}, {_nearest_attribute('noise', 'label')}, '{NO_NOISE_ZONE}')",
            "noise_dist2": _dist2("noise"),
        },
    ),
    "traffic": NearestFeatureSpec(
        _sensor_segments,
        {
            "sensor_fid": _nearest_attribute("traffic", "fid"),
            "peak_hour": _nearest_attribute("traffic", "peak_hour"),
            "peak_volume": _nearest_attribute("traffic", "peak_volume"),
            "traffic_dist": f"sqrt({_dist2('traffic')})",
        },
    ),
    "altitude": NearestFeatureSpec(
        _contour_segments, {"altitude": _nearest_attribute("contour", "height")}
    ),
    "roads": NearestFeatureSpec(
        _main_road_segments, {f"{road}_dist": f"sqrt({_dist2(road)})" for road in ROADS}
    ),
}


def _select_positions(points: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return points.selectExpr(*dict.fromkeys(["id", *passthrough_cols, "lon", "lat"]))


def _select_output_columns(
    df: DataFrame, passthrough_cols: Sequence[str], columns: dict[str, str]
) -> DataFrame:
    return df.selectExpr(
        "id", *passthrough_cols, *[f"{sql} AS {name}" for name, sql in columns.items()]
    )


class NearestFeatures:
    """Nearest-feature lookup for the selected specs, with no distance limit."""

    def __init__(
        self,
        layers: MapLayers,
        spec_names: Sequence[str] = tuple(NEAREST_FEATURE_SPECS),
    ):
        specs = [NEAREST_FEATURE_SPECS[name] for name in spec_names]
        self._columns = {
            name: sql for spec in specs for name, sql in spec.columns.items()
        }
        segments = _union_by_name([spec.segments(layers) for spec in specs])
        tie_breakers = [
            name for name in ("priority", "fid") if name in segments.columns
        ]
        attributes = [
            name
            for name in segments.columns
            if name not in ("layer", *SEGMENT_COLUMNS, *tie_breakers)
        ]
        feature = f"struct({', '.join(tie_breakers + attributes)}) AS feature"
        self._index = SegmentIndex(
            segments.selectExpr("layer", *SEGMENT_COLUMNS, feature)
        )

    def of(self, points: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the output columns of the selected specs for each point."""
        return _select_output_columns(
            self._index.nearest(_select_positions(points, passthrough_cols)),
            passthrough_cols,
            self._columns,
        )


def nearest_pois(
    points: DataFrame, anchors: DataFrame, layer: str = "layer"
) -> DataFrame:
    """Return each geolocated point's nearest POI per layer as id, layer, poi_fid and poi_dist2."""
    index = SegmentIndex(_as_points(anchors, layer, "fid AS feature"))
    matches = index.nearest(_select_positions(points, ())).selectExpr(
        "id", "explode(nearest) (layer, hit)"
    )
    return matches.selectExpr(
        "id", "layer", "hit.feature AS poi_fid", "hit.dist2 AS poi_dist2"
    )


class ContainingAreas:
    """Point-in-polygon lookup for zones and 'postal' areas. Overlaps resolve to the highest fid."""

    def __init__(self, layers: MapLayers, names: Sequence[str]):
        zones = [name for name in names if name != "postal"]
        areas = []
        self._last = {
            n: f"max(struct(fid, label)) FILTER (WHERE layer = '{n}')" for n in names
        }
        self._columns = {}
        if zones:
            zone_shapes = layers.shapes("zones").filter(
                f"layer IN ({', '.join(map(repr, zones))})"
            )
            areas.append(
                zone_shapes.selectExpr("layer", "parts", "fid", "zone_label AS label")
            )
        for zone in zones:
            column, default = ZONE_COLUMNS[zone]
            self._columns[column] = f"if({zone} IS NULL, '{default}', {zone}.label)"
        if "postal" in names:
            postal_exprs = (
                "'postal' AS layer",
                "parts",
                "fid",
                "string(geocodigo) AS label",
            )
            areas.append(layers.postal_shapes().selectExpr(*postal_exprs))
            self._last["hits"] = (
                "collect_set(struct(fid, copies)) FILTER (WHERE layer = 'postal')"
            )
            self._columns |= {
                "postal_code": "bigint(postal.label)",
                "area_fid": "postal.fid",
                "matches": "aggregate(hits.copies, 0L, (a, b) -> a + b)",
            }
        self._index = PolygonIndex(_deduplicate_areas(_union_by_name(areas)))

    def of(self, points: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return a label per zone layer, plus postal_code, area_fid and matches for 'postal'."""
        matches = self._index.summarize(
            _select_positions(points, passthrough_cols), self._last
        )
        return _select_output_columns(matches, passthrough_cols, self._columns)


def _deduplicate_areas(areas: DataFrame) -> DataFrame:
    """Deduplicate areas by layer and geometry to reduce join work, keeping the highest fid."""
    agg_exprs = (
        "first(parts) parts",
        "max(fid) fid",
        "max_by(label, fid) label",
        "count(*) copies",
    )
    shapes = areas.selectExpr(
        "*", "struct(xxhash64(parts), hash(parts)) AS fingerprint"
    )
    return (
        shapes.groupBy("layer", "fingerprint")
        .agg(*map(F.expr, agg_exprs))
        .drop("fingerprint")
    )


def poi_columns(anchors: DataFrame) -> dict[str, str]:
    """Map each layer in `anchors` to its count column name, sorted by layer name."""
    layers = collect_bounded(
        anchors.select("layer").distinct(), MAX_POI_LAYERS, "layers"
    )
    return normalize_names([row.layer for row in layers], prefix="count_")


class AmenityCounts:
    """Count the bus stops and POIs in the bounding box around each point."""

    def __init__(
        self,
        stops: DataFrame | None = None,
        anchors: DataFrame | None = None,
        columns: dict[str, str] | None = None,
    ):
        """Index `stops`, `anchors` or both. Layers in `columns` also get individual counts."""
        self.columns, targets = columns or {}, []
        # Layer indices: 0 for bus stops, 1 for layers not in `columns`, and 2 onwards for the rest.
        if stops is not None:
            targets.append(stops.selectExpr("0L AS layer", "lon", "lat"))
        if anchors is not None:
            layer_position = F.array_position(
                constant(list(self.columns), "array<string>"), F.col("layer")
            )
            targets.append(
                anchors.select((layer_position + 1).alias("layer"), "lon", "lat")
            )
        self._index = SiteIndex(_union_by_name(targets), len(self.columns) + 2)

    def of(self, points: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return bus_stops, poi_total and per-layer counts, with 0 when nothing is in range."""
        columns = {
            "bus_stops": "counts[0]",
            "poi_total": "aggregate(counts, -counts[0], (a, b) -> a + b)",
            **{
                name: f"counts[{index}]"
                for index, name in enumerate(self.columns.values(), 2)
            },
        }
        return _select_output_columns(
            self._index.count_near(
                _select_positions(points, passthrough_cols), AMENITY_KM
            ),
            passthrough_cols,
            columns,
        )

    def added_to(
        self, df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add the count columns to another lookup's output, avoiding a join on id.

        Apply `materialize_fn` first if `df` would otherwise be computed more than once.
        """
        passthrough_cols = [name for name in df.columns if name != "id"]
        return self.of(
            df if self._index.reads_once else materialize_fn(df), *passthrough_cols
        )

    def with_layer_arrays(self, counts_df: DataFrame) -> DataFrame:
        """Add parallel `layers` and `counts` arrays built from the per-layer count columns."""
        counts_expr = f"cast(array({', '.join(self.columns.values())}) AS array<bigint>) AS counts"
        layers = constant(list(self.columns), "array<string>")
        return counts_df.selectExpr("*", counts_expr).withColumn("layers", layers)
