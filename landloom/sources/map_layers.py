"""Map layers as validated geometries in geographic coordinates (degrees)."""

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.geometry import VERTICES, anchor, parse_geometries, planar_area
from landloom.functions.projection import parts_to_degrees, path_to_degrees
from landloom.functions.values import evaluate_once, parse_number
from landloom.schema import MAP_TABLES
from landloom.session import map_concurrently
from landloom.sources.bus_feeds import bus_stops
from landloom.sources.tables import Tables
from landloom.storage import materialize


@dataclass(frozen=True)
class MapLayers:
    """Map tables of an input folder, parsed lazily so each query parses only the rows it needs."""

    tables: Tables
    _stored: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def parsed_once(cls, tables: Tables) -> "MapLayers":
        """Eagerly parse and materialize all map tables, for jobs that reuse them."""
        parse = cls(tables)._parsed
        materialized_dfs = map_concurrently(
            tables.spark, lambda name: materialize(parse(name)), MAP_TABLES
        )
        return cls(tables, dict(zip(MAP_TABLES, materialized_dfs)))

    def _parsed(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        spec = MAP_TABLES[name]
        return parse_geometries(self.tables.spread(name), spec.kinds, spec.projected)

    def usable(self, name: str) -> DataFrame:
        """Return the rows of a map table that have a valid geometry, in the table's native CRS."""
        return self._parsed(name).filter("problem IS NULL").drop("wkt", "problem")

    def shapes(self, name: str) -> DataFrame:
        """Return the valid rows of a map table, with `kind` and with `parts` in degrees."""
        if not MAP_TABLES[name].projected:
            return self.usable(name)
        projected_df = self.usable(name).withColumnRenamed("parts", "metres")
        return evaluate_once(projected_df, parts=parts_to_degrees("metres")).drop(
            "metres"
        )

    def anchors(self, name: str) -> DataFrame:
        """Reduce each valid geometry of a projected table to a representative `lon` and `lat`."""
        point_expr = path_to_degrees(f"array_compact(array({anchor('kind', 'parts')}))")
        return self.usable(name).selectExpr(
            "* EXCEPT (parts)", f"inline({point_expr}) AS (lon, lat)"
        )

    def bus_stops(self) -> DataFrame:
        """Return the stops from all bus feeds, with `lon` and `lat`."""
        return bus_stops(self.tables["bus_triples"])

    def traffic_sites(self) -> DataFrame:
        """Return the traffic sensors that have a valid geometry, peak hour and peak volume."""
        sites = self.shapes("traffic_sensors").selectExpr(
            "fid",
            f"{parse_number('hp_t')} AS peak_hour",
            f"{parse_number('valor_hp_t')} AS peak_volume",
            "kind",
            "parts",
        )
        return sites.filter("peak_hour IS NOT NULL AND peak_volume IS NOT NULL")

    def postal_shapes(self) -> DataFrame:
        """Return the postal areas that have a valid geometry and a non-zero postal code."""
        return self.shapes("postal_areas").filter("geocodigo != 0")

    def postal_code_areas(self) -> DataFrame:
        """Return the total area (in square degrees) and feature count for each postal code."""
        return (
            self.postal_shapes()
            .selectExpr("geocodigo AS postal_code", f"{planar_area('parts')} AS area")
            .groupBy("postal_code")
            .agg(F.sum("area").alias("postal_area"), F.count("*").alias("features"))
        )

    def _of_all_tables(self, *columns: str) -> DataFrame:
        feature_dfs = [
            self._parsed(name).selectExpr(
                f"'{name}' AS source_table",
                f"{spec.layer_column or repr(name)} AS layer",
                *columns,
            )
            for name, spec in MAP_TABLES.items()
        ]
        return reduce(DataFrame.union, feature_dfs)

    def unusable_features(self) -> DataFrame:
        """Return the invalid geometries from all tables, with their WKT and rejection reason."""
        return self._of_all_tables("fid", "problem AS reason", "wkt").filter(
            "reason IS NOT NULL"
        )

    def report(self) -> DataFrame:
        """Return counts and extent per layer, marking layers with no valid geometry as failed."""
        agg_exprs = [
            "count(*) AS features",
            "count(points) AS usable",
            "coalesce(sum(array_size(points)), 0) AS vertices",
            "min(array_min(points.x)) AS min_x",
            "min(array_min(points.y)) AS min_y",
            "max(array_max(points.x)) AS max_x",
            "max(array_max(points.y)) AS max_y",
            "count(points) = 0 AS failed",
        ]
        features = self._of_all_tables(
            f"if(problem IS NULL, {VERTICES}, NULL) AS points"
        )
        return features.groupBy("source_table", "layer").agg(*map(F.expr, agg_exprs))


def vertices(geometries: DataFrame, *keys: str) -> DataFrame:
    """Explode geometries in degrees into one row per vertex, numbered in WKT order."""
    vertices_expr = """flatten(transform(flatten(parts), (path, path_no) ->
        transform(path, v -> named_struct('path_no', path_no, 'lon', v.x, 'lat', v.y))))"""
    exploded_df = geometries.selectExpr(
        *keys, f"posexplode({vertices_expr}) AS (vertex_no, vertex)"
    )
    return exploded_df.select(*keys, "vertex_no", "vertex.*")
