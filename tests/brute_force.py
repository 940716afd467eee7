"""In-memory reference implementations of the queries, using brute-force pairwise comparison."""

from functools import cache

import duckdb
import numpy as np
import pandas as pd

from landloom.queries.sql import statement
from landloom.schema import (
    CENSUS_VALUE_COLUMNS,
    MARITAL_SHARE_COLUMNS,
    SHAPE_COLUMNS,
    TABLE_SCHEMAS,
)
from tests import plain_geometry as geometry

MAP_TABLES = {
    "pois": ("POINT POLYGON MULTIPOLYGON", True),
    "zones": ("POLYGON MULTIPOLYGON", True),
    "postal_areas": ("POLYGON MULTIPOLYGON", False),
    "contours": ("LINESTRING MULTILINESTRING", True),
    "roads": ("LINESTRING MULTILINESTRING", False),
    "traffic_sensors": ("POINT LINESTRING MULTILINESTRING", False),
}
ZONES = {
    "metropolitan": ("metro_zone", "no_registrada"),
    "education": ("education_zone", "No Educativa"),
    "air": ("air_zone", "No_Registrada"),
}


def places(df: pd.DataFrame) -> np.ndarray:
    """Return the (lon, lat) coordinates as a NumPy array."""
    return df[["lon", "lat"]].to_numpy(float)


def compute_principal_components(
    train: pd.DataFrame, samples: pd.DataFrame
) -> pd.DataFrame:
    """Project `samples` onto the first three principal components of `train`."""
    train, samples = (
        (df - train.mean()).fillna(0).to_numpy() for df in (train, samples)
    )
    axes = np.linalg.eigh(np.cov(train.T)).eigenvectors[:, :-4:-1]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
    return pd.DataFrame(samples @ axes, columns=["pca1", "pca2", "pca3"])


class Expected:
    """Expected results for one input folder. `dataset` is either 'train' or 'test'."""

    def __init__(self, folder: str):
        self.database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self.database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    def table(self, name: str) -> pd.DataFrame:
        return self.database.table(name).to_arrow_table().to_pandas()

    @cache
    def sql(self, name: str) -> pd.DataFrame:
        return self.database.sql(statement(name)).to_arrow_table().to_pandas()

    @cache
    def plots(self, dataset: str = "train") -> pd.DataFrame:
        plots = self.sql("graded_plots")
        return plots[plots.dataset == dataset].sort_values("id", ignore_index=True)

    def per_plot(self, dataset: str = "train", **columns) -> pd.DataFrame:
        return self.plots(dataset)[["id"]].assign(**columns)

    @cache
    def shapes(self, name: str, converted: bool = True) -> pd.DataFrame:
        geometry_types, is_projected = MAP_TABLES[name]
        df = self.table(name).sort_values("fid")
        df["shape"] = [
            geometry.parse_wkt(wkt, geometry_types, is_projected) for wkt in df.wkt
        ]
        df = df.dropna(subset="shape").reset_index(drop=True)
        convert = geometry.to_degrees if is_projected and converted else np.asarray
        parts = [
            [list(map(convert, part)) for part in parts] for _, parts in df["shape"]
        ]
        return df.assign(kind=df["shape"].str[0], parts=pd.Series(parts, dtype=object))

    @cache
    def anchors(self, name: str = "pois") -> pd.DataFrame:
        df = self.shapes(name, converted=False)
        projected_coords = np.array([geometry.anchor(*shape) for shape in df["shape"]])
        has_anchor = ~np.isnan(projected_coords[:, 0])
        lon, lat = geometry.to_degrees(projected_coords[has_anchor]).T
        return df[has_anchor].assign(lon=lon, lat=lat).reset_index(drop=True)

    def nearest(self, features: pd.DataFrame, dataset: str = "train") -> pd.DataFrame:
        """Return each plot's nearest feature and its distance `dist`, breaking ties by row order.

        Distances are measured to lon/lat if present, otherwise to the feature's geometry.
        """
        points = places(self.plots(dataset))
        if "lon" in features:
            distances = np.linalg.norm(points[:, None] - places(features), axis=2)
        else:
            distances = np.array(
                [geometry.distance_to_shape(points, p) for p in features.parts]
            ).T
        distances = np.column_stack([distances, np.full(len(points), np.inf)])
        min_distances = distances.min(axis=1)
        nearest_indices = np.where(
            np.isfinite(min_distances), distances.argmin(axis=1), -1
        )
        matches = (
            features.reset_index(drop=True)
            .reindex(nearest_indices)
            .reset_index(drop=True)
        )
        return matches.assign(
            dist=np.where(nearest_indices >= 0, min_distances, np.nan)
        )

    @cache
    def transit(self, dataset: str = "train") -> pd.DataFrame:
        stations = self.anchors().query("layer in ('metro_entrances', 'rail_stations')")
        matches = self.nearest(stations.sort_values(["layer", "fid"]), dataset)
        return self.per_plot(
            dataset,
            station_fid=matches.fid,
            station_layer=matches.layer,
            transit_dist2=matches.dist**2,
        )

    def stores(self, dataset: str = "train") -> pd.DataFrame:
        businesses = (
            self.anchors().query("layer == 'businesses'").dropna(subset="etiqueta")
        )
        brand_dist2, brand_home_dist2 = (
            self.nearest(
                businesses[businesses.etiqueta.str.contains(name)], dataset
            ).dist
            ** 2
            for name in ("ZUNDRA ESPAÑA", "ZUNDRA HOME ESPAÑA")
        )
        return self.per_plot(
            dataset, brand_dist2=brand_dist2, brand_home_dist2=brand_home_dist2
        )

    def noise(self, dataset: str = "train") -> pd.DataFrame:
        matches = self.nearest(self.anchors("zones").query("layer == 'noise'"), dataset)
        noise_level = matches.zone_label.where(
            matches.dist**2 <= 0.0016, "ruido_No_Registrado"
        )
        return self.per_plot(dataset, noise=noise_level, noise_dist2=matches.dist**2)

    def sites(self) -> pd.DataFrame:
        sensors = self.shapes("traffic_sensors")
        hour = sensors.hp_t.map(geometry.number)
        volume = sensors.valor_hp_t.map(geometry.number)
        return sensors.assign(peak_hour=hour, peak_volume=volume)[
            hour.notna() & volume.notna()
        ]

    @cache
    def traffic(self, dataset: str = "train") -> pd.DataFrame:
        matches = self.nearest(self.sites(), dataset)
        readings = matches[["peak_hour", "peak_volume"]]
        return self.per_plot(
            dataset, sensor_fid=matches.fid, **readings, traffic_dist=matches.dist
        )

    @cache
    def altitudes(self, dataset: str = "train") -> pd.DataFrame:
        altitude = self.nearest(self.shapes("contours"), dataset).nm_cota
        return self.per_plot(dataset, altitude=altitude.where(np.isfinite(altitude)))

    def roads(self, dataset: str = "train") -> pd.DataFrame:
        roads = self.shapes("roads")
        distances = {
            f"{name}_dist": self.nearest(roads[roads.road == name][:1], dataset).dist
            for name in ("inner_ring", "outer_ring", "avenue")
        }
        return self.per_plot(dataset, **distances)

    @cache
    def zones(self, dataset: str = "train") -> pd.DataFrame:
        labels = self.per_plot(dataset, **dict(ZONES.values()))
        points = places(self.plots(dataset))
        for zone in self.shapes("zones").itertuples():
            if zone.layer in ZONES:
                column, _ = ZONES[zone.layer]
                labels.loc[geometry.contains(points, zone.parts), column] = (
                    zone.zone_label
                )
        return labels

    def coded_areas(self) -> pd.DataFrame:
        return (
            self.shapes("postal_areas")
            .dropna(subset="geocodigo")
            .query("geocodigo != 0")
        )

    def codes_at(self, points: np.ndarray) -> pd.DataFrame:
        result = pd.DataFrame(
            {"postal_code": np.nan, "area_fid": np.nan}, range(len(points))
        )
        result["matches"] = 0
        for area in self.coded_areas().itertuples():
            is_inside = geometry.contains(points, area.parts)
            result.loc[is_inside, ["postal_code", "area_fid"]] = (
                area.geocodigo,
                area.fid,
            )
            result["matches"] += is_inside
        return result

    @cache
    def postal_codes(self, dataset: str = "train") -> pd.DataFrame:
        return self.per_plot(dataset, **self.codes_at(places(self.plots(dataset))))

    @cache
    def postal_areas(self) -> pd.DataFrame:
        areas = self.coded_areas()
        sizes = areas.parts.map(
            lambda parts: float(geometry.compute_area_and_moment(parts)[0])
        )
        sizes_by_code = sizes.groupby(areas.geocodigo.rename("postal_code"))
        return sizes_by_code.agg(postal_area="sum", features="size")

    def poi_counts_by_code(self) -> pd.DataFrame:
        pois = self.anchors().assign(
            postal_code=self.codes_at(places(self.anchors())).postal_code
        )
        return (
            pois.groupby(["postal_code", "layer"]).size().reset_index(name="poi_count")
        )

    def census_attributes(self, dataset: str = "train") -> pd.DataFrame:
        census = self.sql("load_census").set_index("codigo_postal")[
            list(CENSUS_VALUE_COLUMNS)
        ]
        raw_code = self.postal_codes(dataset).postal_code
        code = raw_code.replace(28907, 28903)
        area = raw_code.map(self.postal_areas().postal_area)
        attributes = census.reindex(code).reset_index(drop=True)
        share_columns = list(MARITAL_SHARE_COLUMNS)
        if 28522 in census.index:
            attributes.loc[code == 28524, share_columns] = census.loc[
                28522, share_columns
            ].to_numpy()
        density = attributes.poblacion_cp / area.replace(0, np.nan)
        return self.per_plot(
            dataset,
            postal_code=code,
            postal_area=area,
            **attributes,
            population_density=density,
        )

    def poi_counts(self, dataset: str = "train") -> pd.DataFrame:
        """Count nearby POIs, returning one row per plot and one column per layer."""
        nearby_mask = geometry.bounding_box_mask(
            places(self.plots(dataset)), places(self.anchors()), 2
        )
        return pd.DataFrame(nearby_mask.T).groupby(self.anchors().layer).sum().T

    @cache
    def residuals(self, dataset: str = "train") -> pd.DataFrame:
        plots, train_plots = (
            self.plots(d).merge(self.transit(d), on="id") for d in (dataset, "train")
        )
        nearby_mask = geometry.bounding_box_mask(places(plots), places(train_plots), 7)
        columns = ["contructionyear", *SHAPE_COLUMNS, "transit_dist2"]
        residuals = self.per_plot(dataset, neighbours=nearby_mask.sum(axis=1))
        for name, column in zip(["year", *SHAPE_COLUMNS, "transit"], columns):
            medians = geometry.compute_masked_medians(train_plots[column], nearby_mask)
            residuals[f"{name}_residual"] = (plots[column] - medians).fillna(0)
        return residuals

    @cache
    def enriched(self, dataset: str = "train") -> pd.DataFrame:
        """Return all geographic features that do not depend on clustering."""
        stops = self.sql("load_bus_stops")
        features = self.per_plot(
            dataset,
            bus_stops=geometry.bounding_box_mask(
                places(self.plots(dataset)), places(stops), 2
            ).sum(axis=1),
            poi_total=self.poi_counts(dataset).sum(axis=1),
            bus_dist2=self.nearest(stops, dataset).dist ** 2,
        )
        for compute_features in (
            self.traffic,
            self.transit,
            self.noise,
            self.census_attributes,
        ):
            features = features.merge(compute_features(dataset), on="id")
        for compute_features in (self.zones, self.altitudes, self.roads, self.stores):
            features = features.merge(compute_features(dataset), on="id")
        return features
