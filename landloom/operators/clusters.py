"""Location clusters: k-means over standardized latitude and longitude."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import (
    HAS_COORDINATES,
    constant,
    drop_missing_coordinates,
)
from landloom.operators.statistics import Statistics
from landloom.storage import Folder, materialize

CLUSTER_COLUMNS = [
    "lat_z",
    "lon_z",
    "cluster_no",
    "centre_lat_z",
    "centre_lon_z",
    "centroid_dist",
]

# Convergence threshold: maximum distance from a centre to its cluster mean, in standard deviations.
TOLERANCE = 0.015
# Outlying placeholder coordinates use up the first k-means|| initialization steps, so run extra ones.
SEEDING_ROUNDS = 4
POSITIONS_PER_TASK = 10_000


@dataclass(frozen=True)
class LocationClusters:
    """Fitted coordinate scaling statistics and cluster centres as (lat_z, lon_z)."""

    scaling: Statistics
    centres: list[list[float]]

    @classmethod
    def fit(
        cls,
        plots: DataFrame,
        num_clusters: int = 100,
        max_iterations: int = 1000,
        seed: int = 42,
    ) -> "LocationClusters":
        """Fit k-means on the plots that have coordinates.

        If there are at most `num_clusters` distinct positions, each one becomes a centre.
        """
        plots = drop_missing_coordinates(plots).select("lat", "lon")
        scaling = Statistics.fit(plots, plots.columns)
        positions = materialize(
            scaling.standardize(plots).groupBy("lat", "lon").count()
        )
        num_positions = positions.count()
        if num_positions <= num_clusters:
            return cls(
                scaling, sorted([row.lat, row.lon] for row in positions.collect())
            )

        # Round the keys so that floating-point noise in the mean cannot change the partitioning.
        partition_keys = F.round("lat", 6), F.round("lon", 6)
        parallelism = plots.sparkSession.sparkContext.defaultParallelism
        weighted_df = (
            positions.repartition(
                min(parallelism, 1 + num_positions // POSITIONS_PER_TASK),
                *partition_keys,
            )
            .sortWithinPartitions("lat", "lon")
            .select(array_to_vector(F.array("lat", "lon")).alias("features"), "count")
        )
        model = KMeans(
            k=num_clusters,
            maxIter=max_iterations,
            tol=TOLERANCE / 2,
            initSteps=SEEDING_ROUNDS,
            weightCol="count",
            seed=seed,
        ).fit(weighted_df)
        fitted = cls(
            scaling, sorted(centre.tolist() for centre in model.clusterCenters())
        )
        # Iterate until the centres converge to their cluster means; usually they already have.
        for _ in range(max_iterations - model.summary.numIter):
            means = fitted._member_means(plots)
            if max(map(math.dist, means, fitted.centres)) <= TOLERANCE:
                break
            fitted = cls(scaling, means)
        return fitted

    def _member_means(self, plots: DataFrame) -> list[list[float]]:
        means_df = (
            self.assign(plots).groupBy("cluster_no").agg(F.avg("lat_z"), F.avg("lon_z"))
        )
        means = {cluster_no: mean for cluster_no, *mean in means_df.collect()}
        return [
            means.get(cluster_no, centre)
            for cluster_no, centre in enumerate(self.centres)
        ]

    def assign(self, points: DataFrame) -> DataFrame:
        """Assign each point to its nearest centre, breaking ties by lowest cluster number.

        All added columns are null for points without coordinates.
        """
        scaled_exprs = [
            f"if({HAS_COORDINATES}, {summary.standardized(axis)}, NULL) AS {axis}_z"
            for axis, summary in self.scaling.items()
        ]
        df = points.selectExpr("*", *scaled_exprs)
        df = df.withColumn(
            "cluster_no", _nearest_centre(self.centres)("lat_z", "lon_z")
        )
        centre = F.get(
            constant(self.centres, "array<array<double>>"), F.col("cluster_no")
        )
        return df.withColumn("_centre", centre).selectExpr(
            "* EXCEPT (_centre)",
            "_centre[0] AS centre_lat_z",
            "_centre[1] AS centre_lon_z",
            "hypot(lat_z - _centre[0], lon_z - _centre[1]) AS centroid_dist",
        )

    def save(self, folder: Folder) -> None:
        """Save the scaling statistics and centres for use on new plots."""
        self.scaling.save(folder, "position_scaling")
        folder.write_document("cluster_centres", self.centres)

    @classmethod
    def load(cls, folder: Folder) -> "LocationClusters":
        """Load saved clusters."""
        centres = folder.read_document("cluster_centres")
        return cls(Statistics.load(folder, "position_scaling"), centres)


def _nearest_centre(centres: list[list[float]]):
    """Build an Arrow UDF that maps standardized coordinates to the index of the nearest centre.

    Ties go to the lowest index.
    """

    @F.arrow_udf("int")
    def nearest_centre(lat_z: pa.Array, lon_z: pa.Array) -> pa.Array:
        lats, lons = (axis.to_numpy(zero_copy_only=False) for axis in (lat_z, lon_z))
        nearest_idx = np.zeros(len(lats), np.int32)
        min_dist2 = np.full(len(lats), np.inf)
        for cluster_no, (centre_lat, centre_lon) in enumerate(centres):
            dist2 = (lats - centre_lat) ** 2 + (lons - centre_lon) ** 2
            np.putmask(nearest_idx, dist2 < min_dist2, cluster_no)
            np.minimum(min_dist2, dist2, out=min_dist2)
        return pa.array(nearest_idx, mask=np.isnan(lats))

    return nearest_centre
