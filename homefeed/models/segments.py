"""Market segmentation using k-means over log price, log living area and bedrooms.

MLlib's k-means initialises from a sample that depends on partitioning, so reruns may produce
different segments. This implementation initialises from a deterministic grid summary of the
listings, which is small enough for many restarts. Spark then refines the best result over all
listings.
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import schema
from homefeed.models.features import has_plausible_price

SEGMENT_INPUTS = ("price", "living_area", "bedrooms")

# The grid summary has at most (2 * 6 * 6 + 1) ** 2 cells for each of the 12 bedroom counts.
_CELLS_PER_STDDEV = 6
_MAX_Z_SCORE = 6.0
_NUM_RESTARTS = 12
_CONVERGENCE_TOLERANCE = 0.01
# Round aggregates to mask floating-point differences caused by summation order across tasks.
_DECIMALS = 9


def filter_segmentable(listings: DataFrame) -> DataFrame:
    return listings.filter(
        has_plausible_price()
        & F.col("living_area").between(*schema.LIVING_AREA_RANGE)
        & F.col("bedrooms").between(*schema.BEDROOM_RANGE)
    )


def _unscaled_features() -> list[Column]:
    return [F.log("price"), F.log("living_area"), F.col("bedrooms").cast("double")]


@dataclass(frozen=True)
class Segments:
    """A fitted k-means model of market segments.

    Attributes:
        means: Mean of each feature, used for scaling.
        deviations: Standard deviation of each feature, used for scaling.
        centres: Centroid of each segment, in scaled units.
        steps: Number of iterations over all listings needed to converge.
    """

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]
    steps: int = 0

    @classmethod
    def fit(cls, listings: DataFrame, k: int = 8, seed: int = 42) -> "Segments":
        """Fit up to `k` segments to `filter_segmentable` rows, numbered by ascending mean price."""
        means, stddevs = listings.agg(
            F.array(
                *(
                    F.round(F.avg(feature), _DECIMALS)
                    for feature in _unscaled_features()
                )
            ),
            F.array(
                *(
                    F.round(F.stddev_pop(feature), _DECIMALS)
                    for feature in _unscaled_features()
                )
            ),
        ).first()
        if means[0] is None:
            return cls([0.0] * 3, [0.0] * 3, [[0.0] * 3])
        features = cls(means, stddevs, [])._point()
        limit = F.lit(_MAX_Z_SCORE)
        clipped = (F.greatest(-limit, F.least(limit, feature)) for feature in features)
        cell = [F.round(feature * _CELLS_PER_STDDEV) for feature in clipped]
        _, weights, cell_means = _group_means(listings, F.array(*cell), features)
        centroids = _select_initial_centroids(
            cell_means, weights, k, np.random.default_rng(seed)
        )

        # Each iteration reduces the within-cluster variance, so the loop is guaranteed to converge.
        for iteration in itertools.count(1):
            nearest = cls(means, stddevs, centroids.tolist())._nearest()
            nonempty_ids, _, updated = _group_means(listings, nearest, features)
            previous = centroids[nonempty_ids]
            centroids = updated
            if np.abs(updated - previous).max() < _CONVERGENCE_TOLERANCE:
                sorted_centroids = previous[np.argsort(updated[:, 0], kind="stable")]
                return cls(means, stddevs, sorted_centroids.tolist(), iteration)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        return cls(**spark.read.parquet(path).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        columns = (F.lit(value).alias(name) for name, value in vars(self).items())
        spark.range(1, numPartitions=1).select(*columns).write.parquet(path)

    def assign(self, listings: DataFrame) -> DataFrame:
        return listings.withColumn("segment", self._nearest())

    def _point(self) -> list[Column]:
        return [
            (feature - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(
                _unscaled_features(), self.means, self.deviations, strict=True
            )
        ]

    def _nearest(self) -> Column:
        features = self._point()
        distances = F.array(
            *(
                sum(F.pow(x - c, 2) for x, c in zip(features, centroid, strict=True))
                for centroid in self.centres
            )
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _group_means(
    listings: DataFrame, group_key: Column, features: list[Column]
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the sorted group keys with their row counts and mean feature vectors."""
    mean = F.array(*(F.round(F.avg(feature), _DECIMALS) for feature in features))
    rows = sorted(listings.groupBy(group_key).agg(F.count("*"), mean).collect())
    keys, counts, means = zip(*rows, strict=True)
    return list(keys), np.array(counts, dtype=float), np.array(means)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-inertia centroids from weighted k-means++ restarts on the grid summary."""
    if len(points) <= k:
        return points

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centroids) < k:
            costs = weights * _squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        while True:
            nearest = _squared_distances(points, centroids).argmin(axis=1)
            member_weights = np.eye(k)[nearest].T * weights
            sizes = member_weights.sum(axis=1, keepdims=True)
            updated = np.divide(
                member_weights @ points, sizes, out=centroids.copy(), where=sizes > 0
            )
            if np.allclose(updated, centroids):
                return updated
            centroids = updated

    runs = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=1),
    )
