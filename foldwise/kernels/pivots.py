"""Pivot-based partitioning of high-dimensional vectors, with bounds that hold in any dimension (Lu et al., 2012).

A k-d tree box is bounded along only a few axes, so it prunes poorly when dozens of axes contribute to a distance.
Here each point is assigned to its nearest pivot, and two lower bounds let a query prune another pivot's points: the
distance to that pivot minus its radius (triangle inequality), and the distance to the hyperplane halfway between
that pivot and the query's own. Neighbouring pivots are grouped into partitions of roughly equal size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from foldwise.kernels.distances import Euclidean, Metric
from foldwise.kernels.regions import Regions

PIVOTS_PER_PART = 8
MAX_PIVOTS = 512
# Pivots are chosen by a few k-means iterations on a sample of this many points per pivot.
POINTS_PER_PIVOT = 32
K_MEANS_ITERATIONS = 3
# Upper bound on the rounding error of squared distances computed by matrix products, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-10
_CHUNK_ROWS = 1024


@dataclass(frozen=True)
class Pivots:
    """An alternative to ``Regions``. Each centre has a partition id in ``parts`` (sorted) and a radius in ``radii``."""

    metric: Metric
    origin: np.ndarray
    centres: np.ndarray
    parts: np.ndarray
    radii: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, metric: Metric) -> "Pivots":
        """Fit pivots for ``2 ** depth`` partitions. Radii cover ``points``; if those are a sample, see ``radii_of``."""
        if metric is not Euclidean or not np.isfinite(points).all():
            raise ValueError(
                "pivots need the Euclidean distance, and features that hold only finite numbers"
            )
        num_pivots = min(PIVOTS_PER_PART << depth, MAX_PIVOTS) if depth else 1
        sample = points[:: max(1, len(points) // (num_pivots * POINTS_PER_PIVOT))]
        origin = np.median(sample, axis=0)
        centres, labels = _k_means(sample - origin, num_pivots)
        partition_ids = Regions.fit(centres[labels], depth, metric).locate(centres)
        order = np.argsort(partition_ids, kind="stable")
        unbounded = cls(
            metric,
            origin,
            centres[order],
            partition_ids[order],
            np.full(len(centres), np.inf),
        )
        return replace(unbounded, radii=unbounded.radii_of(points))

    def radii_of(self, points: np.ndarray) -> np.ndarray:
        """Return each pivot's distance to its farthest point. Ties within rounding error count for every tied pivot."""
        squared_radii = np.zeros(len(self.centres))
        for lower, upper in self._squares(points):
            may_be_nearest = ~(lower > upper.min(axis=1, keepdims=True))
            squared_radii = np.maximum(
                squared_radii, upper.max(axis=0, where=may_be_nearest, initial=0)
            )
        return np.sqrt(squared_radii)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the partition id of each point."""
        return self.parts[_nearest(points - self.origin, self.centres)]

    def margins(self, points: np.ndarray, point_partitions: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance from each point to any point outside its given partition."""
        partition_ids, bounds = self._bounds(points)
        nearest = bounds.min(
            axis=1,
            where=partition_ids != point_partitions[:, None],
            initial=np.finfo(np.float32).max,
        )
        return 2 * nearest - self.metric.widen(nearest, points - self.origin)

    def touched(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, partition id) pairs for partitions that may overlap each point's squared radius."""
        partition_ids, bounds = self._bounds(points)
        rows, columns = np.nonzero(
            ~(bounds > self.metric.widen(radius, points - self.origin)[:, None])
        )
        return rows, partition_ids[columns]

    @np.errstate(all="ignore")
    def _bounds(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of partitions with pivots, and a squared-distance lower bound per point and partition."""
        (partition_ids, starts), bounds = np.unique(self.parts, return_index=True), []
        for lower, upper in self._squares(points):
            ball_bound = np.sqrt(np.maximum(lower, 0)) - self.radii
            plane_bound = (lower - upper.min(axis=1, keepdims=True)) / (
                2 * self._spacings[upper.argmin(axis=1)]
            )
            bounds.append(
                np.minimum.reduceat(
                    np.fmax(np.fmax(ball_bound, plane_bound), 0), starts, axis=1
                )
            )
        return partition_ids, np.square(np.concatenate(bounds))

    @cached_property
    def _spacings(self) -> np.ndarray:
        return np.sqrt(_squared_distance_bounds(self.centres, self.centres)[1])

    def _squares(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            _squared_distance_bounds(chunk - self.origin, self.centres)
            for chunk in _split_into_chunks(points)
        )


def _squared_distance_bounds(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the squared distance of each (point, centre) pair."""
    squared_norms = np.vecdot(points, points)[:, None] + np.vecdot(centres, centres)
    squared_dists = squared_norms - 2 * points @ centres.T
    return (
        squared_dists - ROUNDING_TOLERANCE * squared_norms,
        squared_dists + ROUNDING_TOLERANCE * squared_norms,
    )


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = np.vecdot(centres, centres) / 2
    return np.concatenate(
        [
            (half_sq_norms - chunk @ centres.T).argmin(axis=1)
            for chunk in _split_into_chunks(points)
        ]
    )


def _split_into_chunks(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))


def _k_means(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``k`` cluster centres and the cluster label of each point.

    Half of the seeds are sampled at regular intervals, so they follow the data density. The rest are chosen by
    farthest-first traversal, so no well-separated cluster is missed.
    """
    seeds = [0]
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < k:
        offsets = points - points[seeds[-1]]
        min_sq_dists = np.minimum(min_sq_dists, np.vecdot(offsets, offsets))
        seeds.append(
            2 * len(seeds) * len(points) // k
            if 2 * len(seeds) < k
            else int(min_sq_dists.argmax())
        )
    centres = points[seeds]
    for _ in range(K_MEANS_ITERATIONS):
        _, labels, sizes = np.unique(
            _nearest(points, centres), return_inverse=True, return_counts=True
        )
        centres = (
            np.add.reduceat(
                points[np.argsort(labels, kind="stable")], np.cumsum(sizes) - sizes
            )
            / sizes[:, None]
        )
    return centres, labels
