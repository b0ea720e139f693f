"""A fixed-depth k-d tree (Bentley, 1975) that partitions space into boxes with roughly equal point counts."""

from dataclasses import dataclass

import numpy as np

from foldwise.kernels.distances import Metric

# Number of points sampled to find the axis of greatest spread.
_AXIS_SAMPLE_SIZE = 512


@dataclass(frozen=True)
class Regions:
    """A k-d tree whose ``2 ** depth`` leaf boxes cover all of space. Node i has children 2i + 1 and 2i + 2."""

    metric: Metric
    origin: np.ndarray
    basis: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, metric: Metric) -> "Regions":
        if not np.isfinite(points).all():
            raise ValueError("features must hold only finite numbers")
        origin, basis = metric.axes(points[:: 1 + len(points) // _AXIS_SAMPLE_SIZE])
        num_splits = 2**depth - 1
        axis = np.zeros(num_splits, np.intp)
        threshold = np.full(num_splits, np.inf)
        low = np.full((2 * num_splits + 1, points.shape[1]), -np.inf)
        high = -low
        points_by_node = {0: (points - origin) @ basis}
        for node in range(num_splits):
            node_points = points_by_node.pop(node)
            left = 2 * node + 1
            right = 2 * node + 2
            axis[node], threshold[node] = _find_median_split(node_points)
            is_right = node_points[:, axis[node]] >= threshold[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
            low[left : right + 1], high[left : right + 1] = low[node], high[node]
            high[left, axis[node]] = min(threshold[node], high[node, axis[node]])
            low[right, axis[node]] = threshold[node]
        used_axes, axis = np.unique(axis, return_inverse=True)
        return cls(
            metric,
            origin,
            basis[:, used_axes],
            axis,
            threshold,
            low[:, used_axes],
            high[:, used_axes],
        )

    @property
    def depth(self) -> int:
        return len(self.axis).bit_length()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the box containing each point."""
        projected = self._place(points)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.intp)
        for _ in range(self.depth):
            nodes = (
                2 * nodes
                + 1
                + (projected[rows, self.axis[nodes]] >= self.threshold[nodes])
            )
        return nodes - len(self.axis)

    def margins(self, points: np.ndarray, box_ids: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each point to any point outside its given box."""
        projected = self._place(points)
        nodes = box_ids + len(self.axis)
        boundary_dists = np.minimum(
            projected - self.low[nodes], self.high[nodes] - projected
        )
        nearest = self.metric.cost(boundary_dists).min(
            axis=1, initial=np.finfo(np.float32).max
        )
        tolerance = self.metric.widen(nearest, points - self.origin) - nearest
        return nearest - tolerance

    def touched(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, box id) pairs for boxes that may overlap each point's search radius."""
        projected = self._place(points)
        limit = self.metric.widen(radius, points - self.origin)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.intp)
        bounds = np.zeros(len(points))
        for _ in range(self.depth):
            axis = self.axis[nodes]
            threshold = self.threshold[nodes]
            coords = projected[rows, axis]
            is_right = coords >= threshold
            # The far child's distance bound differs from its parent's only along the split axis.
            parent_offsets = coords - np.clip(
                coords, self.low[nodes, axis], self.high[nodes, axis]
            )
            far_bounds = (
                bounds
                - self.metric.cost(parent_offsets)
                + self.metric.cost(coords - threshold)
            )
            crosses_split = np.flatnonzero(
                ~(far_bounds > limit[rows]) & np.isfinite(threshold)
            )
            rows = np.append(rows, rows[crosses_split])
            bounds = np.append(bounds, far_bounds[crosses_split])
            nodes = np.append(
                2 * nodes + 1 + is_right,
                2 * nodes[crosses_split] + 2 - is_right[crosses_split],
            )
        return rows, nodes - len(self.axis)

    def _place(self, points: np.ndarray) -> np.ndarray:
        return (points - self.origin) @ self.basis


def _find_median_split(points: np.ndarray) -> tuple[int, float]:
    """Return the widest axis and a threshold between distinct values near its median (inf if all points are equal)."""
    if len(points) < 2:
        return 0, np.inf
    variances = (points[:: 1 + len(points) // _AXIS_SAMPLE_SIZE] - points[0]).var(
        axis=0
    )
    axis = int((variances if variances.any() else np.ptp(points, axis=0)).argmax())
    values = np.sort(points[:, axis])
    split_candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
    if not len(split_candidates):
        return 0, np.inf
    split_idx = split_candidates[np.abs(split_candidates - len(values) / 2).argmin()]
    return axis, max(
        (values[split_idx - 1] + values[split_idx]) / 2,
        np.nextafter(values[split_idx - 1], np.inf),
    )
