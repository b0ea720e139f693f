"""Least squares on data that Spark has already reduced to a bounded size."""

from dataclasses import dataclass

import numpy as np

from foldwise.presets import SCALE_FLOOR

# Singular values below this fraction of the largest are treated as rounding noise from collinear features.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Triangle:
    """A summary of any number of rows as the triangular QR factor of ``[1, features, targets]``.

    The factor has the same least-squares solutions as the rows, and factors can be merged (TSQR; Demmel et al., 2012).
    Unlike the normal equations, it does not square the condition number of correlated features.
    """

    rows: int
    factor: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, features: np.ndarray, targets: np.ndarray) -> "Triangle":
        factor = np.linalg.qr(
            np.column_stack([np.ones(len(features)), features, targets]), mode="r"
        )
        return cls(len(features), factor, features.min(axis=0), features.max(axis=0))

    def __add__(self, other: "Triangle") -> "Triangle":
        factor = np.linalg.qr(np.vstack([self.factor, other.factor]), mode="r")
        feature_min = np.minimum(self.lowest, other.lowest)
        feature_max = np.maximum(self.highest, other.highest)
        return Triangle(self.rows + other.rows, factor, feature_min, feature_max)

    @property
    def mean(self) -> np.ndarray:
        return np.clip(
            self.factor[0, 1 : len(self.lowest) + 1] / self.factor[0, 0],
            self.lowest,
            self.highest,
        )

    @property
    def scale(self) -> np.ndarray:
        return np.linalg.norm(self._centred, axis=0) / np.sqrt(self.rows) + SCALE_FLOOR

    @property
    def inputs(self) -> np.ndarray:
        """The reduced design matrix, equivalent to the standardised features followed by a bias column."""
        return np.column_stack([self._centred / self.scale, self.factor[:, 0]])

    @property
    def targets(self) -> np.ndarray:
        return self.factor[:, len(self.lowest) + 1 :]

    @property
    def _centred(self) -> np.ndarray:
        centred = self.factor[:, 1 : len(self.lowest) + 1] * (
            self.lowest < self.highest
        )
        centred[0] = 0
        return centred

    def solve(self) -> np.ndarray:
        """Return least-squares weights and biases on standardised features, with minimum norm if not unique."""
        return np.linalg.lstsq(self.inputs, self.targets, rcond=RANK_TOLERANCE)[0]
