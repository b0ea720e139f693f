"""Euclidean and Hamming distance metrics. Both sum a per-coordinate cost, so a bounding box gives a lower bound."""

import numpy as np


class Euclidean:
    """Euclidean distance, kept squared until ``report`` is called."""

    mostly_copies = False

    @staticmethod
    def axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an origin and the principal axes, which are the best split directions for correlated features."""
        origin = np.median(points, axis=0)
        centred = points - origin
        return (
            origin,
            np.linalg.eigh(
                np.nan_to_num(centred.T @ centred, posinf=0, neginf=0)
            ).eigenvectors,
        )

    @staticmethod
    def cost(difference: np.ndarray) -> np.ndarray:
        return difference * difference

    @staticmethod
    def encode_queries(queries: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [-2 * queries, np.vecdot(queries, queries), np.ones(len(queries))]
        )

    @staticmethod
    def encode_points(
        points: np.ndarray, tie_break_ranks: np.ndarray | None = None
    ) -> np.ndarray:
        return np.column_stack(
            [points, np.ones(len(points)), np.vecdot(points, points)]
        )

    @staticmethod
    def screen(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute squared distances from encoded inputs in one matrix product, accurate to the ``widen`` tolerance."""
        return queries @ points.T

    @staticmethod
    def widen(radius: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Pad the radius to cover floating-point error in any ``screen`` distance or bound within it."""
        return radius + 1e-10 * (radius + np.vecdot(queries, queries))

    @staticmethod
    def report(distances: np.ndarray) -> np.ndarray:
        return np.sqrt(distances)


class CategoricalEuclideanDistance(Euclidean):
    """Euclidean distance on category codes, where many rows have duplicate feature vectors."""

    mostly_copies = True


class Mismatches:
    """The number of differing category codes. Ranks rows the same way as Euclidean distance on one-hot encodings."""

    mostly_copies = True

    @staticmethod
    def axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(points.shape[1]), np.eye(points.shape[1])

    @staticmethod
    def cost(difference: np.ndarray) -> np.ndarray:
        return (difference != 0).astype(np.float64)

    @staticmethod
    def encode_queries(queries: np.ndarray) -> np.ndarray:
        return queries

    @staticmethod
    def encode_points(points: np.ndarray, tie_break_ranks: np.ndarray) -> np.ndarray:
        """Append a tie-breaker column. ``tie_break_ranks`` holds each point's rank, normalised to between 0 and 1."""
        return np.column_stack([points, tie_break_ranks / 2])

    @staticmethod
    def screen(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute pairwise distances, adding each point's fractional tie-breaker because ties are common."""
        *code_columns, tie_breakers = np.ascontiguousarray(points.T)
        mismatch_counts = np.zeros(
            (len(queries), len(points)), np.min_scalar_type(len(code_columns))
        )
        for query_codes, point_codes in zip(queries.T, code_columns):
            mismatch_counts += query_codes[:, None] != point_codes
        return mismatch_counts + tie_breakers

    @staticmethod
    def widen(radius: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Pad an integer radius to cover every tie-breaker. A fractional radius is already exact."""
        return np.where(radius == np.floor(radius), radius + 0.5, radius)

    @staticmethod
    def report(distances: np.ndarray) -> np.ndarray:
        return distances


Metric = type[Euclidean] | type[Mismatches]
