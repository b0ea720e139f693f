"""Maximum inner product search over integer vectors, using LEMP's coordinate pruning (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Within a bucket of vectors with similar norms, a query's
score threshold therefore implies a minimum cosine, which may prune the whole bucket. Otherwise it bounds each
coordinate of a matching unit vector to a range. The ranges for the query's largest coordinates are looked up in the
bucket's sorted lists. Only vectors within all of the ranges become candidates, which are then scored exactly.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.kernels.arrow import iter_key_groups, to_vector_array, with_columns

# A bucket ends when the norm drops below this fraction of its largest norm, subject to the row limits below.
LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS = 32
MAX_BUCKET_ROWS = 4096
FOCUS_COORDINATES = 4
TILE_QUERIES = 64
# Scores saturate at this magnitude, which reserves the minimum int64 as the sentinel for a missing score.
MAX_SCORE = 2**63 - 1
_NO_SCORE = -MAX_SCORE - 1
# Exceeds the float32 rounding error in a unit vector coordinate or a cosine.
_ROUNDING_TOLERANCE = 1e-6


class Vectors:
    """Integer vectors truncated or zero-padded to ``width``, with norms (``lengths``) and unit ``directions``."""

    def __init__(self, lists: pa.Array, width: int):
        sizes = np.asarray(pc.list_value_length(lists))
        columns = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.exact = np.zeros((len(lists), width), np.int64)
        self.exact[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())[
            columns < width
        ]
        self.floats = self.exact.astype(np.float64)
        self.lengths = np.linalg.norm(self.floats, axis=1)
        self.directions = self.floats / np.maximum(self.lengths, 1)[:, None]

    def products(
        self, rows: slice, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products. Every partial sum is exact in float64 unless the norms are very large."""
        if self.lengths[rows].max() * other.lengths[other_rows].max() < 2**52:
            return (self.floats[rows] @ other.floats[other_rows].T).astype(np.int64)
        bigint_scores = (
            self.exact[rows].astype(object) @ other.exact[other_rows].astype(object).T
        )
        return bigint_scores.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def bucket_by_norm(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``id, label, vector`` rows into buckets of similar norm and add their per-coordinate sorted lists.

    The input must be ordered by ``width``, then by descending norm.
    """
    for width, group in iter_key_groups(rows, "width"):
        norms = Vectors(group["vector"], width).lengths
        start = 0
        while start < group.num_rows:
            num_similar = np.count_nonzero(
                norms[start : start + MAX_BUCKET_ROWS] >= LENGTH_RATIO * norms[start]
            )
            bucket = group.slice(start, max(num_similar, MIN_BUCKET_ROWS)).sort_by("id")
            directions = Vectors(bucket["vector"], width).directions.astype(np.float32)
            ranks = directions.argsort(axis=0).argsort(axis=0).astype(np.uint16)
            yield with_columns(
                bucket,
                sorted=to_vector_array(np.sort(directions, axis=0)),
                places=to_vector_array(ranks),
            )
            start += bucket.num_rows


class Bucket:
    """An index over vectors of similar norm.

    For each coordinate, ``sorted`` holds the unit vectors' values in order and ``places`` holds each row's rank.
    """

    def __init__(self, rows: pa.RecordBatch):
        self.ids = np.asarray(rows["id"])
        self.labels = np.asarray(rows["label"])
        self.width = rows["width"][0].as_py()
        self.vectors = Vectors(rows["vector"], self.width)
        row_major = (
            np.asarray(rows[name].flatten()).reshape(len(rows), self.width)
            for name in ("sorted", "places")
        )
        self.sorted, self.places = (
            np.ascontiguousarray(values.T) for values in row_major
        )
        # Offset the lists into disjoint value ranges so that one searchsorted call covers them all.
        self._end_to_end = (self.sorted + 4.0 * np.arange(self.width)[:, None]).ravel()

    @np.errstate(divide="ignore", invalid="ignore")
    def candidates(
        self, directions: np.ndarray, norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask, one row per query, of vectors that may reach its threshold. There are no false negatives."""
        best_case_norms = np.where(
            thresholds > 0, self.vectors.lengths.max(), self.vectors.lengths.min()
        )
        min_cosines = np.fmax(
            thresholds / (norms * best_case_norms) - _ROUNDING_TOLERANCE, -1
        )
        mask = np.repeat(min_cosines[:, None] <= 1, len(self.ids), axis=1)
        if not mask.any():
            return mask
        # Triangle inequality: two directions' angles to any axis differ by at most the angle between them.
        focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        axis_angles = np.arccos(
            np.take_along_axis(directions, focus_coords, axis=1).clip(-1, 1)
        )
        max_angles = np.arccos(np.minimum(min_cosines, 1))[:, None]
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi))
        high = np.cos(np.maximum(axis_angles - max_angles, 0))
        starts, ends = (
            self._places_of(focus_coords, values)
            for values in (low - _ROUNDING_TOLERANCE, high + _ROUNDING_TOLERANCE)
        )
        for coordinates, start, end in zip(focus_coords.T, starts.T, ends.T):
            ranks = self.places[coordinates]
            mask &= (ranks >= start[:, None]) & (ranks < end[:, None])
        return mask

    def _places_of(self, coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
        flat_indices = self._end_to_end.searchsorted(values + 4.0 * coordinates)
        return (flat_indices - len(self.ids) * coordinates).astype(np.uint16)


class TopKInnerProducts:
    """Tracks the top-k matches for queries with ``id, label, vector`` and the score bounds ``lowest, highest``.

    A query never matches itself. Matches have the query's label if ``same_label`` is set, and a different label
    otherwise. They are ordered by descending score, with ties broken by ascending id.
    """

    def __init__(self, queries: pa.RecordBatch, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.own_ids = np.asarray(queries["id"])
        self.labels = np.asarray(queries["label"])
        self.lowest = np.asarray(queries["lowest"])
        self.highest = np.asarray(queries["highest"])
        self.vectors_of_width = cache(partial(Vectors, queries["vector"]))
        self.scores, self.ids = np.full((2, queries.num_rows, k), _NO_SCORE)

    def search(self, bucket: Bucket) -> None:
        vectors = self.vectors_of_width(bucket.width)
        for start in range(0, len(self.own_ids), TILE_QUERIES):
            tile = slice(start, start + TILE_QUERIES)
            thresholds = np.maximum(self.lowest[tile], self.scores[tile, -1])
            mask = bucket.candidates(
                vectors.directions[tile], vectors.lengths[tile], thresholds
            )
            if not len(rows := np.flatnonzero(mask.any(axis=0))):
                continue
            scores = vectors.products(tile, bucket.vectors, rows)
            mask = mask.take(rows, axis=1)
            mask &= (scores >= thresholds[:, None]) & (
                scores <= self.highest[tile, None]
            )
            mask &= (self.labels[tile, None] == bucket.labels[rows]) == self.same_label
            mask &= self.own_ids[tile, None] != bucket.ids[rows]
            if len(matched := np.flatnonzero(mask.any(axis=1))):
                self._offer(
                    start + matched,
                    np.where(mask[matched], scores[matched], _NO_SCORE),
                    bucket.ids[rows],
                )

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, matched id and score of every match."""
        has_score = self.scores > _NO_SCORE
        return np.nonzero(has_score)[0], self.ids[has_score], self.scores[has_score]

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top k. ``ids`` is ascending, so argmax breaks ties by the smallest id."""
        row_indices = np.arange(len(query_indices))
        new_scores = []
        new_ids = []
        for _ in range(self.k):
            best = scores.argmax(axis=1)
            new_scores.append(scores[row_indices, best])
            new_ids.append(ids[best])
            scores[row_indices, best] = _NO_SCORE
            if new_scores[-1].max() == _NO_SCORE:
                break
        scores = np.column_stack([self.scores[query_indices], *new_scores])
        ids = np.column_stack([self.ids[query_indices], *new_ids])
        order = row_indices[:, None], np.lexsort((ids, ~scores))[:, : self.k]
        self.scores[query_indices], self.ids[query_indices] = scores[order], ids[order]
