"""Pooling of candidate rows from several cells, so that a single search can answer a group of nearby queries."""

import numpy as np
import pyarrow as pa

from foldwise.kernels.nearest import CellIndex
from foldwise.kernels.regions import Regions


class CandidatePool:
    """Holds up to ``capacity`` rows in the bounding box of the queries' search balls, along the axes of ``regions``.

    Queries must be sorted by ascending squared ``radius``, which must include a rounding tolerance. When over capacity,
    the pool drops the last queries to shrink the box. It always encloses the balls of the first ``served`` queries.
    """

    def __init__(
        self, regions: Regions, queries: np.ndarray, radius: np.ndarray, capacity: int
    ):
        self.origin = regions.origin[:, None]
        self.outwards = np.vstack([regions.basis.T, -regions.basis.T])
        self.room, self.served = capacity, len(queries)
        # Pad the radius, because differences whose squares underflow count as within a radius of zero.
        padded_radius = np.sqrt(radius + np.finfo(float).tiny)
        # Column i holds the bounding box of queries 0 to i.
        self.walls = np.maximum.accumulate(
            self.outwards @ (queries.T - self.origin) + padded_radius, axis=1
        )
        self.parts: list[pa.Table] = []
        self.needed_from = np.empty(0, np.intp)

    @np.errstate(over="ignore", invalid="ignore")
    def add(self, cell: CellIndex, first_query_idx: int) -> None:
        """Add the cell's rows that are in the box. No query before ``first_query_idx`` may overlap the cell."""
        projected = self.outwards @ (cell.columns - self.origin)
        in_box = np.flatnonzero(
            (projected <= self.walls[:, self.served - 1, None]).all(axis=0)
        )
        min_query_idx = np.full(len(in_box), first_query_idx)
        for bounds, coords in zip(self.walls, projected):
            min_query_idx = np.maximum(
                min_query_idx, np.searchsorted(bounds, coords[in_box])
            )
        self.parts.append(cell.take(in_box))
        self.needed_from = np.append(self.needed_from, min_query_idx)
        if len(self.needed_from) > self.room:
            self.served = int(np.partition(self.needed_from, self.room)[self.room])
            is_needed = self.needed_from < self.served
            self.parts, self.needed_from = [
                self.drained().filter(is_needed)
            ], self.needed_from[is_needed]

    def drained(self) -> pa.Table:
        """Remove and return all buffered rows."""
        rows, self.parts = pa.concat_tables(self.parts), []
        return rows
