"""k-nearest-neighbour search within one cell of bounded size, and merging of results across cells."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.kernels.arrow import to_matrix, to_vector_array
from foldwise.kernels.distances import Metric
from foldwise.kernels.pivots import Pivots
from foldwise.kernels.regions import Regions

LEAF_ROWS = 128
# Number of nearby rows, as a multiple of k, used to get a tight bound on a query's k-th distance.
BOUNDING_MULTIPLE = 3
# Limits on the queries and matches per block, and on the pairs per matrix product.
BLOCK_QUERIES = 2**12
BLOCK_MATCHES = 2**17
TILE_PAIRS = 2**15
# Number of leaf encodings cached per cell. Caching every leaf would nearly double the cell's size.
MAX_CACHED_LEAVES = 128
# Distances are compared at this many bits of precision, so rounding error cannot break ties between equidistant rows.
DISTANCE_BITS = 42

Partitioning = type[Regions] | type[Pivots]


@dataclass(frozen=True)
class Matches:
    """Flattened neighbour lists for a batch of queries. Query i has ``counts[i]`` entries, nearest first."""

    counts: np.ndarray
    distances: np.ndarray
    ids: np.ndarray
    targets: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def keep(self, mask: np.ndarray) -> "Matches":
        counts = np.bincount(self.owners[mask], minlength=len(self.counts))
        return Matches(counts, self.distances[mask], self.ids[mask], self.targets[mask])

    def of_queries(self, mask: np.ndarray) -> "Matches":
        match_mask = np.repeat(mask, self.counts)
        return Matches(
            self.counts[mask],
            self.distances[match_mask],
            self.ids[match_mask],
            self.targets[match_mask],
        )

    def first(self, k: int) -> "Matches":
        return self.keep(_positions_within_runs(self.counts) < k)

    def repeat(self, repeats: np.ndarray) -> "Matches":
        """Repeat the neighbour list of query i ``repeats[i]`` times."""
        counts = np.repeat(self.counts, repeats)
        indices = np.repeat(
            np.repeat(self.starts, repeats), counts
        ) + _positions_within_runs(counts)
        return Matches(
            counts,
            self.distances[indices],
            self.ids[indices],
            self.targets.take(indices, axis=0),
        )

    def radius(self, k: int) -> np.ndarray:
        """Return each query's k-th distance, or infinity if it has fewer than k neighbours."""
        radius = np.full(len(self.counts), np.inf)
        has_k = self.counts >= k
        radius[has_k] = self.distances[self.starts[has_k] + k - 1]
        return radius

    def merge(self, group_starts: np.ndarray, k: int) -> "Matches":
        """Merge consecutive lists into groups beginning at ``group_starts``, keeping the k nearest per group."""
        group_ids = np.repeat(
            np.arange(len(group_starts)), np.diff(group_starts, append=len(self.counts))
        )
        return self._united(group_ids, len(group_starts), k)

    @classmethod
    def joined(cls, parts: Sequence["Matches"]) -> "Matches":
        """Concatenate the neighbour lists of all parts."""
        non_empty = [
            (part.distances, part.ids, part.targets) for part in parts if len(part.ids)
        ]
        counts = np.concatenate([part.counts for part in parts])
        return (
            cls(counts, *map(np.concatenate, zip(*non_empty)))
            if non_empty
            else replace(parts[0], counts=counts)
        )

    @classmethod
    def gather(
        cls, parts: Sequence[tuple[np.ndarray, "Matches"]], num_queries: int, k: int
    ) -> "Matches":
        """Combine partial ``(query indices, matches)`` results into the k nearest neighbours of each query."""
        query_idx, matches = zip(*parts)
        return cls.joined(matches)._united(np.concatenate(query_idx), num_queries, k)

    def _united(self, group_ids: np.ndarray, num_queries: int, k: int) -> "Matches":
        query_idx = np.repeat(group_ids, self.counts)
        # Complex numbers act as a composite sort key. The lists are already sorted, so a stable sort only merges them.
        keys = query_idx + 1j * (
            _round_distances(self.distances).view(np.uint64) >> 52 - DISTANCE_BITS
        )
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        ties = np.flatnonzero(keys[1:] == keys[:-1])
        tied = np.union1d(ties, ties + 1)
        order[tied] = order[tied][
            np.lexsort((self.ids[order[tied]], keys[tied].imag, keys[tied].real))
        ]
        counts = np.bincount(query_idx, minlength=num_queries)
        top_k = order[_positions_within_runs(counts) < k]
        return Matches(
            np.minimum(counts, k),
            self.distances[top_k],
            self.ids[top_k],
            self.targets.take(top_k, axis=0),
        )

    def pack(self) -> pa.Array:
        """Serialize to one binary value per query, which the JVM copies in bulk instead of element by element."""
        records = np.column_stack(
            [self.distances.view(np.int64), self.ids, self.targets.view(np.int64)]
        )
        offsets = (np.append(0, np.cumsum(self.counts)) * records.shape[1] * 8).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
        blobs = pa.Array.from_buffers(pa.binary(), len(self.counts), buffers)
        return pa.StructArray.from_arrays(
            [pa.array(self.counts, pa.int32()), blobs], ["n", "records"]
        )

    @classmethod
    def unpack(cls, packed: pa.StructArray) -> "Matches":
        counts = np.asarray(packed.field("n"), np.intp)
        blob_list = pa.ListArray.from_arrays([0, len(packed)], packed.field("records"))
        values = np.frombuffer(pc.binary_join(blob_list, b"")[0].as_py(), np.int64)
        records = (
            values.reshape(counts.sum(), -1) if len(values) else values.reshape(0, 2)
        )
        return cls(
            counts,
            records[:, 0].view(np.float64),
            records[:, 1],
            records[:, 2:].view(np.float64),
        )


class CellIndex:
    """A k-nearest-neighbour index over rows with ``id, features, targets``. Ties go to the lower id.

    Rows are stored contiguously by leaf. ``ranks`` maps a row's position to its rank by id; ``places`` is the inverse.
    Each leaf has enough rows to bound the k-th distance of its queries. A ``fine`` index uses leaves a quarter of that
    size, so a search scans fewer rows outside its radius; such an index should be searched with an explicit radius.
    """

    def __init__(
        self,
        rows: pa.Table,
        k: int,
        metric: Metric,
        partitioning: Partitioning = Regions,
        fine: bool = False,
    ):
        ids = np.asarray(rows["id"], np.int64)
        id_order = np.argsort(ids, kind="stable")
        points = to_matrix(rows["features"])[id_order]
        # Only the first k duplicates of a point can be among the k nearest neighbours.
        order, group_sizes = group_duplicates(points)
        eligible = np.sort(order[_positions_within_runs(group_sizes) < k])
        points = points[eligible]
        self.k, self.metric = k, metric
        leaf_rows = max(LEAF_ROWS, k // 2 if fine else 2 * k)
        self.regions = partitioning.fit(
            points, (len(points) // leaf_rows // 2).bit_length(), metric
        )
        leaves = self.regions.locate(points)
        self.ranks = np.argsort(leaves, kind="stable").astype(np.int32)
        self.places = np.argsort(self.ranks).astype(np.int32)
        source_idx = id_order[eligible[self.ranks]]
        self.ids = ids[source_idx]
        self.targets = to_matrix(rows["targets"])[source_idx]
        self.columns = np.ascontiguousarray(points[self.ranks].T)
        bounds = pairwise([0, *np.bincount(leaves).cumsum().tolist()])
        self.leaves = {
            leaf: slice(start, end)
            for leaf, (start, end) in enumerate(bounds)
            if start < end
        }
        self._encodings: dict[int, np.ndarray] = {}
        self._kept_leaves = 4 * MAX_CACHED_LEAVES if fine else MAX_CACHED_LEAVES

    def search(
        self, queries: np.ndarray, radius: np.ndarray | None = None, reach: float = 1.0
    ) -> Iterator[tuple[np.ndarray, Matches]]:
        """Yield blocks of query indices with their k nearest rows within ``radius``, searching duplicate queries once.

        Only leaves within ``reach`` times the radius are scanned, so a reach below 1 may miss neighbours.
        """
        block_size = int(np.clip(BLOCK_MATCHES // self.k, 1, BLOCK_QUERIES))
        leaf_order = np.argsort(self.regions.locate(queries), kind="stable")
        blocks = np.split(leaf_order, range(block_size, len(queries), block_size))
        while blocks:
            block = blocks.pop()
            order, group_sizes = group_duplicates(queries[block])
            distinct = block[order[np.cumsum(group_sizes) - group_sizes]]
            pairs = self._screen(
                queries[distinct], None if radius is None else radius[distinct], reach
            )
            if pairs is None:
                blocks += np.array_split(block, 2)
                continue
            matches = self._nearest(queries[distinct], *pairs)
            yield block[order], (
                matches if len(distinct) == len(block) else matches.repeat(group_sizes)
            )

    @np.errstate(over="ignore", invalid="ignore")
    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return a squared Euclidean radius per query that contains k rows from nearby leaves, or infinity."""
        leaf_ids, sizes = np.array(
            [(leaf, rows.stop - rows.start) for leaf, rows in self.leaves.items()]
        ).T
        centroids = (
            np.add.reduceat(self.columns, np.cumsum(sizes) - sizes, axis=1) / sizes
        )
        radius = np.full(len(queries), np.inf)
        for leaf, leaf_query_idx in group_indices_by_label(
            self.regions.locate(queries)
        ):
            if leaf not in self.leaves or len(self.ids) < self.k:
                continue
            order = np.argsort(
                np.square(centroids - centroids[:, leaf_ids == leaf]).sum(axis=0)
            )
            num_leaves = 1 + np.searchsorted(
                np.cumsum(sizes[order]), BOUNDING_MULTIPLE * self.k
            )
            points = np.concatenate(
                [
                    self._encoded(leaf_id)
                    for leaf_id in leaf_ids[order[:num_leaves]].tolist()
                ]
            )
            for start in range(
                0, len(leaf_query_idx), tile_size := 1 + TILE_PAIRS // len(points)
            ):
                query_idx = leaf_query_idx[start : start + tile_size]
                centred = queries[query_idx] - self.regions.origin
                approx_dists = self.metric.screen(
                    self.metric.encode_queries(centred), points
                )
                approx_dists.partition(self.k - 1, axis=1)
                radius[query_idx] = self.metric.widen(
                    np.abs(approx_dists[:, self.k - 1]), centred
                )
        return np.fmin(radius, np.inf)

    def take(self, rows: np.ndarray | slice) -> pa.Table:
        """Return the selected rows as a table from which another ``CellIndex`` can be built."""
        vectors = {
            "features": to_vector_array(self.columns.T[rows]),
            "targets": to_vector_array(self.targets[rows]),
        }
        return pa.table({"id": self.ids[rows], **vectors})

    def _encoded(self, leaf: int) -> np.ndarray:
        """Return a leaf's rows encoded for ``metric.screen``. Computed lazily to keep a stored cell small."""
        if leaf not in self._encodings:
            if len(self._encodings) >= self._kept_leaves:
                self._encodings.popitem()
            rows = self.leaves[leaf]
            centred = self.columns[:, rows].T - self.regions.origin
            relative_ranks = self.ranks[rows] / len(self.ranks)
            self._encodings[leaf] = self.metric.encode_points(centred, relative_ranks)
        return self._encodings[leaf]

    @np.errstate(over="ignore", invalid="ignore")
    def _screen(
        self, queries: np.ndarray, radius: np.ndarray | None, reach: float
    ) -> tuple | None:
        """Find candidate (query, row) pairs using fast approximate distances.

        Return None if there are so many ties that the queries must be split into smaller blocks.
        """
        centred = queries - self.regions.origin
        encoded = self.metric.encode_queries(centred)
        if radius is None:
            radius = np.full(len(queries), np.inf)
            for leaf, leaf_query_idx in group_indices_by_label(
                self.regions.locate(queries)
            ):
                if leaf in self.leaves and len(self.ranks[self.leaves[leaf]]) >= self.k:
                    approx_dists = self.metric.screen(
                        encoded[leaf_query_idx], self._encoded(leaf)
                    )
                    approx_dists.partition(self.k - 1, axis=1)
                    radius[leaf_query_idx] = np.fmin(
                        np.abs(approx_dists[:, self.k - 1]), np.inf
                    )

        candidates = _CandidateBuffer(
            self.k, radius, lambda bound: self.metric.widen(bound, centred)
        )
        probe_query_idx, leaves = self.regions.touched(
            queries, candidates.limit * self.metric.cost(np.float64(reach))
        )
        for leaf, probes in group_indices_by_label(leaves):
            if leaf in self.leaves:
                leaf_ranks = self.ranks[self.leaves[leaf]]
                points = self._encoded(leaf)
                for start in range(
                    0, len(probes), tile_size := 1 + TILE_PAIRS // len(leaf_ranks)
                ):
                    query_idx = probe_query_idx[probes[start : start + tile_size]]
                    candidates.offer(
                        query_idx,
                        leaf_ranks,
                        self.metric.screen(encoded[query_idx], points),
                    )
                    if candidates.is_stuck and len(queries) > 1:
                        return None
        return candidates.pairs()

    @np.errstate(over="ignore")
    def _nearest(
        self, queries: np.ndarray, query_idx: np.ndarray, ranks: np.ndarray
    ) -> Matches:
        """Compute exact distances for the candidate pairs and keep the k nearest rows per query."""
        counts = np.bincount(query_idx, minlength=len(queries))
        rows = self.places[ranks].astype(np.intp)
        distances = np.zeros(len(rows))
        for point_column, query_column in zip(self.columns, queries.T):
            distances += self.metric.cost(
                point_column.take(rows) - query_column.repeat(counts)
            )
        rounded = _round_distances(distances)

        # Pairs are sorted by query and then by id, so a stable sort of each query's distances breaks ties by id.
        starts = np.cumsum(counts) - counts
        top_k_counts = np.minimum(counts, self.k)
        top_k = np.zeros((len(queries), top_k_counts.max()), np.intp)
        for count, group in group_indices_by_label(counts):
            order = np.argsort(
                rounded[starts[group, None] + np.arange(count)], axis=1, kind="stable"
            )[:, : self.k]
            top_k[group, : order.shape[1]] = starts[group, None] + order
        top_k = top_k[np.arange(top_k_counts.max()) < top_k_counts[:, None]]
        return Matches(
            top_k_counts,
            distances[top_k],
            self.ids[rows[top_k]],
            self.targets.take(rows[top_k], axis=0),
        )


class EmptyCellIndex:
    """A placeholder index for a cell with no rows. Searches return no matches."""

    def search(
        self, queries: np.ndarray, radius=None, reach=1.0
    ) -> Iterator[tuple[np.ndarray, Matches]]:
        no_matches = Matches(
            np.zeros(len(queries), np.intp),
            np.empty(0),
            np.empty(0, np.int64),
            np.empty((0, 0)),
        )
        yield np.arange(len(queries)), no_matches


class _CandidateBuffer:
    """Buffers pairs within each query's ``limit``. When full, it lowers the limits to the k-th distance seen so far."""

    def __init__(
        self, k: int, radius: np.ndarray, widen: Callable[[np.ndarray], np.ndarray]
    ):
        self.k = k
        self.widen = widen
        self.limit = widen(radius)
        self.parts = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        self.added = 0

    @property
    def is_stuck(self) -> bool:
        return len(self.parts[0][0]) > 8 * BLOCK_MATCHES

    def offer(
        self, query_idx: np.ndarray, rows: np.ndarray, approx_dists: np.ndarray
    ) -> None:
        accepted = np.flatnonzero(~(approx_dists > self.limit[query_idx, None]))
        query_pos = accepted // len(rows)
        self.parts.append(
            (
                query_idx[query_pos],
                rows[accepted - query_pos * len(rows)],
                approx_dists.take(accepted),
            )
        )
        self.added += len(accepted)
        if self.added > 8 * BLOCK_MATCHES:
            self._tighten()

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates' query indices and rows, sorted by query and then by row."""
        query_idx, rows, _ = self._tighten()
        keys = np.sort(query_idx << 32 | rows)
        return keys >> 32, keys & 0xFFFFFFFF

    def _tighten(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, rows, approx_dists = (
            np.concatenate(column) for column in zip(*self.parts)
        )
        # Non-negative floats sort like their bit patterns, so one integer sort orders the pairs by query and distance.
        keys = np.sort(
            query_idx << 32 | np.abs(approx_dists).astype(np.float32).view(np.uint32)
        )
        counts = np.bincount(query_idx, minlength=len(self.limit))
        has_k = counts >= self.k
        kth_dist = np.full(len(counts), np.inf, np.float32)
        kth_dist[has_k] = (
            keys[(np.cumsum(counts) - counts)[has_k] + self.k - 1]
            .astype(np.uint32)
            .view(np.float32)
        )
        self.limit = np.fmin(
            self.limit, self.widen(np.nextafter(kth_dist, np.inf).astype(np.float64))
        )
        within_limit = np.flatnonzero(~(approx_dists > self.limit[query_idx]))
        self.parts, self.added = [
            (query_idx[within_limit], rows[within_limit], approx_dists[within_limit])
        ], 0
        return self.parts[0]


def group_duplicates(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable sort order that groups duplicate points, and the length of each run of duplicates."""
    order = np.argsort(
        (points * np.sqrt(np.arange(points.shape[1]) + np.pi)).sum(axis=1),
        kind="stable",
    )
    sorted_points = points[order]
    starts = np.flatnonzero(
        np.append(True, (sorted_points[1:] != sorted_points[:-1]).any(axis=1))
    )
    return order, np.diff(starts, append=len(points))


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(label, indices)`` pair per distinct label. Labels must be small non-negative integers."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(labels)
    distinct_labels = np.flatnonzero(sizes)
    return zip(
        distinct_labels.tolist(),
        np.split(order, np.cumsum(sizes[distinct_labels])[:-1]),
    )


def _round_distances(distances: np.ndarray) -> np.ndarray:
    dropped_bits = 52 - DISTANCE_BITS
    return (
        (distances.view(np.int64) + (1 << dropped_bits - 1))
        >> dropped_bits
        << dropped_bits
    ).view(np.float64)
