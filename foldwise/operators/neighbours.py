"""A k-nearest-neighbour join that avoids comparing all pairs.

Reference rows are partitioned into cells of bounded size by recursively splitting oversized cells at sample medians.
A query first searches its home cell (the one containing it), which bounds the distance to its k-th neighbour. Only if
that search ball crosses the cell boundary are the other intersecting cells searched and the results merged. This is the
partition-and-bound scheme of Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).

Each cell is indexed once and written to shared storage. Queries are shuffled once, to co-locate them by home cell.
Each task reads the cells its queries need, one at a time, and merges the matches locally. Neither matches nor copies
of cells are shuffled, so shuffle size is independent of k and of the number of cells or tasks.

With a large k, a task can hold matches for only a few queries and would re-read the same cells for each small group.
Instead, it builds a candidate pool around each subregion of the home cell and searches only that pool. Queries that no
pool covers fall back to visiting other cells. Those with outlier radii, which may intersect every cell, are grouped.

High-dimensional vectors are partitioned around pivots instead, whose bounds do not weaken with dimensionality. If the
data has so little structure that a query intersects most cells anyway, the search degrades to a streaming scan.

Skew is handled on both sides: duplicate reference vectors can be capped at the k lowest ids, as no others can be
neighbours, and the queries of a hot cell are spread over several tasks.
"""

import logging
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from foldwise.kernels.arrow import (
    coalesce_batches,
    iter_key_groups,
    to_list_array,
    to_matrix,
    to_vector_array,
    with_columns,
)
from foldwise.kernels.distances import Euclidean, Metric
from foldwise.kernels.nearest import (
    CellIndex,
    EmptyCellIndex,
    Matches,
    Partitioning,
    group_indices_by_label,
)
from foldwise.kernels.pivots import Pivots
from foldwise.kernels.pools import CandidatePool
from foldwise.kernels.regions import Regions
from foldwise.operators.lookup import (
    OUTPUT_BYTES,
    Handler,
    lookup_join,
    shuffle_map_with_context,
    map_with_context,
)
from foldwise.operators.ranking import top_n_per_group
from foldwise.operators.stored_objects import StoredObjects
from foldwise.runtime.session import create_small_dataframe, get_parallelism
from foldwise.runtime.tasks import (
    Batches,
    map_batches,
    map_groups,
    with_memory_release,
    extend_schema,
)
from foldwise.runtime.workspace import Measured, checkpoint_with_stats

log = logging.getLogger(__name__)

# Cell size limit. A task holds a few cells while searching, and several copies of one while indexing it.
CELL_BYTES = 16 * 2**20
# Each level splits a cell into at most 2 ** 8 children, with this target fill factor and sample size per child.
MAX_CUT_DEPTH = 8
TARGET_FILL = 0.7
SAMPLE_ROWS_PER_PART = 256
# Approximate bytes of queries per task, and the most that a task processes at a time.
QUERY_BYTES = 12 * 2**20
# Number of queries per block when testing for cell intersections.
BLOCK_QUERIES = 2048
# Approximate number of matches buffered for each group of queries that searches other cells.
GROUP_MATCHES = 2**18
# Exact searches with k above POOLED_K use candidate pools. A pool is no larger than a cell and fits POOL_TO_AREA times
# the rows of its subregion. Building one only pays off for at least MIN_POOLED_GROUPS groups of queries.
POOLED_K = 128
POOL_TO_AREA = 8
MIN_POOLED_GROUPS = 2
# A squared radius is an outlier above this multiple of the median of the distinct squared radii in its subregion.
WIDE_RADIUS_FACTOR = 4
# Per-task LRU cache sizes for non-home cells and for cell splits, which are reused across query groups.
MAX_CACHED_CELLS = 2
MAX_CACHED_SPLITS = 16
# Queries sampled per task to estimate cell visits. This affects only load balancing, not results.
FORECAST_QUERIES_PER_TASK = 256


@dataclass(frozen=True)
class NeighbourList:
    """Output ``neighbours`` for each query: the id, distance and targets of its k nearest rows, nearest first."""

    k: int
    column = "neighbours"
    kind = pa.list_(
        pa.struct(
            {
                "id": pa.int64(),
                "distance": pa.float64(),
                "targets": pa.list_(pa.float64()),
            }
        )
    )

    def summarize(
        self, queries: pa.RecordBatch, matches: Matches, metric: Metric
    ) -> pa.Array:
        fields = [
            pa.array(matches.ids),
            pa.array(metric.report(matches.distances)),
            to_vector_array(matches.targets),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["id", "distance", "targets"]),
            matches.counts,
        )


@dataclass(frozen=True)
class TargetMeans:
    """Output ``predictions`` for each query: the mean targets of its k nearest rows, for each k in ``ks``.

    All values of k share one search, and the neighbours are averaged in the task that finds them.
    """

    ks: Sequence[int]
    column = "predictions"
    kind = pa.list_(pa.list_(pa.float64()))

    def __post_init__(self):
        if not self.ks or min(self.ks) < 1:
            raise ValueError(f"every k must be at least 1, got {self.ks}")

    @property
    def k(self) -> int:
        return max(self.ks)

    def summarize(
        self, queries: pa.RecordBatch, matches: Matches, metric: Metric
    ) -> pa.Array:
        match_mask = np.arange(matches.counts.max()) < matches.counts[:, None]
        padded_targets = np.zeros((*match_mask.shape, matches.targets.shape[1]))
        padded_targets[match_mask] = matches.targets
        effective_ks = np.minimum(self.ks, matches.counts[:, None])[:, :, None]
        return to_vector_array(
            np.take_along_axis(padded_targets.cumsum(axis=1), effective_ks - 1, axis=1)
            / effective_ks
        )


Answer = NeighbourList | TargetMeans


class NeighbourIndex:
    """A partitioned index of reference rows for searches of up to ``k`` neighbours. Build once, search many times.

    ``reference`` needs finite ``features``, ``targets`` (which may be empty) and an integer ``id`` that breaks ties.
    With ``by``, each value of that integer column is an independent group, with unique ids and equal vector lengths.
    ``partitioning`` is ``Regions`` for boxes, or ``Pivots`` for high-dimensional vectors.
    """

    def __init__(
        self,
        reference: DataFrame | Measured,
        k: int,
        metric: Metric = Euclidean,
        by: str | None = None,
        partitioning: Partitioning = Regions,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        self.k = k
        self.metric = metric
        self.by = by
        self.partitioning = partitioning
        self.levels: list[Measured] = []
        columns = ["_cell", "id", "features", "targets"]
        if isinstance(reference, Measured):
            self.cells = reference.projected(
                self._at_root(reference.frame).select(*columns)
            )
        else:
            self.cells = checkpoint_with_stats(
                self._at_root(reference).select(*columns)
            )
        # Splitting cannot separate duplicate vectors. Cap them once, as soon as they are the likely cause of overflow.
        duplicates_capped = False
        while oversized_cells := self._crowded_cells():
            if not duplicates_capped and (self.levels or metric.mostly_copies):
                self.cells = checkpoint_with_stats(
                    self._without_surplus_copies(oversized_cells)
                )
                duplicates_capped = True
            else:
                cuts = checkpoint_with_stats(self._cuts(oversized_cells))
                self.levels.append(
                    checkpoint_with_stats(self._with_true_radii(cuts))
                    if partitioning is Pivots
                    else cuts
                )
                self.cells = checkpoint_with_stats(
                    _route_to_cells(self.cells.frame, self.levels[-1:])
                )

    def search(
        self,
        queries: DataFrame,
        output_spec: Answer,
        exclude_self: bool = False,
        reach: float = 1.0,
    ) -> DataFrame:
        """Return ``queries`` with ``features`` replaced by the output column, dropping queries with no neighbours.

        A query's ``id`` must be unique within its group. ``exclude_self`` skips the reference row with the same id,
        and requires an index built for one extra neighbour. A ``reach`` below 1 makes the search approximate:
        it prunes regions beyond that fraction of the query's initial search radius.
        """
        search = _Search(
            output_spec,
            self.metric,
            self.partitioning,
            exclude_self,
            reach,
            self._group_matches,
        )
        if not 1 <= search.k <= self.k:
            raise ValueError(
                f"this index finds 1 to {self.k} neighbours, not {search.k}"
            )
        if not 0 < reach <= 1:
            raise ValueError(f"reach must be above 0 and at most 1, got {reach}")
        rows = self._at_root(queries)
        output_field = (
            f"{output_spec.column} {from_arrow_type(output_spec.kind).simpleString()}"
        )
        output_schema = extend_schema(queries.drop("features"), output_field)
        if not self.levels and self.by:
            return shuffle_map_with_context(
                checkpoint_with_stats(rows),
                self.cells.frame,
                "_cell",
                search.only_visit,
                output_schema,
            )
        if not self.levels and self.cells.fits_broadcast:
            return map_with_context(
                rows, self.cells, "_cell", search.only_visit, output_schema, spread=True
            )

        # The margin is a query's distance to its home cell's boundary; a smaller search radius needs no other cell.
        routed_queries = checkpoint_with_stats(
            _route_to_cells(rows.withColumn("_margin", F.lit(math.inf)), self.levels)
        )
        stored_cell_queries = routed_queries.projected(
            routed_queries.frame.where(self._is_stored)
        )
        partitioned_df = _partition_queries_by_load(
            stored_cell_queries, self._forecast(stored_cell_queries, search)
        )
        results_df = map_batches(
            partitioned_df,
            with_memory_release(partial(search.all_visits, self._stored)),
            output_schema,
        )
        if not self.by:
            return results_df
        root_queries, root_cells = (
            df.where(~self._is_stored)
            for df in (routed_queries.frame, self.cells.frame)
        )
        return results_df.union(
            shuffle_map_with_context(
                routed_queries.projected(root_queries),
                root_cells,
                "_cell",
                search.only_visit,
                output_schema,
            )
        )

    @cached_property
    def target_width(self) -> int:
        """The length of the ``targets`` vector, or 0 if the index is empty."""
        return next(
            (width for [width] in self.cells.frame.selectExpr("size(targets)").take(1)),
            0,
        )

    @cached_property
    def cell_count(self) -> int:
        return self.cells.frame.select("_cell").distinct().count()

    @property
    def _group_matches(self) -> int:
        return GROUP_MATCHES

    @property
    def _is_stored(self) -> Column:
        """Whether a cell is written to storage. With ``by``, unsplit groups are shuffled to avoid too many small files.

        A cell id is a path: the group key, followed by a slash and a child id for each split above the cell.
        """
        return F.col("_cell").contains("/") if self.by else F.lit(True)

    @cached_property
    def _stored(self) -> "_StoredIndex":
        build_cell_index = partial(
            CellIndex, k=self.k, metric=self.metric, partitioning=self.partitioning
        )
        cuts = [
            StoredObjects.write(level.frame, "_cell", _decode_regions)
            for level in self.levels
        ]
        return _StoredIndex(
            cuts,
            StoredObjects.write(
                self.cells.frame.where(self._is_stored), "_cell", build_cell_index
            ),
        )

    def _forecast(self, routed_queries: Measured, search: "_Search") -> dict[str, int]:
        """Estimate the load per home cell by counting the cell visits of a bounded sample of the queries."""
        spark = routed_queries.frame.sparkSession
        stride = 1 + routed_queries.rows // (
            FORECAST_QUERIES_PER_TASK * get_parallelism(spark)
        )
        sample_df = routed_queries.frame.where(f"pmod(xxhash64(id), {stride}) = 0")
        sorted_df = sample_df.repartition(
            spark.sparkContext.defaultParallelism, "_cell"
        ).sortWithinPartitions("_cell")
        count_visits = with_memory_release(partial(search.count_visits, self._stored))
        counts = map_batches(
            sorted_df,
            count_visits,
            "home string, settled long, unsettled long, visits long",
        ).collect()
        load_by_cell = defaultdict(int)
        for row in counts:
            load_by_cell[row.home] += row.settled + row.visits
        num_unresolved, num_visits = (
            stride * sum(row[name] for row in counts)
            for name in ("unsettled", "visits")
        )
        log.info(
            "about %d queries reach beyond their own cell, for about %d visits",
            num_unresolved,
            num_visits,
        )
        return load_by_cell

    def _at_root(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_cell", F.expr(f"string({self.by})" if self.by else "''")
        )

    def _crowded_cells(self) -> Measured | None:
        """Return ``_rows`` and ``_overfill`` for cells that exceed both ``CELL_BYTES`` and 4 * k rows, if any."""
        if self.cells.bytes <= CELL_BYTES:
            return None
        fill_ratio_sql = f"least(sum(8 * (4 + size(features) + size(targets))) / {CELL_BYTES}, count(*) / {4 * self.k})"
        cell_sizes = self.cells.frame.groupBy("_cell").agg(
            F.expr("count(*) AS _rows"), F.expr(f"{fill_ratio_sql} AS _overfill")
        )
        oversized_cells = checkpoint_with_stats(cell_sizes.where("_overfill > 1"))
        return oversized_cells if oversized_cells.rows else None

    def _without_surplus_copies(self, oversized_cells: Measured) -> DataFrame:
        rows = lookup_join(self.cells.frame, oversized_cells, "_cell", "left")
        capped_df = top_n_per_group(
            rows.where("_rows IS NOT NULL"), ["_cell", "features"], ["id"], self.k
        ).drop("rank")
        return (
            rows.where("_rows IS NULL")
            .unionByName(capped_df)
            .drop("_rows", "_overfill")
        )

    def _cuts(self, oversized_cells: Measured) -> DataFrame:
        """Fit the ``regions`` that split each oversized cell, using a sample of bounded size."""
        metric = self.metric
        partitioning = self.partitioning

        def fit_regions(sample: pa.Table) -> pa.Table:
            regions = partitioning.fit(
                to_matrix(sample.sort_by("id")["features"]),
                sample["_depth"][0].as_py(),
                metric,
            )
            return pa.table(
                {"_cell": sample["_cell"][:1], "regions": [pickle.dumps(regions)]}
            )

        depth_sql = (
            f"least({MAX_CUT_DEPTH}, int(ceil(log2(_overfill / {TARGET_FILL}))))"
        )
        oversized_df = lookup_join(
            self.cells.frame.drop("targets"), oversized_cells, "_cell"
        ).withColumn("_depth", F.expr(depth_sql))
        sample_df = oversized_df.where(
            f"pmod(xxhash64(_cell, id), _rows) < shiftleft({SAMPLE_ROWS_PER_PART}, _depth)"
        )
        return map_groups(
            sample_df, ["_cell"], fit_regions, "_cell string, regions binary"
        )

    def _with_true_radii(self, cuts: Measured) -> DataFrame:
        """Add the pivots' covering ``radii``, computed over all rows of the cell rather than just the sample."""

        def compute_radii(pivots: Pivots, batch: pa.RecordBatch) -> Batches:
            radii = pivots.radii_of(to_matrix(batch["features"]))
            yield pa.record_batch(
                {"_cell": batch["_cell"][:1], "radii": to_vector_array(radii[None])}
            )

        def make_handler(cut: pa.Table | None) -> Handler:
            return (
                (lambda batch: [])
                if cut is None
                else partial(compute_radii, _decode_regions(cut))
            )

        rows = self.cells.frame.select("_cell", "features")
        batch_radii = map_with_context(
            rows, cuts, "_cell", make_handler, "_cell string, radii array<double>"
        )
        by_pivot = batch_radii.selectExpr(
            "_cell", "posexplode(radii) AS (number, radius)"
        ).groupBy("_cell", "number")
        radii = F.expr(
            "sort_array(collect_list(struct(number, radius))).radius AS radii"
        )
        return cuts.frame.join(
            by_pivot.agg(F.expr("max(radius) AS radius")).groupBy("_cell").agg(radii),
            "_cell",
        )


def _decode_regions(cut: pa.Table) -> Regions | Pivots:
    regions = pickle.loads(cut["regions"][0].as_py())
    return (
        replace(regions, radii=np.asarray(cut["radii"][0].values))
        if "radii" in cut.schema.names
        else regions
    )


def _route_to_cells(rows: DataFrame, levels: list[Measured]) -> DataFrame:
    """Route rows through the index levels. Rows in a split cell are assigned to a child; the others are unchanged."""

    def make_handler(cut: pa.Table | None) -> Handler:
        return (
            (lambda batch: [batch])
            if cut is None
            else partial(_route_batch, _decode_regions(cut))
        )

    for level in levels:
        rows = map_with_context(rows, level, "_cell", make_handler, extend_schema(rows))
    return rows


def _assign_child_cells(batch: pa.RecordBatch, child_ids: np.ndarray) -> pa.RecordBatch:
    cell_ids = pc.binary_join_element_wise(
        batch["_cell"], pa.array(child_ids).cast(pa.string()), "/"
    )
    return with_columns(batch, _cell=cell_ids)


def _route_batch(regions: Regions | Pivots, batch: pa.RecordBatch) -> Batches:
    points = to_matrix(batch["features"])
    child_ids = regions.locate(points)
    if "_margin" in batch.schema.names:
        batch = with_columns(
            batch,
            _margin=np.minimum(batch["_margin"], regions.margins(points, child_ids)),
        )
    yield _assign_child_cells(batch, child_ids)


def _partition_queries_by_load(
    routed_queries: Measured, load_by_cell: dict[str, int]
) -> DataFrame:
    """Repartition queries to balance load with few home cells per partition, and sort each partition by home cell."""
    spark = routed_queries.frame.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    total_load = sum(load_by_cell.values())
    num_partitions = num_cores * (1 + routed_queries.bytes // (num_cores * QUERY_BYTES))
    ranges, cumulative_load = [], 0
    for home, load in sorted(load_by_cell.items()):
        ranges.append(
            {
                "_cell": home,
                "_first": num_partitions * cumulative_load / total_load,
                "_tasks": num_partitions * load / total_load,
            }
        )
        cumulative_load += load
    ranges_df = F.broadcast(
        create_small_dataframe(
            spark, ranges, "_cell string, _first double, _tasks double"
        )
    )
    partition_id = F.expr(
        f"pmod(nvl(int(_first + _tasks * pmod(hash(id), {2**20}) / {2**20}), hash(_cell)), {num_partitions})"
    )
    partitioned_df = routed_queries.frame.join(
        ranges_df, "_cell", "left"
    ).repartitionById(num_partitions, partition_id)
    return partitioned_df.select(*routed_queries.frame.columns).sortWithinPartitions(
        "_cell"
    )


@dataclass(frozen=True)
class _StoredIndex:
    """A persisted index: the cell splits at each level (``cuts``) and the indexed leaf ``cells``."""

    cuts: list[StoredObjects]
    cells: StoredObjects


class _IndexReader:
    """A per-task caching reader of a stored index, for searches of ``k`` neighbours."""

    def __init__(self, stored_index: _StoredIndex, k: int):
        def load_cell(cell_id: str) -> CellIndex | EmptyCellIndex:
            cell = stored_index.cells.read(cell_id) or EmptyCellIndex()
            cell.k = k
            return cell

        self._cell = load_cell
        self.home_cell = lru_cache(1)(load_cell)
        self.other_cell = lru_cache(MAX_CACHED_CELLS)(load_cell)
        self._cuts = [
            lru_cache(MAX_CACHED_SPLITS)(level.read) for level in stored_index.cuts
        ]

    def homes(
        self, batches: Batches
    ) -> Iterator[tuple[str, CellIndex | EmptyCellIndex, pa.RecordBatch]]:
        """Yield (home cell id, cell index, queries) in bounded batches. The input must be sorted by home cell."""
        for batch in coalesce_batches(batches, QUERY_BYTES):
            yield from (
                (home, self.home_cell(home), queries)
                for home, queries in iter_key_groups(batch, "_cell")
            )

    def touched(
        self, home: str, points: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray]]:
        """Yield (cell id, query indices) for each cell that search balls intersect, under the same root as ``home``."""
        stack = (
            [(home.partition("/")[0], np.ones(len(points), bool))]
            if len(points)
            else []
        )
        while stack:
            cell_id, query_mask = stack.pop()
            depth = cell_id.count("/")
            query_indices = np.flatnonzero(query_mask)
            if (
                depth == len(self._cuts)
                or (regions := self._cuts[depth](cell_id)) is None
            ):
                yield cell_id, query_indices
                continue
            child_masks = defaultdict(partial(np.zeros, len(points), bool))
            for block in np.split(
                query_indices, range(BLOCK_QUERIES, len(query_indices), BLOCK_QUERIES)
            ):
                rows, child_ids = regions.touched(points[block], radius[block])
                for child_id, hit_indices in group_indices_by_label(child_ids):
                    child_masks[f"{cell_id}/{child_id}"][
                        block[rows[hit_indices]]
                    ] = True
            stack += child_masks.items()

    def fill(
        self, pool: CandidatePool, home: str, points: np.ndarray, radius: np.ndarray
    ) -> None:
        """Add each intersecting cell to the pool, skipping cells needed only by queries that the pool has evicted."""
        for cell_id, query_indices in self.touched(home, points, radius):
            if query_indices[0] < pool.served:
                cell = (
                    self.home_cell(cell_id) if cell_id == home else self._cell(cell_id)
                )
                if isinstance(cell, CellIndex):
                    pool.add(cell, query_indices[0])


@dataclass(frozen=True)
class _Search:
    """The executor-side logic of one search."""

    answer: Answer
    metric: Metric
    partitioning: Partitioning
    exclude_self: bool
    reach: float
    group_matches: int

    @property
    def k(self) -> int:
        return self.answer.k + self.exclude_self

    def only_visit(self, reference: pa.Table | None) -> Handler:
        """Return a search handler for a group that fits in a single cell, whose matches need no merging."""
        cell = (
            EmptyCellIndex()
            if reference is None
            else CellIndex(reference, self.k, self.metric, self.partitioning)
        )

        def search_batch(queries: pa.RecordBatch) -> Batches:
            for block, matches in cell.search(
                to_matrix(queries["features"]), reach=self.reach
            ):
                yield from self._answered(
                    _select_passthrough_columns(queries).take(block), matches
                )

        return search_batch

    def all_visits(self, stored_index: _StoredIndex, batches: Batches) -> Batches:
        """Search every cell that each query's search ball intersects. The input must be sorted by home cell."""
        index = _IndexReader(stored_index, self.k)
        for home, cell, queries in index.homes(batches):
            search_fn = (
                self._by_area
                if isinstance(cell, CellIndex) and self._pools(queries.num_rows)
                else self._from_home
            )
            yield from coalesce_batches(
                search_fn(index, home, cell, queries), OUTPUT_BYTES
            )

    def count_visits(self, stored_index: _StoredIndex, batches: Batches) -> Batches:
        """Count, per home cell, the queries resolved there, the unresolved queries and the cell visits those need."""
        index = _IndexReader(stored_index, self.k)
        for home, cell, queries in index.homes(batches):
            points, radius = to_matrix(queries["features"]), np.empty(queries.num_rows)
            for block, matches in cell.search(points, reach=self.reach):
                radius[block] = self._ball(matches)
            is_resolved = radius < np.asarray(queries["_margin"])
            num_visits = sum(
                len(indices)
                for _, indices in index.touched(
                    home, points[~is_resolved], radius[~is_resolved]
                )
            )
            counts = {
                "settled": [is_resolved.sum()],
                "unsettled": [(~is_resolved).sum()],
                "visits": [num_visits],
            }
            yield pa.record_batch({"home": [home], **counts})

    def _pools(self, num_queries: int) -> bool:
        """Return whether this search supports a candidate pool and has enough queries to justify building one."""
        supports_pooling = (
            self.reach == 1
            and self.metric is Euclidean
            and self.partitioning is Regions
            and self.k > POOLED_K
        )
        return (
            supports_pooling
            and num_queries * self.k >= MIN_POOLED_GROUPS * self.group_matches
        )

    def _by_area(
        self, index: _IndexReader, home: str, cell: CellIndex, queries: pa.RecordBatch
    ) -> Batches:
        """Resolve each query from its home cell if possible, else from its subregion's pool, else cell by cell."""
        points = to_matrix(queries["features"])
        passthrough = _select_passthrough_columns(queries)
        is_pending = np.ones(queries.num_rows, bool)
        build_fine_index = partial(CellIndex, k=self.k, metric=self.metric, fine=True)

        def resolve_queries(
            cell_index: CellIndex, query_indices: np.ndarray
        ) -> Batches:
            is_pending[query_indices] = False
            for block, matches in (
                cell_index.search(points[query_indices], radius[query_indices])
                if len(query_indices)
                else ()
            ):
                yield from self._answered(
                    passthrough.take(query_indices[block]), matches
                )

        # Clear the cell cache to free memory for the fine-grained home index, and then for each pool.
        index.other_cell.cache_clear()
        fine_index = build_fine_index(cell.take(slice(None)))
        radius = fine_index.bounds(points)
        regions = fine_index.regions
        yield from resolve_queries(
            fine_index, np.flatnonzero(radius < np.asarray(queries["_margin"]))
        )
        del fine_index

        pool_capacity = CELL_BYTES // (
            8 * (4 + points.shape[1] + cell.targets.shape[1])
        )
        subregion_depth = min(
            regions.depth, (POOL_TO_AREA * len(cell.ids) // pool_capacity).bit_length()
        )
        is_outlier = np.isinf(radius)
        for _, subregion in group_indices_by_label(
            regions.locate(points) >> (regions.depth - subregion_depth)
        ):
            is_outlier[subregion] |= radius[subregion] / WIDE_RADIUS_FACTOR > np.median(
                np.unique(radius[subregion])
            )
            query_indices = subregion[is_pending[subregion] & ~is_outlier[subregion]]
            query_indices = query_indices[
                np.argsort(radius[query_indices], kind="stable")
            ]
            if self._pools(len(query_indices)):
                pool = CandidatePool(
                    regions, points[query_indices], radius[query_indices], pool_capacity
                )
                index.fill(pool, home, points[query_indices], radius[query_indices])
                if self._pools(pool.served):
                    yield from resolve_queries(
                        build_fine_index(pool.drained()), query_indices[: pool.served]
                    )
        for fallback_mask in (is_pending & ~is_outlier, is_pending & is_outlier):
            if fallback_mask.any():
                yield from self._from_home(
                    index, home, cell, queries.filter(fallback_mask)
                )

    def _from_home(
        self,
        index: _IndexReader,
        home: str,
        cell: CellIndex | EmptyCellIndex,
        queries: pa.RecordBatch,
    ) -> Batches:
        """Search the home cell, then search other cells for the unresolved queries, in groups.

        A cell yields matches leaf by leaf, so a group's queries are close together and intersect few other cells.
        """
        points = to_matrix(queries["features"])
        margins = np.asarray(queries["_margin"])
        passthrough = _select_passthrough_columns(queries)
        pending_indices, home_matches = [], []

        def flush_pending() -> Batches:
            query_indices = np.concatenate(pending_indices)
            matches = Matches.joined(home_matches)
            del pending_indices[:], home_matches[:]
            return self._answered(
                passthrough.take(query_indices),
                self._completed(index, home, points[query_indices], matches),
            )

        for block, matches in cell.search(points, reach=self.reach):
            is_resolved = self._ball(matches) < margins[block]
            yield from self._answered(
                passthrough.take(block[is_resolved]), matches.of_queries(is_resolved)
            )
            if not is_resolved.all():
                pending_indices.append(block[~is_resolved])
                home_matches.append(matches.of_queries(~is_resolved))
            if sum(map(len, pending_indices)) * self.k >= self.group_matches:
                yield from flush_pending()
        if pending_indices:
            yield from flush_pending()

    def _completed(
        self, index: _IndexReader, home: str, points: np.ndarray, home_matches: Matches
    ) -> Matches:
        """Return the k nearest rows across all intersecting cells. An approximate search revisits the home cell."""
        all_indices = np.arange(len(points))
        radius = home_matches.radius(self.k)
        is_exact = self.reach == 1
        candidates = [
            (all_indices, home_matches if is_exact else home_matches.first(0))
        ]
        num_buffered = 0
        for cell_id, query_indices in index.touched(
            home, points, self._ball(home_matches)
        ):
            if cell_id == home and is_exact:
                continue
            cell = (
                index.home_cell(cell_id)
                if cell_id == home
                else index.other_cell(cell_id)
            )
            for block, matches in cell.search(
                points[query_indices], radius[query_indices]
            ):
                candidates.append((query_indices[block], matches))
                num_buffered += len(block) + len(matches.ids)
                if num_buffered > self.group_matches:
                    candidates = [
                        (all_indices, Matches.gather(candidates, len(points), self.k))
                    ]
                    num_buffered = 0
                    radius = np.minimum(radius, candidates[0][1].radius(self.k))
        return Matches.gather(candidates, len(points), self.k)

    def _ball(self, matches: Matches) -> np.ndarray:
        """Return each query's search radius for other cells, scaled by ``reach``."""
        return matches.radius(self.k) * self.metric.cost(np.float64(self.reach))

    def _answered(self, queries: pa.RecordBatch, matches: Matches) -> Batches:
        if self.exclude_self:
            matches = matches.keep(
                matches.ids != np.asarray(queries["id"])[matches.owners]
            ).first(self.answer.k)
        has_matches = matches.counts > 0
        if not has_matches.all():
            queries = queries.filter(has_matches)
            matches = matches.of_queries(has_matches)
        if queries.num_rows:
            yield with_columns(
                queries,
                **{
                    self.answer.column: self.answer.summarize(
                        queries, matches, self.metric
                    )
                },
            )


def _select_passthrough_columns(queries: pa.RecordBatch) -> pa.RecordBatch:
    """Select the caller's columns that pass through to the output unchanged."""
    excluded_columns = ("features", "_cell", "_margin")
    return queries.select(
        [name for name in queries.schema.names if name not in excluded_columns]
    )
