"""A nearest-neighbour index and search shared by problems that hold out different rows of the same table.

Each indexed row has one training-set flag per problem appended to its targets. A query over-fetches more than k
neighbours in a single search of all rows, and each problem that holds out the query keeps the first k that belong to
its training set. These are exactly the k neighbours that a dedicated index would return. A query with too few
training neighbours gets no result for that problem.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.kernels.arrow import to_list_array, to_vector_array
from foldwise.kernels.distances import Metric
from foldwise.kernels.nearest import Matches
from foldwise.operators.neighbours import NeighbourIndex, TargetMeans
from foldwise.runtime.workspace import Measured

# Upper bound on the probability that any query of a problem has too few neighbours, assuming a random holdout.
SHORTFALL_PROBABILITY = 1e-2


class SharedIndex(NeighbourIndex):
    """Index shared by the problems in ``held_out``, which maps each problem to a predicate for its held-out rows.

    Every problem must train on at least ``train_fraction`` of the rows, a value strictly between 0 and 1.
    """

    def __init__(
        self,
        samples: Measured,
        k: int,
        problem: str,
        held_out: Mapping[int, Column],
        train_fraction: float,
    ):
        train_flags = F.array(
            *((~condition).cast("double") for condition in held_out.values())
        )
        flagged = samples.projected(
            samples.frame.withColumn("targets", F.concat("targets", train_flags))
        )
        super().__init__(
            flagged, _estimate_required_neighbours(k, train_fraction, samples.rows)
        )
        self.problem = problem
        self.problems = tuple(held_out)

    def search(
        self,
        queries: DataFrame,
        aggregator: TargetMeans,
        exclude_self: bool = False,
        reach: float = 1.0,
    ) -> DataFrame:
        """Return one row per query and problem listed in its ``problem`` column, omitting pairs with no result."""
        if exclude_self or reach != 1:
            raise ValueError(
                "a shared index gives exact neighbours only, and excludes none"
            )
        results = super().search(
            queries, _MeansByProblem(aggregator.ks, self.k, self.problem, self.problems)
        )
        passthrough_cols = [
            name
            for name in results.columns
            if name not in (self.problem, aggregator.column)
        ]
        exploded = results.select(
            *passthrough_cols, F.inline(F.arrays_zip(self.problem, aggregator.column))
        )
        return exploded.filter(F.size(aggregator.column) > 0)

    @property
    def target_width(self) -> int:
        return super().target_width - len(self.problems)

    @property
    def _group_matches(self) -> int:
        """Match limit per group, reduced because the flags increase the size of each match."""
        return super()._group_matches // (
            2 + math.ceil(len(self.problems) / (2 + self.target_width))
        )


def _estimate_required_neighbours(k: int, train_fraction: float, row_count: int) -> int:
    """How many neighbours have k known ones among them for every held-out row, by the Chernoff bound."""
    min_exponent = math.log((1 - train_fraction) * row_count / SHORTFALL_PROBABILITY)

    def chernoff_exponent(n: int) -> float:
        return k * math.log(k / (n * train_fraction)) + (n - k) * math.log(
            (n - k) / (n * (1 - train_fraction))
        )

    return next(
        n
        for n in count(1 + int(k / train_fraction))
        if chernoff_exponent(n) >= min_exponent
    )


@dataclass(frozen=True)
class _MeansByProblem:
    """``TargetMeans`` for each problem a query lists; empty if the ``k`` matches include too few training rows."""

    ks: Sequence[int]
    k: int
    problem: str
    problems: Sequence[int]
    column = TargetMeans.column
    kind = pa.list_(TargetMeans.kind)

    def summarize(
        self, queries: pa.RecordBatch, matches: Matches, metric: Metric
    ) -> pa.Array:
        problem_lists = queries[self.problem]
        max_k = max(self.ks)
        query_idx = np.asarray(problem_lists.value_parent_indices())
        problems = np.asarray(problem_lists.flatten())
        # Every query has the same number of matches: k, or the total row count if that is smaller.
        num_matches = matches.counts[0]
        width = matches.targets.shape[1] - len(self.problems)
        means = np.zeros((len(query_idx), len(self.ks), width))
        has_result = np.zeros(len(query_idx), bool)
        for flag_idx, problem in enumerate(self.problems, width):
            pair_idx = np.flatnonzero(problems == problem)
            is_train = (
                matches.targets[:, flag_idx].reshape(-1, num_matches)[
                    query_idx[pair_idx]
                ]
                > 0
            )
            ranks = is_train.cumsum(axis=1)
            effective_k = (
                max_k if num_matches == self.k else min(max_k, ranks.max(initial=1))
            )
            is_complete = ranks[:, -1] >= effective_k
            match_idx = num_matches * query_idx[
                pair_idx[is_complete], None
            ] + np.arange(num_matches)
            nearest_idx = match_idx[
                (is_train & (ranks <= effective_k))[is_complete]
            ].reshape(-1, effective_k)
            sums = matches.targets.take(nearest_idx, axis=0)[:, :, :width].cumsum(
                axis=1
            )
            ks = np.minimum(self.ks, effective_k)
            means[pair_idx[is_complete]], has_result[pair_idx] = (
                sums[:, ks - 1] / ks[:, None],
                is_complete,
            )
        means_by_k = to_vector_array(means[has_result].reshape(-1, width))
        return to_list_array(
            to_list_array(means_by_k, len(self.ks) * has_result),
            np.asarray(problem_lists.value_lengths()),
        )
