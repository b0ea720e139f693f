"""Nearest-neighbour regression and classification, with multiple values of k evaluated in a single search."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.decisions import POSITIVE_WHEN, family_class
from foldwise.functions.losses import euclidean_error
from foldwise.functions.vectors import MAX_UNROLLED_TERMS
from foldwise.kernels.distances import Metric
from foldwise.operators.neighbours import NeighbourIndex, TargetMeans
from foldwise.operators.shared_index import SharedIndex
from foldwise.operators.splits import held_out_rows, holdout, holdout_by_group
from foldwise.presets import HOLDOUT_SHARE
from foldwise.runtime.tasks import run_in_parallel
from foldwise.runtime.workspace import Measured, checkpoint

DATASET = "dataset_id"
# Every seed that shares an index adds a flag to its rows and matches.
SEEDS_PER_INDEX = 5


def regress(
    index: NeighbourIndex, queries: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Replace ``features`` with ``outputs``, the mean targets of the k nearest neighbours."""
    predictions = index.search(queries, TargetMeans([k]), reach=reach)
    return predictions.withColumn("outputs", F.expr("predictions[0]")).drop(
        "predictions"
    )


def compute_regression_errors(
    index: NeighbourIndex,
    queries: DataFrame,
    ks: Sequence[int],
    by: Sequence[str] = (),
    exclude_self: bool = False,
    reach: float = 1.0,
) -> DataFrame:
    """Return ``n`` and ``errors``, the mean Euclidean error for each k in ``ks``, per non-empty query group."""
    predictions = index.search(
        queries.select("id", "features", "targets", *by),
        TargetMeans(ks),
        exclude_self,
        reach,
    )
    width = (
        index.target_width
        if 0 < index.target_width * len(ks) <= MAX_UNROLLED_TERMS
        else None
    )
    # Average in one aggregation so that equal predictions give exactly equal errors and ties go to the smaller k.
    mean_errors = [
        F.avg(euclidean_error(f"predictions[{i}]", "targets", width))
        for i in range(len(ks))
    ]
    return (
        predictions.groupBy(*by)
        .agg(F.expr("count(*) AS n"), F.array(*mean_errors).alias("errors"))
        .filter("n > 0")
    )


def holdout_sweep(
    samples: Measured,
    ks: Sequence[int],
    holdout_fraction: float = HOLDOUT_SHARE,
    reach: float = 1.0,
) -> DataFrame:
    """Evaluate each k on a holdout split and return ``k, error, is_best``."""
    split = holdout(samples, holdout_fraction)
    index = NeighbourIndex(split.filter("split = 'train'"), max(ks))
    sweep = compute_regression_errors(
        index, split.filter("split = 'val'"), ks, reach=reach
    )
    return explode_errors_by_k(sweep, ks).select("k", "error", "is_best")


def holdout_errors_by_seed(
    samples: Measured, splits: Measured, seeds: Sequence[int], ks: Sequence[int]
) -> DataFrame:
    """Return ``n`` and ``errors`` per seed. ``splits`` contains the samples' ``holdout`` split for each ``seed``.

    Seeds share an index and a search. If held-out rows are so tightly clustered that one of them gets too few
    neighbours, that seed is re-evaluated on its own index.
    """
    sweeps, pending_seeds = [], set(seeds)
    for seed_batch in batched(seeds, SEEDS_PER_INDEX):
        jobs = (
            partial(held_out_rows, splits.frame.filter(f"seed = {seed:d}"), seed)
            for seed in seed_batch
        )
        holdout_sizes, conditions = zip(
            *run_in_parallel(samples.frame.sparkSession, *jobs)
        )
        if not 0 < max(holdout_sizes) < samples.rows:
            continue
        holdout_filters = dict(zip(seed_batch, conditions))
        index = SharedIndex(
            samples,
            max(ks),
            "seed",
            holdout_filters,
            1 - max(holdout_sizes) / samples.rows,
        )
        row_seeds = F.array_compact(
            F.array(
                *(
                    F.when(condition, seed)
                    for seed, condition in holdout_filters.items()
                )
            )
        )
        queries = samples.frame.filter(reduce(or_, conditions)).withColumn(
            "seed", row_seeds
        )
        sweep = checkpoint(compute_regression_errors(index, queries, ks, ["seed"]))
        completed_seeds = [
            row.seed
            for row in sweep.collect()
            if row.n == holdout_sizes[seed_batch.index(row.seed)]
        ]
        sweeps.append(sweep.filter(F.col("seed").isin(completed_seeds)))
        pending_seeds -= set(completed_seeds)
    if pending_seeds:
        pending_splits = splits.frame.filter(F.col("seed").isin(pending_seeds))
        index = NeighbourIndex(
            splits.projected(pending_splits.filter("split = 'train'")),
            max(ks),
            by="seed",
        )
        sweeps.append(
            compute_regression_errors(
                index, pending_splits.filter("split = 'val'"), ks, ["seed"]
            )
        )
    return reduce(DataFrame.unionByName, sweeps)


def build_label_index(
    labelled: DataFrame, k: int, metric: Metric, by: str | None = DATASET
) -> NeighbourIndex:
    """Build a neighbour index from ``id, features, label``. By default, each dataset is searched independently."""
    return NeighbourIndex(
        labelled.withColumn("targets", F.expr("array(double(label))")), k, metric, by
    )


def classify(index: NeighbourIndex, queries: DataFrame, k: int) -> DataFrame:
    """Replace ``features`` with ``vote``, the mean label of the k nearest neighbours, and the class ``prediction``."""
    votes = index.search(queries, TargetMeans([k])).withColumn(
        "vote", F.expr("predictions[0][0]")
    )
    return votes.withColumn("prediction", family_class("vote", "kNN")).drop(
        "predictions"
    )


def count_classification_errors(
    index: NeighbourIndex, queries: DataFrame, ks: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` and ``errors``, the misclassification count for each k in ``ks``, per dataset and query group.

    Queries with identical features get identical votes, so they are aggregated first and searched once.
    """
    distinct_queries = queries.groupBy(DATASET, *by, "features").agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS n"), F.expr("sum(label) AS ones")
    )
    error_exprs = [
        f"sum(if(predictions[{i}][0] {POSITIVE_WHEN['kNN']}, n - ones, ones))"
        for i in range(len(ks))
    ]
    predictions = index.search(distinct_queries, TargetMeans(ks))
    return predictions.groupBy(DATASET, *by).agg(
        F.expr("sum(n) AS n"), F.expr(f"array({', '.join(error_exprs)}) AS errors")
    )


def holdout_sweep_by_dataset(
    samples: DataFrame,
    ks: Sequence[int],
    metric: Metric,
    holdout_fraction: float = HOLDOUT_SHARE,
) -> DataFrame:
    """Classify each dataset's holdout split and return its ``k, effective_k, n_val, error_rate, is_best``."""
    split = checkpoint(holdout_by_group(samples, DATASET, holdout_fraction))
    index = build_label_index(split.filter("split = 'train'"), max(ks), metric)
    sweep = count_classification_errors(
        index, split.filter("split = 'val'"), ks, ["n_train"]
    )
    return explode_errors_by_k(sweep, ks).selectExpr(
        DATASET,
        "k",
        "int(least(k, n_train)) AS effective_k",
        "n AS n_val",
        "error / n AS error_rate",
        "is_best",
    )


def explode_errors_by_k(sweep: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Explode ``errors`` into ``place, k, error`` rows. ``is_best`` flags the smallest k with the lowest error."""
    error_structs = ", ".join(
        f"struct(errors[{i}] AS error, {k:d} AS k)" for i, k in enumerate(ks)
    )
    exploded = sweep.selectExpr("*", f"array({error_structs}) AS choices").selectExpr(
        "*", "posexplode(choices) AS (place, choice)"
    )
    passthrough_cols = [name for name in sweep.columns if name != "errors"]
    return exploded.selectExpr(
        *passthrough_cols,
        "place",
        "choice.k",
        "choice.error",
        "choice = array_min(choices) AS is_best",
    )


def get_best_k(sweep: DataFrame) -> int | None:
    """Return the best k from a single-dataset sweep, or None if there were too few rows for a holdout split."""
    return next((row.k for row in sweep.filter("is_best").collect()), None)
