"""Reproducible full-batch training with exact least squares or gradient descent."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame

from foldwise.kernels.arrow import iter_key_groups, to_matrix
from foldwise.kernels.linear import Triangle
from foldwise.kernels.network import (
    CHUNK_ROWS,
    Backpropagation,
    Network,
    build_l2_mask,
    squared_error_slope,
    add_bias_column,
)
from foldwise.kernels.updates import GradientDescent
from foldwise.operators.models import Model
from foldwise.runtime.session import get_parallelism
from foldwise.runtime.tasks import Batches, add_by_key, shared_weights, sum_partitions
from foldwise.runtime.workspace import Measured

# Below this many rows per task, startup overhead outweighs the gradient computation.
MIN_TASK_ROWS = 2500


def compress(samples: DataFrame, by: str = "0") -> dict[int, Triangle]:
    """Reduce ``features, targets`` in one pass to a triangular factor per value of the low-cardinality key ``by``."""

    def factorise_partition(batches: Batches) -> dict[int, Triangle]:
        factors = {}
        for batch in batches:
            for key, rows in iter_key_groups(batch.sort_by("part"), "part"):
                factor = Triangle.of(
                    to_matrix(rows["features"]), to_matrix(rows["targets"])
                )
                factors = add_by_key(factors, {key: factor})
        return factors

    num_partitions = get_parallelism(samples.sparkSession)
    keyed_samples = samples.selectExpr(f"{by} AS part", "features", "targets").coalesce(
        num_partitions
    )
    return sum_partitions(keyed_samples, factorise_partition, num_partitions)


def fit_least_squares(factor: Triangle) -> Model:
    """Fit a least-squares affine model, including its scaler, from a triangular factor."""
    return _build_affine_model(factor, factor.solve())


def train_linear(
    factor: Triangle, optimizer: str, learning_rate: float, epochs: int
) -> tuple[Model, list[float]]:
    """Train an affine model from zero weights and return it with the mean squared error after each step.

    The triangular factor gives the same gradient as the samples, so they do not need to be read again.
    """
    inputs, targets = factor.inputs, factor.targets
    num_values = factor.rows * targets.shape[1]
    solver = GradientDescent(
        np.zeros((inputs.shape[1], targets.shape[1])), optimizer, learning_rate
    )
    losses = []
    for _ in range(epochs):
        solver.step(2 / num_values * inputs.T @ (inputs @ solver.weights - targets))
        losses.append(
            float(np.square(inputs @ solver.weights - targets).sum() / num_values)
        )
    return _build_affine_model(factor, solver.weights), losses


def train_models(
    samples: Measured,
    models: Sequence[Model],
    penalties: Sequence[float],
    optimizer: str,
    learning_rate: float,
    epochs: int,
) -> list[tuple[Model, list[float]]]:
    """Train models from their current weights and return each with its initial and per-step losses.

    All models share one pass over the unscaled ``samples`` per epoch. Empty input gives empty loss histories.
    """
    solvers = [
        GradientDescent(model.network.weights, optimizer, learning_rate)
        for model in models
    ]
    # Each model shares its weight array with its solver, which updates it in place.
    trainable_models = [
        replace(m, network=Network(m.network.widths, solver.weights))
        for m, solver in zip(models, solvers)
    ]
    loss_histories = [[] for _ in models]
    num_samples = samples.rows
    num_partitions = min(
        get_parallelism(samples.frame.sparkSession), 1 + num_samples // MIN_TASK_ROWS
    )
    train_df = (
        samples.frame.select("features", "targets")
        .repartition(num_partitions)
        .persist()
    )
    try:
        for epoch in range(epochs + 1 if num_samples else 0):
            sums = _sum_losses_and_gradients(train_df, num_partitions, trainable_models)
            for i, (model, l2, solver) in enumerate(
                zip(trainable_models, penalties, solvers)
            ):
                loss, gradient = sums[i][0] / num_samples, sums[i][1:] / num_samples
                loss_histories[i].append(float(loss + model.network.penalty(l2)))
                if epoch < epochs:
                    solver.step(
                        gradient
                        + 2 * l2 * build_l2_mask(model.network.widths) * solver.weights
                    )
    finally:
        train_df.unpersist()
    return list(zip(trainable_models, loss_histories))


def _sum_losses_and_gradients(
    samples: DataFrame, num_partitions: int, models: Sequence[Model]
) -> dict[int, np.ndarray]:
    def aggregate_partition(batches: Batches) -> dict[int, np.ndarray]:
        accumulators = [_LossAndGradient(model) for model in shared_models.value]
        for batch in batches:
            features = to_matrix(batch["features"])
            targets = to_matrix(batch["targets"])
            for acc in accumulators:
                acc.add(features, targets)
        return {i: acc.total for i, acc in enumerate(accumulators)}

    weight_bytes = sum(model.network.weights.nbytes for model in models)
    with shared_weights(samples.sparkSession, models, weight_bytes) as shared_models:
        return sum_partitions(
            samples, aggregate_partition, num_partitions, weight_bytes
        )


class _LossAndGradient:
    """Accumulate the squared error (summed over rows, averaged over outputs) followed by its gradient in ``total``."""

    def __init__(self, model: Model):
        self.model, network = model, model.network
        self.total = np.zeros(1 + len(network.weights))
        self._gradient_of = cache(
            partial(
                Backpropagation,
                network.weights[None],
                network.widths,
                slope=self._slope,
            )
        )

    def add(self, features: np.ndarray, targets: np.ndarray) -> None:
        inputs = add_bias_column((features - self.model.mean) / self.model.scale)
        split_indices = range(CHUNK_ROWS, len(inputs), CHUNK_ROWS)
        for input_chunk, target_chunk in zip(
            np.split(inputs, split_indices), np.split(targets, split_indices)
        ):
            self.total[1:] += self._gradient_of(len(input_chunk))(
                input_chunk[None], target_chunk, 1.0
            )[0]

    def _slope(self, outputs: np.ndarray, targets: np.ndarray) -> None:
        self.total[0] += np.square(outputs - targets).sum() / targets.shape[-1]
        squared_error_slope(outputs, targets)


def _build_affine_model(factor: Triangle, weights: np.ndarray) -> Model:
    return Model(
        factor.mean,
        factor.scale,
        Network((weights.shape[0] - 1, weights.shape[1]), weights.ravel()),
    )
