"""Vectorised mini-batch training of several small networks on one shard.

A step on 32 rows is so short that interpreter overhead would dominate. Networks of the same shape are therefore
stacked and updated together, with one lane per search configuration or per dataset of a classifier job.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from foldwise.kernels.network import (
    Backpropagation,
    LossGradientFn,
    aligned,
    init_weights,
    build_l2_mask,
    count_weights,
)
from foldwise.kernels.subnormals import subnormals_flushed
from foldwise.kernels.updates import OPTIMIZER_CLASSES
from foldwise.presets import Config

PRECISION = np.float32
# The weights and moment estimates of dead units decay towards the subnormal range, which is slow on many CPUs.
FLUSH_TO_ZERO_THRESHOLD = 1e-30
# Number of rows, across all lanes, to prefetch at a time for upcoming steps.
GATHERED_ROWS = 2**13
# To broadcast a per-lane factor, NumPy first copies lanes shorter than its ufunc buffer, which only helps tiny lanes.
BUFFER_VALUES = 1024


def init_training_state(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return the initial weights, both optimizer moments and the step count as one vector to average across shards."""
    return np.concatenate(
        [init_weights(widths, seed), np.zeros(2 * count_weights(widths) + 1)]
    )


class Lanes:
    """Networks that share layer widths, batch size and optimizer, each with its own state, learning rate and L2 penalty.

    The weights, first and second moments and step counts each have one row per lane and are copied on construction.
    """

    def __init__(
        self,
        weights: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
        step_counts: np.ndarray,
        widths: Sequence[int],
        configs: Sequence[Config],
        slope: LossGradientFn,
    ):
        self.weights, self.first, self.second, self.steps = map(
            aligned, (weights, first_moment, second_moment, step_counts)
        )
        self.widths, self.slope = widths, slope
        self.batch = configs[0].batch
        self.update = OPTIMIZER_CLASSES[configs[0].optimizer]
        self.rates = np.array([config.lr for config in configs])
        decay = 2 * np.outer([config.l2 for config in configs], build_l2_mask(widths))
        self.decay = aligned(decay.astype(weights.dtype)) if decay.any() else None
        self._shrinkage = aligned(weights)
        self._backpropagations: dict[int, Backpropagation] = {}

    @classmethod
    def of_states(
        cls,
        states: np.ndarray,
        widths: Sequence[int],
        configs: Sequence[Config],
        slope: LossGradientFn,
    ) -> "Lanes":
        """Build lanes from state vectors in the ``init_training_state`` layout, one per row."""
        parts = (part.astype(PRECISION) for part in np.split(states[:, :-1], 3, axis=1))
        return cls(*parts, states[:, -1].astype(np.float64), widths, configs, slope)

    @property
    def states(self) -> np.ndarray:
        return np.column_stack([self.weights, self.first, self.second, self.steps])

    @states.setter
    def states(self, states: np.ndarray) -> None:
        self.weights[:], self.first[:], self.second[:] = np.split(
            states[:, :-1], 3, axis=1
        )
        self.steps[:] = states[:, -1]

    def run_epoch(
        self, inputs: np.ndarray, targets: np.ndarray, row_orders: Sequence[np.ndarray]
    ) -> None:
        """Train for one epoch. ``row_orders`` holds either one shared row order or one per lane, longest first."""
        num_steps = np.broadcast_to(
            [-(-len(order) // self.batch) for order in row_orders], len(self.weights)
        )
        row_indices = np.full(
            (len(row_orders), num_steps[0] * self.batch), -1, np.int32
        )
        for lane_rows, order in zip(row_indices, row_orders):
            lane_rows[: len(order)] = order
        row_indices = row_indices.reshape(
            len(row_orders), num_steps[0], self.batch
        ).swapaxes(0, 1)
        momentum_steps = self.steps * self.first.any(axis=1)

        steps_per_chunk = max(1, GATHERED_ROWS // (len(row_orders) * self.batch))
        for start, end in pairwise(
            np.union1d(np.arange(0, num_steps[0], steps_per_chunk), num_steps)
        ):
            num_active = int((num_steps >= end).sum())
            step_offsets = np.arange(start + 1, end + 1)[:, None]
            timesteps = (
                self.steps[:num_active] + step_offsets,
                momentum_steps[:num_active] + step_offsets,
            )
            factors = self.update.factors(self.rates[:num_active], *timesteps)
            self._run_steps(
                num_active,
                self._gathered(
                    inputs, targets, row_indices[start:end, :num_active], factors
                ),
            )
        self.steps += num_steps
        for values in (self.weights, self.first, self.second):
            values[np.abs(values) < FLUSH_TO_ZERO_THRESHOLD] = 0

    def _gathered(
        self, inputs: np.ndarray, targets: np.ndarray, rows: np.ndarray, factors: tuple
    ) -> Iterator[tuple]:
        """Gather each step's inputs, targets, sample weights and optimizer factors. Row index -1 marks padding."""
        dtype = self.weights.dtype
        valid_mask = (rows >= 0)[..., None]
        sample_weights = (
            valid_mask / np.maximum(valid_mask.sum(axis=2, keepdims=True), 1)
        ).astype(dtype)
        sample_weights = sample_weights.repeat(targets.shape[1], axis=-1)
        # Collapse a factor shared by all lanes so that it is applied in one operation instead of per lane.
        factors = (
            factor[:, :1] if (factor == factor[:, :1]).all() else factor
            for factor in factors
        )
        step_factors = (factor.astype(dtype)[..., None] for factor in factors)
        return zip(
            inputs.take(rows, axis=0),
            targets.take(rows, axis=0),
            sample_weights,
            *step_factors
        )

    def _run_steps(self, num_active: int, batches: Iterator[tuple]) -> None:
        """Run optimizer steps on the first ``num_active`` lanes; the others have no rows left in this epoch."""
        weights = self.weights[:num_active]
        first_moment = self.first[:num_active]
        second_moment = self.second[:num_active]
        decay = None if self.decay is None else self.decay[:num_active]
        l2_gradient = self._shrinkage[:num_active]
        if num_active not in self._backpropagations:
            self._backpropagations[num_active] = Backpropagation(
                weights, self.widths, self.batch, self.slope
            )
        compute_gradient = self._backpropagations[num_active]
        apply_update = self.update.apply
        # Exiting np.errstate() restores the ufunc buffer size.
        with np.errstate(), subnormals_flushed():
            np.setbufsize(BUFFER_VALUES)
            for inputs, targets, sample_weights, step_size, epsilon in batches:
                gradient = compute_gradient(inputs, targets, sample_weights)
                if decay is not None:
                    gradient += np.multiply(decay, weights, out=l2_gradient)
                apply_update(
                    weights, gradient, first_moment, second_moment, step_size, epsilon
                )
