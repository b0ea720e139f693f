"""Newton's method for linear classifiers, using partial sums that can be aggregated across any number of shards.

Each sample is its features plus a bias term, negated if its label is 0. Its margin is its dot product with the weights.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from foldwise.kernels.network import add_bias_column

# Keeps the Hessian invertible for constant features and separable classes.
DAMPING = 1e-9
# A fit has converged once the actual or expected loss decrease falls below this.
MIN_IMPROVEMENT = 1e-7
# Smoothing width of the hinge loss. Smoothing increases a loss by at most half this value.
HINGE_SMOOTHING = 2e-3
# Fractions of the Newton step that are evaluated in a single pass over the data.
LINE_SEARCH_STEP_SIZES = (0.0, *(3.0**-power for power in range(9)))
MAX_LOCAL_STEPS = 100

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss of each margin, with its first and second derivatives."""
    error_prob = 0.5 - 0.5 * np.tanh(0.5 * margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def rounded_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = 1 - margins
    smooth_abs = np.hypot(slack, HINGE_SMOOTHING)
    return (
        (slack + smooth_abs) / 2,
        -(1 + slack / smooth_abs) / 2,
        HINGE_SMOOTHING**2 / (2 * smooth_abs**3),
    )


LOSSES = {"Linear": log_loss, "SVM": rounded_hinge}


class Newton(NamedTuple):
    """Solver state: the current weights and the next Newton step to evaluate."""

    weights: np.ndarray
    step: np.ndarray
    converged: bool = False

    def after(self, sums: np.ndarray) -> "Newton":
        """Apply the best step size evaluated by ``compute_line_search_sums`` and compute the next Newton step."""
        num_weights = len(self.weights)
        trials = sums.reshape(-1, 1 + num_weights + num_weights**2)
        best_index = np.nanargmin(trials[:, 0])
        step, expected_decrease = _newton_step(trials[best_index], num_weights)
        has_stalled = (
            len(trials) > 1 and trials[0, 0] - trials[best_index, 0] < MIN_IMPROVEMENT
        )
        return Newton(
            self.weights + LINE_SEARCH_STEP_SIZES[best_index] * self.step,
            step,
            bool(expected_decrease < MIN_IMPROVEMENT or has_stalled),
        )


def build_signed_features(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return add_bias_column(features) * (2 * labels - 1)[:, None]


def compute_line_search_sums(
    loss_fn: Loss,
    signed_features: np.ndarray,
    sample_weights: np.ndarray,
    state: Newton,
) -> np.ndarray:
    """Compute these samples' contribution to the mean loss, gradient and Hessian at each line search step size."""
    step_sizes = (
        LINE_SEARCH_STEP_SIZES if state.step.any() else LINE_SEARCH_STEP_SIZES[:1]
    )
    return np.concatenate(
        [
            _compute_loss_and_derivatives(
                loss_fn,
                signed_features,
                sample_weights,
                state.weights + step_size * state.step,
            )
            for step_size in step_sizes
        ]
    )


def fit_local_weights(
    loss_fn: Loss, signed_features: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit warm-start weights on these samples only, stopping at convergence or after ``MAX_LOCAL_STEPS``."""
    weights = np.zeros(signed_features.shape[1])
    sample_weights = sample_weights / sample_weights.sum()
    for _ in range(MAX_LOCAL_STEPS):
        sums = _compute_loss_and_derivatives(
            loss_fn, signed_features, sample_weights, weights
        )
        step, expected_decrease = _newton_step(sums, len(weights))
        if expected_decrease < MIN_IMPROVEMENT:
            break
        while sample_weights @ loss_fn(signed_features @ (weights + step))[0] > sums[0]:
            step /= 2
        weights = weights + step
    return weights


def _compute_loss_and_derivatives(
    loss_fn: Loss,
    signed_features: np.ndarray,
    sample_weights: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    losses, first_derivs, second_derivs = loss_fn(signed_features @ weights)
    hessian = (signed_features.T * (sample_weights * second_derivs)) @ signed_features
    return np.concatenate(
        [
            sample_weights @ losses,
            signed_features.T @ (sample_weights * first_derivs),
            hessian,
        ],
        axis=None,
    )


def _newton_step(sums: np.ndarray, num_weights: int) -> tuple[np.ndarray, float]:
    """Return the Newton step and expected loss decrease. Loss is non-negative, which caps the step in flat regions."""
    gradient = sums[1 : 1 + num_weights]
    hessian = sums[1 + num_weights :].reshape(num_weights, num_weights)
    step = -np.linalg.solve(hessian + DAMPING * np.eye(num_weights), gradient)
    expected_decrease = -(gradient @ step) / 2
    return (
        (step * sums[0] / expected_decrease, sums[0])
        if expected_decrease > sums[0]
        else (step, expected_decrease)
    )
