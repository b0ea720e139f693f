"""Tests that training steps flush subnormals to zero and restore the caller's floating-point mode."""

from contextlib import nullcontext

import numpy as np
import pytest

from foldwise.kernels import minibatch
from foldwise.kernels.network import Network
from foldwise.kernels.subnormals import SUPPORTS_FLUSH_TO_ZERO, subnormals_flushed
from foldwise.kernels.updates import Adam
from tests.test_step_costs import WIDTHS, make_lanes, generate_random_rows

MIN_NORMAL_FLOAT32 = np.finfo(np.float32).tiny


def run_long_epoch() -> np.ndarray:
    """Run a short epoch, then 1,500 steps with the first hidden unit inactive, and return the training states."""
    (inputs, targets), lanes = generate_random_rows(48_000), make_lanes(0.01)
    lanes.run_epoch(inputs, targets, [np.arange(320)])
    Network(WIDTHS, lanes.weights[0]).layers[0][-1, 0] = -100
    lanes.run_epoch(inputs, targets, [np.arange(48_000)])
    return lanes.states


@pytest.mark.skipif(
    not SUPPORTS_FLUSH_TO_ZERO, reason="this platform keeps subnormal numbers"
)
def test_long_epoch_produces_no_subnormals(monkeypatch):
    subnormal_counts, original_apply = [], Adam.apply

    def apply_and_count_subnormals(
        weights, gradient, first_moment, second_moment, *factors
    ):
        original_apply(weights, gradient, first_moment, second_moment, *factors)
        # Compare bit patterns because floating-point comparisons would treat subnormals as zero here.
        magnitudes = (
            np.concatenate([weights, first_moment, second_moment]).view(np.uint32)
            & 0x7FFFFFFF
        )
        subnormal_counts.append(
            np.count_nonzero(
                (magnitudes > 0) & (magnitudes < MIN_NORMAL_FLOAT32.view(np.uint32))
            )
        )

    monkeypatch.setattr(Adam, "apply", apply_and_count_subnormals)
    run_long_epoch()
    assert subnormal_counts == [0] * 1510


def test_flush_to_zero_does_not_change_final_state(monkeypatch):
    flushed_states = run_long_epoch()
    monkeypatch.setattr(minibatch, "subnormals_flushed", nullcontext)
    assert flushed_states.tolist() == run_long_epoch().tolist()


def test_floating_point_mode_is_restored_after_exception():
    with pytest.raises(KeyError), subnormals_flushed():
        raise KeyError
    assert (np.full(32, MIN_NORMAL_FLOAT32) / 4 > 0).all()
