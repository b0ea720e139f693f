"""Tests that mini-batch steps reuse their buffers and epochs gather only the rows needed for upcoming steps."""

import tracemalloc

import numpy as np
import pytest

from foldwise.kernels import minibatch
from foldwise.kernels.minibatch import Lanes, init_training_state
from foldwise.kernels.network import (
    Backpropagation,
    Network,
    init_weights,
    squared_error_slope,
    add_bias_column,
)
from foldwise.presets import Config
from tests import brute_force

WIDTHS = (12, 64, 32, 4)


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_random_rows(count: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.random.default_rng(0).normal(size=(count, 16))
    return add_bias_column(values[:, :12], np.float32), values[:, 12:].astype(
        np.float32
    )


def make_lanes(*learning_rates: float) -> Lanes:
    configs = [Config("NN", WIDTHS[1:-1], lr, 1e-4) for lr in learning_rates]
    return Lanes.of_states(
        np.tile(init_training_state(WIDTHS, 0), (len(learning_rates), 1)),
        WIDTHS,
        configs,
        squared_error_slope,
    )


def test_backprop_allocates_less_than_one_hidden_layer():
    (inputs, targets), weights = (
        generate_random_rows(64),
        make_lanes(*[0.01] * 5).weights,
    )
    backprop = Backpropagation(weights, WIDTHS, 64, squared_error_slope)
    assert (
        measure_peak_bytes(lambda: backprop(inputs[None], targets, 1 / 64))
        < 5 * 64 * 32 * weights.itemsize
    )


def test_epoch_does_not_copy_shard():
    (inputs, targets), lanes, row_order = (
        generate_random_rows(60_000),
        make_lanes(0.01),
        np.arange(60_000),
    )
    assert (
        measure_peak_bytes(lambda: lanes.run_epoch(inputs, targets, [row_order]))
        < inputs.nbytes
    )


@pytest.mark.parametrize("rows", [16, 64])
def test_wide_layer_gradients_match_reference_across_batch_sizes(rows):
    (inputs, targets), weights = generate_random_rows(rows), init_weights(WIDTHS, 0)
    inputs = inputs.astype(np.float64)
    parameters = [
        param
        for layer in Network(WIDTHS, weights).layers
        for param in (layer[:-1], layer[-1])
    ]
    expected = np.concatenate(
        brute_force.compute_gradients(parameters, inputs[:, :-1], targets, 0), axis=None
    )
    gradient = Backpropagation(weights[None], WIDTHS, rows, squared_error_slope)(
        inputs[None], targets, 1 / rows
    )
    assert gradient[0] == pytest.approx(expected, abs=1e-12)


def test_training_state_is_identical_across_gather_sizes(monkeypatch):
    def train(gather_size: int) -> list:
        monkeypatch.setattr(minibatch, "GATHERED_ROWS", gather_size)
        lanes = make_lanes(0.01, 0.001, 0.01)
        for _ in range(2):
            lanes.run_epoch(
                *generate_random_rows(500),
                [np.arange(500), np.arange(70, 300), np.arange(0)],
            )
        return lanes.states.tolist()

    buffer_size = np.getbufsize()
    assert train(1) == train(300) == train(10**6)
    assert np.getbufsize() == buffer_size
