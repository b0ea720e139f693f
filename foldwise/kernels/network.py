"""Dense networks with ReLU activations between layers. A linear model is a network with no hidden layers.

A network's weights are stored layer by layer in one flat vector. Each layer holds its kernel, one row per input,
followed by a bias row, so inputs with a trailing column of ones need only a single matrix product.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Rows per matrix product: large enough for full throughput, small enough to fit in the CPU cache.
CHUNK_ROWS = 256
CACHE_LINE_BYTES = 64

LossGradientFn = Callable[[np.ndarray, np.ndarray], None]


def count_weights(widths: Sequence[int]) -> int:
    return sum((fan_in + 1) * units for fan_in, units in pairwise(widths))


def get_layer_views(weights: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Split the last axis of ``weights`` into one view per layer, each of shape ``(..., fan_in + 1, units)``."""
    views, start = [], 0
    for fan_in, units in pairwise(widths):
        end = start + (fan_in + 1) * units
        views.append(
            weights[..., start:end].reshape(*weights.shape[:-1], fan_in + 1, units)
        )
        start = end
    return views


def init_weights(widths: Sequence[int], seed: int) -> np.ndarray:
    """Return flat weights with Glorot uniform kernels (Glorot and Bengio, 2010) and zero biases."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(count_weights(widths))
    for layer in get_layer_views(weights, widths):
        limit = np.sqrt(6 / sum(layer[:-1].shape))
        layer[:-1] = rng.uniform(-limit, limit, layer[:-1].shape)
    return weights


def build_l2_mask(widths: Sequence[int]) -> np.ndarray:
    """Return a mask of the weights subject to the L2 penalty: the kernels of all layers but the last."""
    mask = np.zeros(count_weights(widths), bool)
    for layer in get_layer_views(mask, widths)[:-1]:
        layer[:-1] = True
    return mask


def add_bias_column(features: np.ndarray, dtype=np.float64) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))]).astype(dtype)


def aligned(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy. With NumPy's default alignment, SIMD loads and stores can span two lines."""
    buffer = np.empty(values.nbytes + CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        values.shape, values.dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES
    )
    copy[...] = values
    return copy


@dataclass(frozen=True)
class Network:
    """A dense network defined by its layer widths, from input to output, and a flat weight vector."""

    widths: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def of_layers(cls, layers: Sequence[tuple]) -> "Network":
        """Build a network from ``(kernel, bias)`` pairs."""
        widths = (len(layers[0][0]), *(len(bias) for _, bias in layers))
        return cls(
            widths,
            np.concatenate(
                [np.vstack([kernel, bias]) for kernel, bias in layers], axis=None
            ),
        )

    @property
    def layers(self) -> list[np.ndarray]:
        return get_layer_views(self.weights, self.widths)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Run a forward pass. The summation order is fixed, so a row's outputs are bitwise identical in any batch."""
        outputs = np.empty((len(features), self.widths[-1]))
        for start in range(0, len(features), CHUNK_ROWS):
            activations = np.ascontiguousarray(features[start : start + CHUNK_ROWS].T)
            for depth, layer in enumerate(self.layers):
                inputs = np.maximum(activations, 0) if depth else activations
                activations = np.repeat(layer[-1, :, None], inputs.shape[1], axis=1)
                for weights, values in zip(layer[:-1, :, None], inputs):
                    activations += weights * values
            outputs[start : start + CHUNK_ROWS] = activations.T
        return outputs

    def estimate(self, features: np.ndarray) -> np.ndarray:
        """Run a much faster, matmul-based ``predict`` for aggregate errors. The low-order bits depend on the batch."""
        *hidden_layers, output_layer = self.layers
        outputs = np.empty((len(features), self.widths[-1]))
        zero_buffers = [
            np.zeros((min(len(features), CHUNK_ROWS), units))
            for units in self.widths[1:-1]
        ]
        for start in range(0, len(features), CHUNK_ROWS):
            activations = features[start : start + CHUNK_ROWS]
            for layer, zeros in zip(hidden_layers, zero_buffers):
                activations = activations @ layer[:-1]
                activations += layer[-1]
                np.maximum(activations, zeros[: len(activations)], out=activations)
            outputs[start : start + CHUNK_ROWS] = (
                activations @ output_layer[:-1] + output_layer[-1]
            )
        return outputs

    def penalty(self, l2: float) -> float:
        return l2 * sum(
            float(np.square(layer[:-1], dtype=np.float64).sum())
            for layer in self.layers[:-1]
        )


def squared_error_slope(outputs: np.ndarray, targets: np.ndarray) -> None:
    """Overwrite ``outputs`` with the gradient of the squared error, averaged over the outputs."""
    outputs -= targets
    outputs *= 2 / outputs.shape[-1]


def log_loss_slope(logits: np.ndarray, labels: np.ndarray) -> None:
    """Overwrite ``logits`` with the gradient of the log loss. The sigmoid uses tanh to avoid overflow."""
    np.subtract(0.5 * np.tanh(0.5 * logits) + 0.5, labels, out=logits)


def hinge_slope(margins: np.ndarray, labels: np.ndarray) -> None:
    """Overwrite ``margins`` with the gradient of the hinge loss, for labels 0 and 1."""
    gradient_sign = 1 - 2 * labels
    np.multiply(gradient_sign, gradient_sign * margins > -1, out=margins)


class _HiddenLayer:
    """Buffers for one ReLU layer across several networks, with views of the next layer's weights and gradients."""

    def __init__(
        self,
        layer: np.ndarray,
        next_layer: np.ndarray,
        next_gradients: np.ndarray,
        rows: int,
    ):
        num_networks = len(layer)
        units = layer.shape[-1]
        outputs = next_layer.shape[-1]
        self.layer = layer
        self.kernel_above = next_layer[:, :-1].mT
        self.slopes_above = next_gradients
        self.signal = aligned(np.ones((num_networks, rows, units + 1), layer.dtype))
        # np.maximum is three times as fast on two arrays as on an array and a scalar.
        self.zeros, self.fired = aligned(0 * self.signal), aligned(self.signal > 0)
        self.units, self.units_fired, self.transposed = (
            self.signal[..., :-1],
            self.fired[..., :-1],
            self.signal.mT,
        )
        self.delta, self.gate = aligned(self.units), aligned(self.units)
        # BLAS multiplies by a transposed kernel twice as fast if the other operand is also transposed. Otherwise it
        # only has a fast path for small results with a long inner dimension.
        has_fast_path = outputs == 1 or (rows * units <= 1024 and outputs >= 32)
        self.turned = (
            None
            if has_fast_path
            else aligned(np.zeros((num_networks, outputs, rows), layer.dtype)).mT
        )
        self.product = np.multiply if outputs == 1 else np.matmul

    def forward(self, inputs: np.ndarray) -> np.ndarray:
        np.matmul(inputs, self.layer, out=self.units)
        return np.maximum(self.signal, self.zeros, out=self.signal)

    def backward(self, delta: np.ndarray) -> np.ndarray:
        """Compute the next layer's weight gradients and backpropagate its ``delta`` through the active units."""
        np.matmul(self.transposed, delta, out=self.slopes_above)
        if self.turned is not None:
            self.turned[...] = delta
            delta = self.turned
        self.product(delta, self.kernel_above, out=self.delta)
        np.greater(self.signal, self.zeros, out=self.fired)
        self.gate[...] = self.units_fired
        return np.multiply(self.delta, self.gate, out=self.delta)


class Backpropagation:
    """Computes gradients for several networks of the same shape at once, one per row of ``weights``.

    Each call reads the current ``weights``. Buffers are reused because mini-batch training makes millions of calls.
    """

    def __init__(
        self,
        weights: np.ndarray,
        widths: Sequence[int],
        rows: int,
        slope: LossGradientFn,
    ):
        self.slope = slope
        self.gradient = aligned(weights)
        layers = get_layer_views(weights, widths)
        self.slopes = get_layer_views(self.gradient, widths)
        self.hidden = [
            _HiddenLayer(*views, rows)
            for views in zip(layers, layers[1:], self.slopes[1:])
        ]
        self.last = layers[-1]

    def __call__(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray | float,
    ) -> np.ndarray:
        """Return the gradient of the weighted sum of per-row losses. ``inputs`` must end in a column of ones."""
        activations = inputs
        for layer in self.hidden:
            activations = layer.forward(activations)
        delta = activations @ self.last
        self.slope(delta, targets)
        delta *= sample_weights
        for layer in reversed(self.hidden):
            delta = layer.backward(delta)
        np.matmul(inputs.mT, delta, out=self.slopes[0])
        return self.gradient
