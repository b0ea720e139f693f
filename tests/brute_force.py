"""NumPy reference implementations of the jobs, written for clarity and sharing no code with them."""

import hashlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from foldwise.sources import samples_sql
from tests.comparison import run_sql

FEATURES = samples_sql.FEATURES
TARGETS = samples_sql.TARGETS
OUTPUTS = samples_sql.OUTPUTS
ATTRIBUTES = samples_sql.ATTRIBUTES


def fetch_sorted_rows(tables_dir: str, relation: str, order_by: str) -> pd.DataFrame:
    return run_sql(tables_dir, f"FROM {relation} ORDER BY {order_by}").to_pandas()


def read_records(path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def read_export_lines(export_dir) -> list[str]:
    return "".join(
        part.read_text() for part in sorted(Path(export_dir).glob("part-*"))
    ).splitlines()


def get_shuffled_indices(ids) -> np.ndarray:
    return np.argsort([hashlib.md5(f"42:{key}".encode()).hexdigest() for key in ids])


def standardise(values: np.ndarray, train_values: np.ndarray) -> np.ndarray:
    return (values - train_values.mean(axis=0)) / (train_values.std(axis=0) + 1e-8)


def mee(predicted, actual) -> float:
    return np.linalg.norm(np.asarray(predicted) - np.asarray(actual), axis=1).mean()


def predict_knn(
    train_features: np.ndarray, targets: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Average the targets of each query's k nearest neighbours. ``train_features`` must be sorted by ID."""
    neighbours = (
        np.argsort(np.square(train_features - query).sum(axis=1), kind="stable")[:k]
        for query in queries
    )
    return np.array([targets[indices].mean(axis=0) for indices in neighbours])


def predict_least_squares(
    train_features: np.ndarray, targets: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Predict with an ordinary least squares fit. ``train_features`` must be centred."""
    return queries @ np.linalg.lstsq(train_features, targets - targets.mean(axis=0))[
        0
    ] + targets.mean(axis=0)


def forward(model: dict, features: np.ndarray) -> np.ndarray:
    activation = (features - model["feature_mean"]) / model["feature_scale"]
    for i, layer in enumerate(model["layers"]):
        activation = (np.maximum(activation, 0) if i else activation) @ np.array(
            layer["kernel"]
        ) + layer["bias"]
    return activation


def compute_objective(
    model: dict, features: np.ndarray, targets: np.ndarray, l2: float
) -> float:
    penalty = sum(np.square(layer["kernel"]).sum() for layer in model["layers"][:-1])
    return np.square(forward(model, features) - targets).mean() + l2 * penalty


def compute_gradients(
    parameters: list[np.ndarray], inputs: np.ndarray, targets: np.ndarray, l2: float
) -> list[np.ndarray]:
    """Return the gradients of the L2-regularised MSE. Kernels and biases alternate, as in ``parameters``."""
    activations = [inputs]
    for kernel, bias in zip(parameters[:-2:2], parameters[1:-2:2]):
        activations.append(np.maximum(activations[-1] @ kernel + bias, 0))
    delta = (
        2 * (activations[-1] @ parameters[-2] + parameters[-1] - targets) / targets.size
    )
    gradients = []
    for activation, kernel in zip(activations[::-1], parameters[-2::-2]):
        gradients = [
            activation.T @ delta + (2 * l2 * kernel if gradients else 0),
            delta.sum(axis=0),
            *gradients,
        ]
        delta = delta @ kernel.T * (activation > 0)
    return gradients


class Optimizer:
    """Textbook implementations of the Adam, RMSprop and SGD update rules."""

    def __init__(self, name: str, learning_rate: float, parameters: list[np.ndarray]):
        self.name = name
        self.rate = learning_rate
        self.parameters = parameters
        self.steps = 0
        self.first = [0.0] * len(parameters)
        self.second = [0.0] * len(parameters)

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        for i, gradient in enumerate(gradients):
            if self.name == "Adam":
                self.first[i] = 0.9 * self.first[i] + 0.1 * gradient
                self.second[i] = 0.999 * self.second[i] + 0.001 * gradient**2
                rms = np.sqrt(self.second[i] / (1 - 0.999**self.steps))
                gradient = self.first[i] / (1 - 0.9**self.steps) / (rms + 1e-7)
            elif self.name == "RMSprop":
                self.second[i] = 0.9 * self.second[i] + 0.1 * gradient**2
                gradient = gradient / np.sqrt(self.second[i] + 1e-7)
            self.parameters[i] -= self.rate * gradient


def run_gradient_descent(
    model: dict,
    features,
    targets,
    l2: float,
    optimizer_name: str,
    learning_rate: float,
    epochs: int,
) -> list[float]:
    """Run full-batch gradient descent and return the initial loss followed by the loss after each step."""
    parameters = [
        np.array(layer[key], float)
        for layer in model["layers"]
        for key in ("kernel", "bias")
    ]
    model = model | {
        "layers": [
            dict(kernel=k, bias=b) for k, b in zip(parameters[::2], parameters[1::2])
        ]
    }
    inputs = (features - model["feature_mean"]) / model["feature_scale"]
    optimizer = Optimizer(optimizer_name, learning_rate, parameters)
    losses = [compute_objective(model, features, targets, l2)]
    for _ in range(epochs):
        optimizer.step(compute_gradients(parameters, inputs, targets, l2))
        losses.append(compute_objective(model, features, targets, l2))
    return losses


def fit_linear_classifier(
    inputs: np.ndarray, labels: np.ndarray, hinge: bool = False
) -> tuple[np.ndarray, float]:
    """Minimise the logistic or hinge loss by gradient descent. Return the weights (bias last) and the final loss."""
    signed_inputs = (
        np.column_stack([inputs, np.ones(len(inputs))]) * (2 * labels - 1)[:, None]
    )
    weights = np.zeros(signed_inputs.shape[1])
    for step in range(1, 3001):
        margins = signed_inputs @ weights
        weights += (
            signed_inputs.T
            @ (margins < 1 if hinge else 1 / (1 + np.exp(margins)))
            / len(signed_inputs)
            * 3
            / step**0.5
        )
    margins = signed_inputs @ weights
    return (
        weights,
        (np.maximum(0, 1 - margins) if hinge else np.logaddexp(0, -margins)).mean(),
    )


@dataclass
class Regression:
    """Clean labelled samples sorted by ID, with their split and features standardised using training statistics."""

    ids: np.ndarray
    features: np.ndarray
    targets: np.ndarray
    split: np.ndarray

    @classmethod
    def load(cls, tables_dir: str) -> "Regression":
        df = fetch_sorted_rows(tables_dir, samples_sql.SPLIT, "id")
        return cls(
            df["id"].values, df[FEATURES].values, df[TARGETS].values, df["split"].values
        )

    @property
    def trains(self) -> np.ndarray:
        return self.split == "train"

    @property
    def scaled(self) -> np.ndarray:
        return standardise(self.features, self.features[self.trains])

    def errors(self, predicted: np.ndarray) -> np.ndarray:
        masks = [self.split == split for split in ("train", "val", "test")]
        return np.array([mee(predicted[mask], self.targets[mask]) for mask in masks])

    def linear_predictions(self) -> np.ndarray:
        return predict_least_squares(
            self.scaled[self.trains], self.targets[self.trains], self.scaled
        )

    def nearest_errors(self, k: int) -> np.ndarray:
        return self.errors(
            predict_knn(
                self.scaled[self.trains], self.targets[self.trains], self.scaled, k
            )
        )
