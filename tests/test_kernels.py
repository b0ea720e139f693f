"""The arithmetic inside tasks, against textbook versions."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.kernels.arrow import to_matrix, to_vector_array
from foldwise.kernels.distances import Euclidean, Mismatches
from foldwise.kernels.linear import Triangle
from foldwise.kernels.margins import (
    fit_local_weights,
    log_loss,
    rounded_hinge,
    build_signed_features,
)
from foldwise.kernels.minibatch import Lanes, init_training_state
from foldwise.kernels.nearest import CellIndex, Matches
from foldwise.kernels.network import (
    Backpropagation,
    Network,
    hinge_slope,
    init_weights,
    log_loss_slope,
    squared_error_slope,
    add_bias_column,
)
from foldwise.kernels.pivots import Pivots
from foldwise.kernels.regions import Regions
from foldwise.presets import OPTIMIZERS, Config
from tests import brute_force


def search(cell: CellIndex, queries: np.ndarray) -> list[list[int]]:
    found = {}
    for block, matches in cell.search(queries):
        found |= dict(zip(block, np.split(matches.ids, matches.starts[1:])))
    return [found[place].tolist() for place in range(len(queries))]


def make_cell(
    ids: np.ndarray, points: np.ndarray, k: int, metric, partitioning=Regions
) -> CellIndex:
    rows = pa.table(
        {
            "id": ids,
            "features": to_vector_array(points),
            "targets": to_vector_array(points[:, :0]),
        }
    )
    return CellIndex(rows, k, metric, partitioning)


@settings(max_examples=90, deadline=None, derandomize=True, database=None)
@given(
    rows=st.sampled_from([1, 4, 90, 5000]),
    width=st.integers(1, 7),
    levels=st.sampled_from([1, 2, 5, 1000]),
    offset=st.sampled_from([0, 10**6]),
    k=st.sampled_from([1, 5, 60]),
    space=st.sampled_from(
        [(Euclidean, Regions), (Euclidean, Pivots), (Mismatches, Regions)]
    ),
)
def test_a_cell_finds_exactly_the_nearest_rows(rows, width, levels, offset, k, space):
    random = np.random.default_rng(rows + width)
    metric = space[0]
    points = random.integers(levels, size=(rows, width)) + float(offset)
    queries = random.integers(-2, levels + 2, size=(150, width)) + float(offset)
    queries[::40] += 10**5
    ids = random.permutation(rows) - 2
    distances = [
        np.square(points - q).sum(1) if metric is Euclidean else (points != q).sum(1)
        for q in queries
    ]
    expected = [ids[np.lexsort((ids, row))[:k]].tolist() for row in distances]
    assert search(make_cell(ids, points, k, *space), queries) == expected


def test_queries_to_which_all_rows_tie_are_answered_a_few_at_a_time():
    points = np.column_stack([np.linspace(0, 1, 5000), np.zeros(5000)])
    queries = np.column_stack([np.linspace(0, 1, 400), np.full(400, 2.0**40)])
    queries[0, 1] = 1e200
    assert (
        search(make_cell(np.arange(5000), points, 2, Euclidean), queries)
        == [[0, 1]] * 400
    )


def test_rounding_of_standardised_codes_does_not_break_ties():
    for mean, scale in ((1.7, 0.3), (2.1, 0.7), (1.9, 1.1), (2.3, 0.9)):
        points = (np.array([[1.0], [3.0]]) - mean) / scale
        query = (np.array([[2.0]]) - mean) / scale
        for ids in ([1, 2], [2, 1]):
            assert search(make_cell(np.array(ids), points, 1, Euclidean), query) == [
                [1]
            ]


def test_matches_survive_packing_and_merge_in_order():
    ids = np.array([2**62, 5, -1, 7])
    matches = Matches(
        np.array([2, 0, 1, 1]),
        np.array([1.0, 2.0, 2.0, 9.0]),
        ids,
        np.arange(8.0).reshape(4, 2),
    )
    merged = Matches.unpack(matches.pack()).merge(np.array([0, 3]), k=2)
    assert merged.counts.tolist() == [2, 1]
    assert merged.ids.tolist() == [2**62, -1, 7]
    assert merged.targets[:, 0].tolist() == [0, 4, 6]
    assert merged.radius(2).tolist() == [2, np.inf]


@pytest.mark.parametrize(
    "vectors", [[[1.0], [1.0, 2.0]], [[1.0], None], [[1.0], [None]]]
)
def test_ragged_or_null_vectors_are_refused(vectors):
    with pytest.raises(ValueError, match="equally long"):
        to_matrix(pa.array(vectors))


@pytest.mark.parametrize(
    ("widths", "slope", "loss"),
    [
        ((3, 5, 4, 2), squared_error_slope, lambda out, y: np.square(out - y).mean()),
        (
            (3, 4, 1),
            log_loss_slope,
            lambda out, y: (np.logaddexp(0, out) - y * out).mean(),
        ),
        (
            (3, 1),
            hinge_slope,
            lambda out, y: np.maximum(0, 1 - (2 * y - 1) * out).mean(),
        ),
    ],
)
def test_gradients_match_finite_differences(widths, slope, loss):
    random = np.random.default_rng(0)
    features = random.normal(size=(9, 3))
    targets = random.integers(2, size=(9, widths[-1])).astype(float)
    weights = init_weights(widths, 1) + 0.1
    gradient = Backpropagation(weights[None], widths, 9, slope)(
        add_bias_column(features)[None], targets, 1 / 9
    )[0]
    nudges = 1e-6 * np.eye(len(weights))
    above = [
        loss(Network(widths, weights + nudge).predict(features), targets)
        for nudge in nudges
    ]
    below = [
        loss(Network(widths, weights - nudge).predict(features), targets)
        for nudge in nudges
    ]
    assert gradient == pytest.approx((np.array(above) - below) / 2e-6, abs=1e-7)


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_lanes_of_different_lengths_step_like_separate_textbook_fits(optimizer):
    random = np.random.default_rng(0)
    widths = (3, 5, 2)
    features = random.normal(size=(50, 3))
    targets = random.normal(size=(50, 2))
    orders = [random.permutation(50), random.permutation(17), np.array([3])]
    configs = [
        Config("NN", (5,), lr, l2, 8, optimizer)
        for lr, l2 in ((0.01, 0.0), (0.003, 0.1), (0.02, 0.01))
    ]
    lanes = Lanes.of_states(
        np.tile(init_training_state(widths, 3), (3, 1)),
        widths,
        configs,
        squared_error_slope,
    )
    for _ in range(3):
        lanes.run_epoch(
            add_bias_column(features, np.float32), targets.astype(np.float32), orders
        )

    for config, order, weights in zip(configs, orders, lanes.weights):
        layers = Network(widths, init_weights(widths, 3)).layers
        parameters = [part for layer in layers for part in (layer[:-1], layer[-1])]
        stepper = brute_force.Optimizer(optimizer, config.lr, parameters)
        for batch in 3 * [
            order[start : start + 8] for start in range(0, len(order), 8)
        ]:
            stepper.step(
                brute_force.compute_gradients(
                    parameters, features[batch], targets[batch], config.l2
                )
            )
        assert weights == pytest.approx(np.concatenate(parameters, axis=None), abs=1e-5)


def test_equal_features_give_identical_outputs_wherever_they_stand():
    random = np.random.default_rng(0)
    for widths in ((12, 4), (12, 64, 32, 4), (6, 8, 1), (6, 1)):
        network, row = Network(widths, init_weights(widths, 0)), random.normal(
            size=widths[0]
        )
        outputs = np.vstack(
            [
                network.predict(np.tile(row, (count, 1)))
                for count in (1, 2, 7, 64, 513, 1500)
            ]
        )
        assert len(np.unique(outputs, axis=0)) == 1


def test_merged_triangles_give_the_smallest_least_squares_weights():
    random = np.random.default_rng(0)
    base = random.normal(size=(300, 2)) + [0, 2100]
    features = np.column_stack([base, 2 * base[:, 0], np.full(300, 2100.1)])
    targets = base @ [[3.0], [0.5]] + random.normal(size=(300, 1))
    parts = [
        Triangle.of(features[rows], targets[rows])
        for rows in (slice(1), slice(1, 4), slice(4, None))
    ]
    merged = parts[0] + parts[1] + parts[2]
    first, second = np.linalg.lstsq(
        brute_force.standardise(base, base), targets - targets.mean()
    )[0].ravel()
    assert merged.mean == pytest.approx(features.mean(axis=0))
    assert merged.scale[3] == 1e-8
    assert merged.solve().ravel() == pytest.approx(
        [first / 2, second, first / 2, 0, targets.mean()], abs=1e-7
    )


@pytest.mark.parametrize("loss", [log_loss, rounded_hinge])
@pytest.mark.parametrize("labels", [[0, 0, 1, 1], [1, 1, 1, 1]])
def test_linear_classifiers_stay_finite_on_separable_and_one_class_data(loss, labels):
    features = np.array([[-1.5, 0.0], [-0.5, 0.0], [0.5, 0.0], [1.5, 0.0]])
    weights = fit_local_weights(
        loss, build_signed_features(features, np.array(labels)), np.array([1, 3, 2, 1])
    )
    assert np.isfinite(weights).all()
    assert (add_bias_column(features) @ weights > 0).tolist() == labels
