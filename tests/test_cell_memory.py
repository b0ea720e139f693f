"""Tests that searching a cell index does not significantly increase its size."""

import pickle

import numpy as np

from foldwise.kernels.distances import Euclidean
from tests.test_kernels import make_cell


def test_serialized_cell_size_stays_bounded_after_many_queries():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(140_000, 3)) @ rng.normal(size=(3, 12))
    cell = make_cell(np.arange(len(points)), points, 3, Euclidean)
    queries = points[::20] + 0.01
    initial_bytes = len(pickle.dumps(cell))
    for query_indices, matches in cell.search(queries):
        expected = np.argsort(
            np.square(points - queries[query_indices[-1]]).sum(axis=1)
        )[:3]
        assert matches.ids[-3:].tolist() == expected.tolist()
    assert len(pickle.dumps(cell)) < 1.3 * initial_bytes
