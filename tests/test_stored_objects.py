"""Tests that stored objects round-trip unchanged and are read without extra copies."""

import numpy as np

from foldwise.operators.stored_objects import CHUNK_BYTES, StoredObjects
from tests.test_step_costs import measure_peak_bytes


def test_read_avoids_extra_array_copies(spark):
    keys_df = spark.sql("SELECT 'large' AS key")
    store = StoredObjects.write(keys_df, "key", lambda _: np.arange(2_000_000))
    loaded_arrays = []
    assert store.read("large").tolist() == list(range(2_000_000))
    assert (
        measure_peak_bytes(lambda: loaded_arrays.append(store.read("large")))
        < 1.3 * loaded_arrays[0].nbytes
    )


def test_arrays_of_any_size_and_memory_layout_round_trip(spark):
    matrix = np.arange(12.0).reshape(3, 4)
    arrays = [
        matrix,
        matrix.T,
        matrix[:, ::2],
        np.empty((5, 0)),
        np.full(2 * CHUNK_BYTES, 7, np.uint8),
    ]
    keys_df = spark.sql("SELECT explode(array('', '/1')) AS key")
    store = StoredObjects.write(
        keys_df, "key", lambda group: (group["key"][0].as_py(), arrays)
    )
    for key in ("", "/1"):
        loaded_key, loaded_arrays = store.read(key)
        assert loaded_key == key
        for actual, expected in zip(loaded_arrays, arrays, strict=True):
            np.testing.assert_array_equal(actual, expected, strict=True)
    assert store.read("/2") is None
