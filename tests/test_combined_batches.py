"""Tests that coalescing Arrow batches keeps only one copy of their rows in memory."""

import numpy as np
import pyarrow as pa

from foldwise.kernels.arrow import coalesce_batches


def test_input_batches_are_freed_before_coalesced_batch_is_yielded():
    def generate_batches():
        for start in range(0, 100_000, 10_000):
            yield pa.record_batch({"id": pa.array(range(start, start + 10_000))})

    initial_bytes = pa.total_allocated_bytes()
    ids = []
    for batch in coalesce_batches(generate_batches(), 320_000):
        assert pa.total_allocated_bytes() - initial_bytes < 1.1 * batch.nbytes
        ids.append(np.array(batch["id"].to_pylist()))
    assert [len(batch_ids) for batch_ids in ids] == [40_000, 40_000, 20_000]
    assert np.concatenate(ids).tolist() == list(range(100_000))
