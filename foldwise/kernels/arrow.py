"""Conversions between Arrow columns and NumPy arrays that avoid per-row Python objects."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    length_range = pc.min_max(pc.list_value_length(vectors))
    values = pc.list_flatten(vectors)
    if (
        vectors.null_count
        or values.null_count
        or length_range["min"] != length_range["max"]
    ):
        raise ValueError("vectors must be equally long and hold no nulls")
    return np.asarray(values, dtype=np.float64).reshape(
        len(vectors), length_range["max"].as_py()
    )


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_vector_array(array: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column. The first axis becomes rows and the other axes become nested lists."""
    if array.ndim == 1:
        return pa.array(array)
    num_rows, length, *inner_dims = array.shape
    return to_list_array(
        to_vector_array(array.reshape(num_rows * length, *inner_dims)),
        np.full(num_rows, length),
    )


def with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return the batch with the given columns replaced or appended."""
    for name, values in columns.items():
        values = values if isinstance(values, pa.Array) else pa.array(values)
        index = batch.schema.get_field_index(name)
        batch = (
            batch.append_column(name, values)
            if index < 0
            else batch.set_column(index, batch.field(index), values)
        )
    return batch


def iter_key_groups(
    batch: pa.RecordBatch | pa.Table, key: str
) -> Iterator[tuple[object, pa.RecordBatch | pa.Table]]:
    """Yield ``(key value, rows)`` for each run of consecutive rows with the same non-null key."""
    if batch.num_rows == 0:
        return
    keys = batch[key]
    change_indices = np.flatnonzero(np.asarray(pc.not_equal(keys[1:], keys[:-1]))) + 1
    offsets = [0, *change_indices.tolist(), batch.num_rows]
    for start, end in zip(offsets, offsets[1:]):
        yield keys[start].as_py(), batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach the target size, releasing the inputs before each yield."""
    buffer, buffered_bytes = [], 0

    def flush_buffer() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        del batch
        if buffered_bytes >= target_bytes:
            buffered_bytes = 0
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to Arrow IPC bytes so that the JVM shuffles it as a single binary value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batches(payloads: pa.Array) -> pa.RecordBatch:
    """Deserialize one or more ``serialize_batch`` payloads into a single batch."""
    return pa.concat_batches(
        [
            pa.ipc.open_stream(payload).read_next_batch()
            for payload in payloads.to_pylist()
        ]
    )
