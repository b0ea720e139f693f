"""Bounded-size objects that are built once per key and loaded from shared storage by the tasks that need them."""

import pickle
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame

from foldwise.operators.grid import LARGE_ROW_PARQUET_OPTIONS
from foldwise.runtime.files import resolve_arrow_path, qualify_path
from foldwise.runtime.tasks import map_groups
from foldwise.runtime.workspace import get_shared_root

# The JVM copies each value several times while writing it, so objects are split into chunks.
CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class StoredObjects:
    """Pickled objects stored in ``folder`` as a Parquet table partitioned by key.

    Arrays are stored as out-of-band buffers alongside the pickle payload, so they load without an extra copy.
    """

    folder: str

    @classmethod
    def write(
        cls, df: DataFrame, key_col: str, build: Callable[[pa.Table], object]
    ) -> "StoredObjects":
        """Group by the string column ``key_col`` and store ``build(group)``. The caller must bound the group size."""
        spark = df.sparkSession
        path = f"{get_shared_root(spark)}/objects-{uuid.uuid4().hex}"

        def build_and_serialize(group: pa.Table) -> pa.Table:
            name = _encode_folder_name(group[key_col][0].as_py())
            buffers = []
            payload = pickle.dumps(
                build(group), pickle.HIGHEST_PROTOCOL, buffer_callback=buffers.append
            )
            parts = [memoryview(payload), *(buffer.raw() for buffer in buffers)]
            return pa.concat_tables(
                _split_into_chunks(name, part_idx, part)
                for part_idx, part in enumerate(parts)
            )

        chunks = map_groups(
            df,
            [key_col],
            build_and_serialize,
            "name string, part int, size int, start int, piece binary",
        )
        chunks.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            path, partitionBy="name", compression="none"
        )
        return cls(qualify_path(spark, path))

    def read(self, key: str):
        """Load the object for ``key`` from within a task. Return None if the key had no rows."""
        fs, folder = resolve_arrow_path(self.folder)
        entries = fs.get_file_info(
            FileSelector(
                f"{folder}/name={_encode_folder_name(key)}", allow_not_found=True
            )
        )
        parts = {}
        for path in (entry.path for entry in entries if entry.extension == "parquet"):
            with pq.ParquetFile(path, filesystem=fs, buffer_size=CHUNK_BYTES) as file:
                for row in file.iter_batches(1, use_threads=False):
                    part_idx, size, start = (
                        row[name][0].as_py() for name in ("part", "size", "start")
                    )
                    if part_idx not in parts:
                        parts[part_idx] = np.empty(size, np.uint8)
                    chunk = np.frombuffer(row["piece"][0].as_buffer(), np.uint8)
                    parts[part_idx][start : start + len(chunk)] = chunk
        return (
            pickle.loads(
                parts[0], buffers=[parts[part_idx] for part_idx in range(1, len(parts))]
            )
            if parts
            else None
        )


def _split_into_chunks(name: str, part_idx: int, part: memoryview) -> pa.Table:
    """Split a buffer into zero-copy chunks, one per row. An empty buffer still produces one row."""
    offsets = pa.array(
        [0, *range(CHUNK_BYTES, len(part), CHUNK_BYTES), len(part)], pa.int32()
    )
    num_chunks = len(offsets) - 1
    buffers = [None, offsets.buffers()[1], pa.py_buffer(part)]
    metadata = {
        "name": name,
        "part": pa.scalar(part_idx, pa.int32()),
        "size": offsets[-1],
    }
    columns = {
        col_name: pa.repeat(value, num_chunks) for col_name, value in metadata.items()
    }
    return pa.table(
        columns
        | {
            "start": offsets[:-1],
            "piece": pa.Array.from_buffers(pa.binary(), num_chunks, buffers),
        }
    )


def _encode_folder_name(key: str) -> str:
    """Encode a key as a folder name that is never empty and needs no escaping."""
    return f"x{key.encode().hex()}"
