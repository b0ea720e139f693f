"""A lookup table of counts by 64-bit key that tasks can query during a scan, even if it is too large to broadcast.

The table is stored in the shared folder in hash partitions of bounded size. Workers load partitions lazily and keep
them in an LRU cache. A table that exceeds the cache returns the same results, but rereads its partitions per batch.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.scratch import scratch_tables
from foldwise.runtime.files import list_names, resolve_arrow_path, qualify_path
from foldwise.runtime.workspace import resolve_output_folder

# Target in-memory size of a partition, and the number of partitions each worker caches.
PART_BYTES = 16 * 2**20
MAX_CACHED_PARTITIONS = 16


@dataclass(frozen=True)
class HashedTable:
    """A lookup table stored in ``folder`` as ``parts`` hash partitions. ``present`` holds the non-empty partition ids."""

    folder: str
    parts: int
    present: frozenset[int]
    columns: tuple[str, ...]

    @classmethod
    def write(cls, rows: DataFrame, label: str) -> "HashedTable":
        """Write a lookup table from rows with a unique hash ``key`` and integer value columns."""
        spark = rows.sparkSession
        folder = resolve_output_folder(rows.sparkSession, None, label)
        with scratch_tables(spark) as materialize:
            table = materialize(rows)
            num_partitions = 1 + table.rows * 8 * len(rows.columns) // PART_BYTES
            partitioned = table.frame.withColumn(
                "part", F.expr(f"pmod(shiftright(key, 32), {num_partitions})")
            )
            partitioned.repartition("part").write.partitionBy("part").parquet(folder)
        non_empty_partitions = frozenset(
            int(name.removeprefix("part=")) for name in list_names(spark, folder)
        )
        return cls(
            qualify_path(spark, folder),
            num_partitions,
            non_empty_partitions,
            tuple(rows.drop("key").columns),
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's column values along a new last axis, with zeros for missing keys."""
        unique_keys, inverse = np.unique(keys.view(np.int64), return_inverse=True)
        values = np.zeros((len(unique_keys), len(self.columns)), np.int64)
        partition_ids = (unique_keys >> 32) % self.parts
        for partition_id in self.present.intersection(
            np.unique(partition_ids).tolist()
        ):
            stored_keys, stored_values = _read_partition(
                f"{self.folder}/part={partition_id}", self.columns
            )
            key_indices = np.flatnonzero(partition_ids == partition_id)
            positions = np.minimum(
                stored_keys.searchsorted(unique_keys[key_indices]), len(stored_keys) - 1
            )
            values[key_indices] = (
                stored_values[positions]
                * (stored_keys[positions] == unique_keys[key_indices])[:, None]
            )
        return values.take(inverse.reshape(keys.shape), axis=0)


@lru_cache(MAX_CACHED_PARTITIONS)
def _read_partition(
    uri: str, columns: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    filesystem, path = resolve_arrow_path(uri)
    table = pq.read_table(
        path, filesystem=filesystem, columns=["key", *columns], use_threads=False
    ).sort_by("key")
    return np.asarray(table["key"]), np.column_stack([table[name] for name in columns])
