"""Block nested-loop join of queries against a large table, with shuffle volume that grows only with the queries.

Blocks are written once to shared storage, and tasks form a fixed-size grid. Each grid column is assigned a stripe of
the files and each grid row a partition of the queries. A task processes its queries in chunks and scans its stripe for
each chunk. Each query is therefore shuffled once per column regardless of the block count, blocks are never shuffled,
and a task holds one chunk and one block in memory. A retried task simply rereads its stripe.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.kernels.arrow import (
    coalesce_batches,
    serialize_batch,
    iter_key_groups,
    deserialize_batches,
)
from foldwise.runtime.files import list_names, resolve_arrow_path, qualify_path
from foldwise.runtime.session import get_parallelism
from foldwise.runtime.tasks import Batches, map_batches
from foldwise.runtime.workspace import get_shared_root

CHUNK_BYTES = 16 * 2**20
CHUNK_ROWS = 2**16
# By default, Parquet checks the row group size only every 100 rows, but each row here is an entire block.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}

BlockFunction = Callable[[pa.RecordBatch, Batches], Batches]


@dataclass(frozen=True)
class StoredBlocks:
    """Record batches stored in ``files`` under ``folder``, which any task can stream."""

    folder: str
    files: list[str]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        build_blocks: Callable[[Batches], Batches],
        parent_dir: str | None = None,
    ) -> "StoredBlocks":
        """Write one file per partition, with the size-bounded blocks that ``build_blocks`` creates from its batches."""
        spark = df.sparkSession
        path = f"{parent_dir or get_shared_root(spark)}/blocks-{uuid.uuid4().hex}"

        def serialize_blocks(batches: Batches) -> Batches:
            return (
                pa.record_batch({"block": [serialize_batch(block)]})
                for block in build_blocks(batches)
            )

        map_batches(df, serialize_blocks, "block binary").write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        ).parquet(path)
        return cls(qualify_path(spark, path), list_names(spark, path))

    def stripe(self, stripe_index: int, num_stripes: int) -> Batches:
        """Yield the blocks of every ``num_stripes``-th file, starting at ``stripe_index``, in write order."""
        fs, directory = resolve_arrow_path(self.folder)
        for file_name in self.files[stripe_index::num_stripes]:
            with pq.ParquetFile(f"{directory}/{file_name}", filesystem=fs) as file:
                for row_group in range(file.num_row_groups):
                    blocks = file.read_row_group(row_group, use_threads=False)["block"]
                    yield from (
                        deserialize_batches(blocks[i : i + 1])
                        for i in range(len(blocks))
                    )


def get_replication_factor(spark: SparkSession) -> int:
    """Return the maximum number of copies of each query that ``map_over_blocks`` shuffles."""
    return math.isqrt(get_parallelism(spark))


def map_over_blocks(
    queries: DataFrame,
    blocks: StoredBlocks,
    block_fn: BlockFunction,
    schema: str | StructType,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply ``block_fn`` to each pair of query chunk and block stripe. Queries are hash-partitioned by ``id``."""
    num_stripes = min(get_replication_factor(queries.sparkSession), len(blocks.files))
    num_query_buckets = get_parallelism(queries.sparkSession) // num_stripes

    def iter_chunks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in coalesce_batches(batches, CHUNK_BYTES):
            for stripe_index, group in iter_key_groups(batch, "_column"):
                yield from (
                    (stripe_index, group.slice(start, chunk_rows))
                    for start in range(0, group.num_rows, chunk_rows)
                )

    def process_partition(batches: Batches) -> Batches:
        for stripe_index, chunk in iter_chunks(batches):
            yield from block_fn(
                chunk.drop_columns(["_column"]),
                blocks.stripe(stripe_index, num_stripes),
            )

    replicated = queries.withColumn(
        "_column", F.expr(f"explode(sequence(0, {num_stripes - 1}))")
    )
    partitioned = replicated.repartitionById(
        num_query_buckets * num_stripes,
        F.expr(f"pmod(hash(id), {num_query_buckets}) * {num_stripes} + _column"),
    )
    return map_batches(partitioned, process_partition, schema)
