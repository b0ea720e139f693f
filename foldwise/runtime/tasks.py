"""Helpers for running Arrow-batched Python on executors and independent Spark jobs concurrently."""

import gc
import io
import math
import pickle
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from importlib import resources
from itertools import groupby
from operator import add, itemgetter
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, Broadcast, TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foldwise.runtime.files import write_bytes
from foldwise.runtime.workspace import get_shared_root

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
# Spark distinguishes the two signatures by the function's type hints.
GroupFunction = Callable[[pa.Table], pa.Table] | Callable[[Batches], Batches]

MERGE_FAN_IN = 32
MAX_COLLECTED_BYTES = 8 * 2**20
MAX_SHARED_BYTES = 256 * 2**20

_SCHEDULER_POOL_KEY = "spark.scheduler.pool"
_POOL_PREFIX = "foldwise"
_PARTIAL_SUM_SCHEMA = "key bigint, part bigint, value binary"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed. Runs once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("foldwise"), "foldwise"
            ):
                archive.writestr(name, source)
        path = f"{get_shared_root(spark)}/foldwise-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def extend_schema(frame: DataFrame, extra_columns_ddl: str = "") -> StructType:
    """Return the output schema for a function that keeps the input columns and appends ``extra_columns_ddl``."""
    input_fields = [
        StructField(field.name, field.dataType) for field in frame.schema.toNullable()
    ]
    return StructType(
        input_fields
        + (StructType.fromDDL(extra_columns_ddl).fields if extra_columns_ddl else [])
    )


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this package to the executors, then apply ``function`` with ``mapInArrow``."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def with_memory_release(
    function: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap ``function`` to release unused memory to the operating system when it finishes.

    Workers outlive their tasks, and their allocators would otherwise hold that memory while other workers train.
    """

    def wrapper(batches: Batches) -> Batches:
        yield from function(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def map_groups(
    frame: DataFrame, keys: list[str], function: GroupFunction, schema: str
) -> DataFrame:
    """Ship this package, then apply ``function`` with ``applyInArrow``. The caller must bound the group size."""
    ship_package(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(function, schema)


@contextmanager
def shared_weights(spark: SparkSession, models, size: int) -> Iterator[Broadcast]:
    """Broadcast ``models``, which take ``size`` bytes, and destroy the broadcast on exit."""
    if size > MAX_SHARED_BYTES:
        raise ValueError(f"{size} bytes of weights are too many for every task to hold")
    broadcast = spark.sparkContext.broadcast(models)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def sum_partitions(
    frame: DataFrame,
    summarize: Callable[[Batches], dict[int, T]],
    num_partitions: int,
    size: int = 0,
) -> dict:
    """Like ``sum_records``, but over a DataFrame's Arrow batches. Each task makes one round trip to Python."""

    def summarize_partition(batches: Batches) -> Batches:
        for key, value in summarize(batches).items():
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch(
                {"key": [key], "part": [partition_id], "value": [pickle.dumps(value)]}
            )

    def merge_partials(group: pa.Table) -> pa.Table:
        total = _sum_in_order(
            (row["part"], pickle.loads(row["value"])) for row in group.to_pylist()
        )
        return pa.table(
            {
                "key": group["key"][:1],
                "part": group["branch"][:1],
                "value": [pickle.dumps(total)],
            }
        )

    partials_df = map_batches(frame, summarize_partition, _PARTIAL_SUM_SCHEMA)
    for _ in _merge_levels(num_partitions, size):
        branches_df = partials_df.withColumn(
            "branch", F.expr(f"part DIV {MERGE_FAN_IN}")
        )
        partials_df = map_groups(
            branches_df, ["key", "branch"], merge_partials, _PARTIAL_SUM_SCHEMA
        )
    return _sum_by_key(
        ((key, partition_id), pickle.loads(value))
        for key, partition_id, value in partials_df.collect()
    )


def sum_records(
    rdd: RDD,
    summarize: Callable[[Iterable], dict[int, T]],
    num_partitions: int,
    size: int = 0,
) -> dict:
    """Compute partial sums by integer key, about ``size`` bytes per partition, and add them up by key.

    Uses a tree aggregation in which each merge receives at most ``MERGE_FAN_IN`` values per key. The driver collects
    one value per key, unless the tree's last level is small enough to collect in full. Values are always added in
    partition order, so the sums are bitwise reproducible.
    """
    fan_in = MERGE_FAN_IN

    def summarize_partition(partition_id: int, records: Iterable) -> list[tuple]:
        settle_worker()
        return [
            ((key, partition_id), value) for key, value in summarize(records).items()
        ]

    def key_by_branch(partial: tuple) -> tuple:
        (key, partition_id), _ = partial
        return (key, partition_id // fan_in), partial

    partials = rdd.mapPartitionsWithIndex(summarize_partition)
    for num_partials in _merge_levels(num_partitions, size):
        partials = (
            partials.map(key_by_branch)
            .groupByKey(num_partials)
            .mapValues(_sum_in_order)
        )
    return _sum_by_key(partials.collect())


def _merge_levels(num_partials: int, size: int) -> Iterator[int]:
    """Yield the number of partial sums per key going into each executor-side level of the aggregation tree."""
    while num_partials > MERGE_FAN_IN or (
        num_partials > 1 and num_partials * size > MAX_COLLECTED_BYTES
    ):
        yield num_partials
        num_partials = math.ceil(num_partials / MERGE_FAN_IN)


def _sum_by_key(partials: Iterable[tuple]) -> dict:
    by_key = groupby(sorted(partials, key=itemgetter(0)), lambda partial: partial[0][0])
    return {key: _sum_in_order(group) for key, group in by_key}


@cache
def settle_worker() -> None:
    """Exclude loaded modules from the worker's garbage collection after each task, shortening brief tasks by a third."""
    gc.freeze()


def _sum_in_order(partials: Iterable[tuple]):
    return reduce(add, (value for _, value in sorted(partials, key=itemgetter(0))))


def add_by_key(left: dict, right: dict) -> dict:
    """Merge two dictionaries of numbers or arrays by addition."""
    return left | {
        key: left[key] + value if key in left else value for key, value in right.items()
    }


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    Each action gets its own scheduler pool. Under fair scheduling they share the cores equally, and one with many
    short jobs does not queue behind another's long stage. A pool set by the caller is left unchanged.
    """
    get_shared_root(spark)
    sc = spark.sparkContext
    parent_pool = sc.getLocalProperty(_SCHEDULER_POOL_KEY) or _POOL_PREFIX

    def run_action(index: int) -> T:
        sc.setLocalProperty(
            _SCHEDULER_POOL_KEY,
            (
                f"{parent_pool}/{index}"
                if parent_pool.startswith(_POOL_PREFIX)
                else parent_pool
            ),
        )
        return actions[index]()

    with ThreadPoolExecutor(max(len(actions), 1)) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(run_action), index)
            for index in range(len(actions))
        ]
        return [future.result() for future in futures]
