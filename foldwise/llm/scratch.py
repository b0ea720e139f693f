"""Materialize intermediate results as Parquet tables in the cluster's shared directory.

Like a checkpoint, a scratch table survives executor loss. It is also compressed, supports column pruning and gives the
planner accurate size statistics, so Spark broadcasts it only if it really is small. Aggregates are materialized before
being joined back to their source rows, because AQE only splits skewed keys in a join of two plain shuffles.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldwise.runtime.files import temporary_folder
from foldwise.runtime.workspace import get_shared_root

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ScratchTable:
    frame: DataFrame
    rows: int


MaterializeFn = Callable[[DataFrame], ScratchTable]


def store(df: DataFrame, folder: str | None = None) -> ScratchTable:
    """Materialize ``df`` as a new table under ``folder``, which defaults to the application's shared directory."""
    spark = df.sparkSession
    observation = Observation()
    path = f"{folder or get_shared_root(spark)}/table-{uuid.uuid4().hex}"
    with _enable_shuffle_cleanup(spark):
        df.observe(observation, F.expr("count(*) AS rows")).write.parquet(path)
    return ScratchTable(
        spark.read.schema(df.schema).parquet(path), observation.get["rows"]
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a ``store`` function whose tables are deleted when the context exits."""
    with temporary_folder(spark, get_shared_root(spark)) as folder:
        yield lambda df: store(df, folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
