"""Shared cluster storage for reliable checkpoints and default output locations."""

import logging
import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foldwise.runtime.session import get_broadcast_threshold, is_local

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="foldwise-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared root."""
    folder = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    )
    log.info("%s: writing to %s", label, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its measured row count and size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def projected(self, df: DataFrame) -> "Measured":
        """Reuse these statistics for a cheap, similarly sized projection of the same rows, without checkpointing."""
        return Measured(df, self.rows, self.bytes)

    def repeated(self, df: DataFrame, max_copies: int) -> "Measured":
        """Like ``projected``, for a DataFrame that contains each row at most ``max_copies`` times."""
        return Measured(df, max_copies * self.rows, max_copies * self.bytes)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @cached_property
    def broadcast(self) -> Broadcast:
        """The rows as a broadcast Arrow table, for use in Python tasks."""
        if not self.fits_broadcast:
            raise ValueError(f"{self.bytes} bytes are too many to broadcast")
        return self.frame.sparkSession.sparkContext.broadcast(self.frame.toArrow())


def checkpoint_with_stats(df: DataFrame) -> Measured:
    """Checkpoint ``df``, counting its rows and bytes in the same pass."""
    row_size_expr = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr(f"sum({row_size_expr}) AS bytes"),
        )
    )
    return Measured(
        checkpointed_df, observation.get["rows"], observation.get["bytes"] or 0
    )


def _byte_size_expr(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr``, assuming eight bytes per number."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_expr(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if not isinstance(data_type, ArrayType):
        return "8L"
    item_var = f"item{depth}"
    item_size_expr = _byte_size_expr(item_var, data_type.elementType, depth + 1)
    if item_var not in item_size_expr:
        return f"8L + ({item_size_expr}) * coalesce(array_size({expr}), 0)"
    return f"8L + coalesce(aggregate({expr}, 0L, (total, {item_var}) -> total + {item_size_expr}), 0)"
