"""Helpers for reading corpus tables, selecting document text and joining results back to the source rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.llm.kernels.text import limit_batch_bytes
from foldwise.runtime.session import repartition_if_small
from foldwise.runtime.tasks import Batches, map_batches
from foldwise.sources.tables import table_path

# Join key for a row. Unlike doc_id alone, the struct also works when the id is null or shared by different texts.
ROW_KEY_SQL = (
    "struct(bigint(doc_id) AS doc_id, xxhash64(string(text)) AS digest) AS key"
)
KEY_COLUMN_DDL = "key struct<doc_id: bigint, digest: bigint>"
# Text processing is CPU-intensive, so this much input is enough to keep a core busy.
AMPLE_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table such as ``documents``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(tables_dir, name))


def select_texts(documents: DataFrame, *columns: str) -> DataFrame:
    """Select the given SQL expressions and ``text`` (null becomes empty), repartitioning small inputs to use every core."""
    return repartition_if_small(
        documents.selectExpr(*columns, "coalesce(string(text), '') AS text"),
        AMPLE_BYTES_PER_CORE,
    )


def map_text_batches(
    texts: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` to batches of a few megabytes of ``text``, regardless of individual text lengths."""
    return map_batches(
        texts, lambda batches: function(limit_batch_bytes(batches)), schema
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return the join ``key`` and the original ``row`` as a struct, so input columns cannot collide with an operator's."""
    return documents.select(F.expr(ROW_KEY_SQL), F.struct("*").alias("row"))


def drop_rows_by_key(documents: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``keys_to_drop``, preserving all columns."""
    return (
        to_keyed_rows(documents)
        .join(keys_to_drop.select("key"), "key", "left_anti")
        .select("row.*")
    )
