"""Parquet tables with idempotent writes, so that jobs can restart safely.

Each write creates an immutable, numbered subfolder that is committed by an atomic rename. Retrying a write is
therefore safe, and an interrupted one leaves only a ``_staging`` folder that readers ignore.
Requires a file system with atomic folder renames, such as HDFS.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.runtime.files import list_names, write_folder_atomically
from foldwise.runtime.session import create_small_dataframe


class AppendTable:
    """An append-only table of numbered batches, each written at most once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batches(self) -> list[int]:
        return sorted(
            int(name.removeprefix("batch_no="))
            for name in list_names(self.spark, self.path)
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        write_folder_atomically(
            self.spark,
            f"{self.path}/batch_no={batch_no}",
            self._writer(df.select(*self.columns)).parquet,
        )

    def read(self) -> DataFrame:
        return self._read_batches(self.batches(), self.schema).drop("batch_no")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _read_batches(self, batches: Sequence[int], schema: str) -> DataFrame:
        schema = f"{schema}, batch_no bigint"
        if not batches:
            return create_small_dataframe(self.spark, [], schema)
        batch_paths = [f"{self.path}/batch_no={batch_no}" for batch_no in batches]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Writes store only changed rows, and reads take the latest per key.

    Every ``FULL_EVERY``-th batch is a full snapshot, so readers never need earlier batches. Rows are partitioned into
    ``buckets`` by a hash of the first key column, so looking up a few keys reads only their buckets. The bucket count
    must not change over the table's lifetime.
    """

    FULL_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int = 1,
    ):
        super().__init__(spark, path, schema)
        self.keys, self.buckets = list(keys), buckets
        self.bucket = f"int(pmod(xxhash64(string({keys[0]})), {buckets:d}))"

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Upsert the rows of ``df`` by key."""
        if batch_no % self.FULL_EVERY == 0 and batch_no > 0:
            updates_df = df.select(*self.columns, F.lit(batch_no).alias("batch_no"))
            df = self._latest(
                self._versions(self._current(batch_no), None).unionByName(updates_df)
            )
        super().write(df, batch_no)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was before batch ``before`` or pruned to the buckets of ``near``'s keys."""
        batches = self._current(before)
        versions_df = self._versions(batches, near)
        return (
            self._latest(versions_df)
            if len(batches) > 1
            else versions_df.drop("batch_no")
        )

    @property
    def _folder_column(self) -> str:
        return f"bucket_of_{self.buckets}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        bucketed_df = df.withColumn(self._folder_column, F.expr(self.bucket))
        rebalanced_df = (
            bucketed_df.hint("rebalance", self._folder_column)
            if self.buckets > 1
            else bucketed_df
        )
        return rebalanced_df.write.partitionBy(self._folder_column)

    def _versions(self, batches: Sequence[int], near: DataFrame | None) -> DataFrame:
        df = self._read_batches(batches, f"{self.schema}, {self._folder_column} int")
        if near is not None and batches:
            bucket_ids = [
                bucket for [bucket] in near.selectExpr(self.bucket).distinct().collect()
            ]
            # Batches written with a different bucket count have nulls in this column and are read in full.
            df = df.filter(
                df[self._folder_column].isin(bucket_ids)
                | df[self._folder_column].isNull()
            )
        return df.drop(self._folder_column)

    def _current(self, before: int | None) -> list[int]:
        batches = [
            batch_no
            for batch_no in self.batches()
            if before is None or batch_no < before
        ]
        last_snapshot = max(
            (batch_no for batch_no in batches if batch_no % self.FULL_EVERY == 0),
            default=0,
        )
        return [batch_no for batch_no in batches if batch_no >= last_snapshot]

    def _latest(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.expr(f"max_by({name}, batch_no) AS {name}")
            for name in self.columns
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*agg_exprs).select(*self.columns)
