"""Store labelled samples and their corrections, maintaining the least-squares factor of the current versions.

Subtracting a replaced sample from running sums would leave rounding error, which is catastrophic for very large values.
Instead, each batch is written as immutable *segments*: id ranges of bounded size, each with its own triangular factor.
A correction is stored in its batch's segments, with ``replaces`` pointing to the segment of the previous version. Only
new and referenced segments are factorised, so the cost scales with the batch rather than the total sample count.
"""

import math
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from foldwise.kernels.arrow import to_matrix, to_vector_array
from foldwise.kernels.linear import Triangle
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.session import get_parallelism
from foldwise.runtime.tasks import Batches, map_groups, sum_partitions
from foldwise.runtime.workspace import Measured, checkpoint_with_stats
from foldwise.sinks.tables import AppendTable, KeyedTable

SEGMENT_ROWS = 2**16
# Maximum number of segments in an IN filter for partition pruning. Larger sets use a semi join.
NAMED_SEGMENTS = 100_000

_SAMPLES_SCHEMA = "id bigint, line_id bigint, features array<double>, targets array<double>, replaces bigint, segment bigint"
_FACTORS_SCHEMA = "segment bigint, rows bigint, factor array<array<double>>, lowest array<double>, highest array<double>"


class _SegmentPartitionedTable(AppendTable):
    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy("segment")


class SegmentedSampleStore:
    """Manages the ``samples`` and ``factors`` tables in a folder. ``segment_rows`` may change between batches."""

    def __init__(
        self, spark: SparkSession, folder: str, segment_rows: int = SEGMENT_ROWS
    ):
        if segment_rows < 1:
            raise ValueError("segment_rows must be at least 1")
        self.samples = _SegmentPartitionedTable(
            spark, f"{folder}/samples", _SAMPLES_SCHEMA
        )
        self.segment_rows = segment_rows
        self.factors = KeyedTable(
            spark, f"{folder}/factors", _FACTORS_SCHEMA, ["segment"]
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one row of ``line_id, features, targets`` per ``id``, unless a later line is already stored.

        A null ``line_id`` sorts first. Batch ids must increase, but the latest batch may be replayed.
        """
        if batch_id not in self.samples.batches():
            changes = checkpoint_with_stats(
                self._changes(checkpoint_with_stats(batch_df))
            )
            partitioned_df = changes.frame.repartitionByRange(
                max(math.ceil(changes.rows / self.segment_rows), 1), "id"
            )
            self.samples.write(
                partitioned_df.selectExpr(
                    "*", f"{batch_id << 32}L + spark_partition_id() AS segment"
                ),
                batch_id,
            )
        if batch_id not in self.factors.batches():
            written_df = self.samples.read().filter(
                f"shiftright(segment, 32) = {batch_id:d}"
            )
            affected_segments = checkpoint_with_stats(
                written_df.selectExpr("explode(array(segment, replaces)) AS segment")
                .dropna()
                .distinct()
            )
            factors_df = map_groups(
                self._remaining_in(affected_segments),
                ["segment"],
                _factorise_segment,
                _FACTORS_SCHEMA,
            )
            # A segment with no remaining samples gets a null factor as a tombstone for its previous one.
            self.factors.write(
                affected_segments.frame.join(factors_df, "segment", "left"), batch_id
            )

    def factor(self) -> Triangle | None:
        """Return the factor of all current samples, tree-reduced on the executors, or None if there are no samples."""
        num_tasks = get_parallelism(self.factors.spark)
        factors_df = self.factors.read().dropna().drop("segment").coalesce(num_tasks)
        return sum_partitions(factors_df, _merge_factors, num_tasks).get(0)

    def _changes(self, batch: Measured) -> DataFrame:
        """Return the batch's inserts and updates, reading only stored keys and skipping segments outside its id range."""
        min_id, max_id = batch.frame.selectExpr("min(id)", "max(id)").first()
        keys_df = (
            self.samples.read()
            .filter(F.col("id").between(min_id, max_id))
            .select("id", "line_id", "segment")
        )
        versions_df = lookup_join(
            keys_df, batch.projected(batch.frame.select("id")), "id", "left_semi"
        )
        latest_df = versions_df.groupBy("id").agg(
            F.expr("max(line_id) AS stored_line"), F.expr("max(segment) AS replaces")
        )
        return batch.frame.join(latest_df, "id", "left").filter(
            "stored_line IS NULL OR line_id > stored_line"
        )

    def _remaining_in(self, segments: Measured) -> DataFrame:
        samples_df = self.samples.read()
        replaced_df = samples_df.selectExpr("replaces AS segment", "id")
        if segments.rows <= NAMED_SEGMENTS:
            partition_filter = F.col("segment").isin(
                [segment for [segment] in segments.frame.collect()]
            )
            samples_df = samples_df.filter(partition_filter)
            replaced_df = replaced_df.filter(partition_filter)
        else:
            samples_df = lookup_join(samples_df, segments, "segment", "left_semi")
        return samples_df.join(replaced_df, ["segment", "id"], "left_anti").select(
            "segment", "id", "features", "targets"
        )


def _factorise_segment(segment: pa.Table) -> pa.Table:
    sorted_segment = segment.sort_by("id")
    factor = Triangle.of(
        to_matrix(sorted_segment["features"]), to_matrix(sorted_segment["targets"])
    )
    fields = {
        name: to_vector_array(np.asarray(value)[None])
        for name, value in vars(factor).items()
    }
    return pa.table({"segment": segment["segment"][:1], **fields})


def _merge_factors(batches: Batches) -> dict[int, Triangle]:
    records = (record.values() for batch in batches for record in batch.to_pylist())
    factors = (
        Triangle(num_rows, *map(np.array, arrays)) for num_rows, *arrays in records
    )
    first = next(factors, None)
    return {0: reduce(add, factors, first)} if first else {}
