"""Tests that results are unchanged when a task fails partway through and is retried."""

import numpy as np
from pyspark import TaskContext

from foldwise.operators.ranking import with_presorted_position
from foldwise.runtime.workspace import checkpoint_with_stats
from foldwise.sinks.tables import AppendTable


def inject_task_failure_once(df):
    def fail_after_first_batch(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                raise ConnectionError("lost")

    return df.mapInArrow(fail_after_first_batch, df.schema)


def test_task_retry_does_not_affect_row_counts_positions_or_writes(
    spark, settings, tmp_path
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    df = inject_task_failure_once(
        spark.range(100, numPartitions=3).selectExpr(
            "id", "spark_partition_id() AS piece"
        )
    )
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(df, 0)
    assert checkpoint_with_stats(df).rows == table.read().count() == 100
    positions = (
        with_presorted_position(df, [], ["piece"]).select("id", "position").collect()
    )
    assert sorted(positions) == [(row_id, row_id + 1) for row_id in range(100)]
