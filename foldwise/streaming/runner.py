"""Helpers for running checkpointed streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwise.operators.lookup import lookup_join
from foldwise.runtime.workspace import Measured, checkpoint
from foldwise.sinks.tables import KeyedTable

POLL_INTERVAL_CONF_KEY = "spark.foldwise.streaming.pollInterval"
# Default bucket count for tables that micro-batches query by key. Use more buckets for large tables.
NUM_BUCKETS = 32


def run_stream(writer: DataStreamWriter, spark: SparkSession, folder: str) -> None:
    """Process new data since the checkpoint in ``folder``. If ``POLL_INTERVAL_CONF_KEY`` is set, poll until stopped."""
    interval = spark.conf.get(POLL_INTERVAL_CONF_KEY, None)
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    configured_writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` with each micro-batch and its id. An interrupted batch is replayed on restart.

    Each batch is materialised first so that streaming state is updated exactly once, whether ``handler`` reads the
    batch several times or skips it because it was already written before the interruption.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda df, batch_id: handler(checkpoint(df), batch_id)
    )
    run_stream(writer, stream_df.sparkSession, folder)


def read_rows_by_key(table: KeyedTable, lookup_keys: Measured) -> DataFrame:
    """Return rows whose first key column matches ``lookup_keys``, scanning only the buckets for those keys."""
    return lookup_join(
        table.read(near=lookup_keys.frame), lookup_keys, table.keys[0], "left_semi"
    )
