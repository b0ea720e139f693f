"""Retrieve full loss histories for the trials in a micro-batch, at a cost independent of other trials.

Spark's state store groups each trial's epochs into bounded chunks and emits a whole chunk whenever it receives a row.
Most histories fit in one chunk, so even a very late row yields the full history. Only trials with epochs outside
the first chunk need a table lookup for their remaining chunks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.validity import finite_or_null
from foldwise.operators.stopping import CHUNK_EPOCHS
from foldwise.runtime.workspace import checkpoint_with_stats
from foldwise.sinks.tables import KeyedTable
from foldwise.streaming.runner import NUM_BUCKETS, read_rows_by_key

_KEYS = ["trial_id", "chunk"]


def get_updated_chunks(losses_df: DataFrame) -> DataFrame:
    """Collect deduplicated ``epochs`` per chunk. In update mode, each chunk in a micro-batch is emitted in full."""
    epoch = F.struct("epoch", finite_or_null("loss").alias("loss"))
    chunk = F.expr(f"floor(epoch / {CHUNK_EPOCHS:d}) AS chunk")
    return losses_df.groupBy("trial_id", chunk).agg(
        F.collect_set(epoch).alias("epochs")
    )


class LossHistoryStore:
    """Stores loss histories in ``chunks`` and tracks trials with epochs outside the first chunk in ``long_trials``."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        chunk_schema = "trial_id bigint, chunk bigint, epochs array<struct<epoch: int, loss: double>>"
        self.chunks = KeyedTable(
            spark, f"{folder}/chunks", chunk_schema, _KEYS, buckets
        )
        self.long_trials = KeyedTable(
            spark,
            f"{folder}/long_trials",
            "trial_id bigint, chunk bigint",
            ["trial_id"],
        )

    def update(self, chunks_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a ``get_updated_chunks`` micro-batch and return all ``trial_id, epoch, loss`` rows for its trials."""
        trials_df = chunks_df.groupBy("trial_id").agg(
            F.expr("max(nullif(chunk, 0)) AS chunk")
        )
        self.chunks.write(chunks_df, batch_id)
        self.long_trials.write(trials_df.filter("chunk IS NOT NULL"), batch_id)
        long_trial_ids = checkpoint_with_stats(
            self.long_trials.read()
            .join(trials_df, "trial_id", "left_semi")
            .select("trial_id")
        )
        if long_trial_ids.rows:
            chunks_df = chunks_df.unionByName(
                read_rows_by_key(self.chunks, long_trial_ids).join(
                    chunks_df, _KEYS, "left_anti"
                )
            )
        return chunks_df.selectExpr("trial_id", "inline(epochs)")
