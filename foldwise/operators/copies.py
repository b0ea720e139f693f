"""Deduplicate rows that are delivered more than once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.kernels.arrow import with_columns
from foldwise.runtime.tasks import Batches, map_batches, extend_schema


def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, avoiding shuffle skew from heavily duplicated rows.

    Spark partially deduplicates before the shuffle in batch queries but not in streams, so that step is added here.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            indexed_keys = pa.table(
                with_columns(batch.select(keys), place=np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(np.asarray(first_indices["place_min"]))

    return (
        map_batches(df, deduplicate_batches, extend_schema(df))
        if df.isStreaming
        else df
    ).dropDuplicates(keys)
