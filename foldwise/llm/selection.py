"""Sample a bounded number of labelled training rows from a table of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest hashes, or all distinct rows if there are fewer.

    Rows are pre-filtered by a hash threshold before sorting. The filter keeps about twice as many rows as needed,
    which is enough to fill the sample and avoids every partition sending ``limit`` rows to a single task.
    """
    distinct_df = df.distinct()
    row_hash = F.xxhash64(*df.columns)
    fraction = 2 * (limit + 100) / max(distinct_df.count(), 1)
    return (
        distinct_df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(limit)
    )
