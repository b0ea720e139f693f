"""Skew handling for pigeonhole joins: limit bucket sizes without losing any pairs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.scratch import MaterializeFn

# Each split replicates every member several times, so it is only worthwhile while it shrinks the buckets.
MAX_SPLITS = 2


def split_skewed_buckets(
    df: DataFrame,
    member_col: str,
    limit: int,
    split_fn: Callable[[DataFrame], DataFrame],
    materialize: MaterializeFn,
) -> DataFrame:
    """Split skewed buckets so that no task compares more than about ``limit`` rows against ``limit`` others.

    Rows in a ``bucket`` over the limit are passed to ``split_fn``, which reapplies the pigeonhole principle to what
    the members do not yet share. A bucket that stays oversized is a dense cluster. It is salted into tiles by hashing
    ``member_col``, and each row is replicated with its own ``tile`` and every ``other_tile``. Any two members then
    share one tile pair, and those pairs are distributed across executors. In all other buckets both columns are 0.
    """
    for num_splits in range(MAX_SPLITS + 1):
        skewed = materialize(df.groupBy("bucket").count().filter(f"count > {limit}"))
        if not skewed.rows:
            return df.selectExpr("*", "0L AS tile", "0L AS other_tile")
        if num_splits < MAX_SPLITS:
            split_df = split_fn(df.join(skewed.frame, "bucket", "left_semi"))
            df = materialize(
                df.join(skewed.frame, "bucket", "left_anti").unionByName(split_df)
            ).frame
    sized_df = df.join(skewed.frame, "bucket", "left").withColumn(
        "tiles", F.expr(f"ceil(nvl(count, 1) / {limit})")
    )
    tile_exprs = (
        f"pmod(xxhash64({member_col}), tiles) AS tile",
        "explode(sequence(0L, tiles - 1)) AS other_tile",
    )
    return materialize(sized_df.selectExpr(*df.columns, *tile_exprs)).frame
