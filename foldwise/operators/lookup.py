"""Skew-aware lookups of per-key data (a scaler, a model, an index cell), where one key may hold most of the rows.

The lookup side is broadcast if its measured size allows. Otherwise both sides are shuffled: hot keys are salted to
spread their rows over several tasks, and only those keys' lookup data is replicated. Join keys must not be null.
"""

import math
from collections.abc import Callable, Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.kernels.arrow import coalesce_batches, iter_key_groups
from foldwise.runtime.session import (
    repartition_if_small,
    create_small_dataframe,
    get_parallelism,
)
from foldwise.runtime.tasks import Batches, map_batches
from foldwise.runtime.workspace import Measured

SALT = "_salt"
# Minimum rows per salt bucket; smaller buckets are not worth the overhead.
MIN_SLICE_ROWS = 1000
# Batch sizes for sorting by key, calling a handler and returning output to the JVM, respectively.
SORTED_BYTES = 32 * 2**20
HANDLER_BATCH_ROWS = 10_000
OUTPUT_BYTES = 4 * 2**20

Handler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
HandlerFactory = Callable[[pa.Table | None], Handler]


def lookup_join(
    rows: DataFrame, lookup: Measured, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a lookup table that has a few rows per key. ``how`` must be an inner or left join type."""
    if lookup.fits_broadcast:
        return rows.join(F.broadcast(lookup.frame), key, how)
    return salted_join(rows, lookup.frame, key, how)


def salted_join(
    rows: DataFrame | Measured, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but always use a salted join, for a table expected to be too large to broadcast."""
    rows, lookup_df = salt_hot_keys(rows, lookup_df, key)
    return rows.join(lookup_df, [key, SALT], how).drop(SALT)


def salt_hot_keys(
    rows: DataFrame | Measured, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides, so that no ``(key, SALT)`` holds more than one task's share of rows.

    Each hot key's rows are hashed into salt buckets, numbered consecutively across all hot keys; other keys get -1.
    A hot key must exceed one eighth of a task's share, so there are at most eight hot keys per task.
    """
    spark = lookup_df.sparkSession
    num_tasks = get_parallelism(spark)
    rows, known_row_count = (
        (rows.frame, rows.rows) if isinstance(rows, Measured) else (rows, None)
    )
    key_counts = rows.groupBy(key).agg(F.expr("count(*) AS _rows"))
    total_rows = known_row_count or key_counts.selectExpr("sum(_rows)").scalar()
    key_shares = key_counts.withColumn(
        "_shares", F.col("_rows") * num_tasks / total_rows
    )
    hot_keys, next_salt = [], 0
    for key_value, count, share in sorted(
        key_shares.filter(f"_rows > {MIN_SLICE_ROWS} AND _shares > 1 / 8").collect()
    ):
        num_buckets = min(num_tasks, math.ceil(2 * share), count // MIN_SLICE_ROWS)
        hot_keys.append({key: key_value, "_first": next_salt, "_slices": num_buckets})
        next_salt += num_buckets
    if not hot_keys:
        return rows.withColumn(SALT, F.lit(-1)), lookup_df.withColumn(SALT, F.lit(-1))

    salt_ranges = F.broadcast(
        create_small_dataframe(
            spark, hot_keys, f"{key} {dict(rows.dtypes)[key]}, _first int, _slices int"
        )
    )
    row_salt = F.expr(
        f"if(_slices IS NULL, -1, _first + pmod(hash({', '.join(rows.columns)}), _slices))"
    )
    exploded_salts = F.expr(
        "explode(coalesce(sequence(_first, _first + _slices - 1), array(-1)))"
    )
    return (
        rows.join(salt_ranges, key, "left").select(*rows.columns, row_salt.alias(SALT)),
        lookup_df.join(salt_ranges, key, "left").select(
            *lookup_df.columns, exploded_salts.alias(SALT)
        ),
    )


def map_with_context(
    rows: DataFrame,
    context: Measured,
    key: str,
    make_handler: HandlerFactory,
    schema: str | StructType,
    spread: bool = False,
) -> DataFrame:
    """Stream ``rows`` through per-key Python handlers built from the matching ``context`` rows.

    ``make_handler`` takes a key's context (None if missing) and returns the handler for that key's row batches. Tasks
    hold the context in memory, so the caller must bound its size per key; the number of rows per key is unbounded.
    If the context is broadcast, rows keep their partitioning unless ``spread`` is set for work worth using every core.
    """
    if not context.fits_broadcast:
        return shuffle_map_with_context(rows, context.frame, key, make_handler, schema)
    broadcast_context = context.broadcast

    def process_batches(batches: Batches) -> Batches:
        context_by_key = dict(
            iter_key_groups(broadcast_context.value.sort_by(key), key)
        )
        get_handler = cache(
            lambda key_value: make_handler(context_by_key.get(key_value))
        )
        # Rows arrive unordered, so coalesce before sorting to avoid calling the handlers with many tiny batches.
        for batch in (
            coalesce_batches(batches, SORTED_BYTES)
            if len(context_by_key) > 1
            else batches
        ):
            for key_value, group in iter_key_groups(batch.sort_by(key), key):
                for start in range(0, group.num_rows, HANDLER_BATCH_ROWS):
                    yield from get_handler(key_value)(
                        group.slice(start, HANDLER_BATCH_ROWS)
                    )

    partitioned_df = repartition_if_small(rows) if spread else rows
    return map_batches(
        partitioned_df,
        lambda batches: coalesce_batches(process_batches(batches), OUTPUT_BYTES),
        schema,
    )


def shuffle_map_with_context(
    rows: DataFrame | Measured,
    context: DataFrame,
    key: str,
    make_handler: HandlerFactory,
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_with_context``, but always shuffle, sorting each key's context before its rows."""
    # Columns with the same name and type are shared. Prefix the other context columns to avoid name collisions.
    row_types = dict((rows.frame if isinstance(rows, Measured) else rows).dtypes)
    context_aliases = [
        name if row_types.get(name) == dtype else f"_context_{name}"
        for name, dtype in context.dtypes
    ]
    row_columns = list(row_types)
    context_columns = context.columns
    num_partitions = get_parallelism(context.sparkSession)
    combined_df = _union_with_context(
        *salt_hot_keys(rows, context.toDF(*context_aliases), key)
    )
    # Assigning salt buckets round-robin balances the partitions and never sends a key's context to the same one twice.
    partitioned_df = combined_df.repartitionById(
        num_partitions,
        F.expr(f"pmod(if({SALT} < 0, hash({key}), {SALT}), {num_partitions})"),
    )

    def process_batches(batches: Batches) -> Batches:
        current_key = None
        context_batches = []
        handler = None
        for batch in batches:
            for key_value, group in iter_key_groups(batch, key):
                if key_value != current_key:
                    current_key = key_value
                    context_batches = []
                    handler = None
                num_context_rows = group["_is_row"].false_count
                if num_context_rows:
                    context_batches.append(
                        group[:num_context_rows]
                        .select(context_aliases)
                        .rename_columns(context_columns)
                    )
                if num_context_rows < group.num_rows:
                    handler = handler or make_handler(
                        pa.Table.from_batches(context_batches)
                        if context_batches
                        else None
                    )
                    yield from handler(group[num_context_rows:].select(row_columns))

    sorted_df = partitioned_df.drop(SALT).sortWithinPartitions(key, "_is_row")
    return map_batches(
        sorted_df,
        lambda batches: coalesce_batches(process_batches(batches), OUTPUT_BYTES),
        schema,
    )


def _union_with_context(rows: DataFrame, context: DataFrame) -> DataFrame:
    """Union both sides. Missing arrays default to empty, as Spark converts runs of null arrays in quadratic time."""
    default_exprs = {
        name: f"CAST({'array()' if dtype.startswith('array') else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in rows.dtypes + context.dtypes
    }

    def align_schema(df: DataFrame) -> DataFrame:
        columns = [
            name if name in df.columns else default_expr
            for name, default_expr in default_exprs.items()
        ]
        return df.selectExpr(*columns, f"{df is rows} AS _is_row")

    return align_schema(context).union(align_schema(rows))
