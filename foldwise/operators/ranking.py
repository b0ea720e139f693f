"""Row numbering and top-N selection for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.runtime.session import get_parallelism
from foldwise.runtime.workspace import checkpoint

Order = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``rank``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit before the shuffle as well, so
    each task sends at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    whole_groups: bool = False,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``. The ordering must have no ties.

    A window would sort a whole group in one task. Rows are range-partitioned instead, so a large group spans many
    tasks and each partition needs only its row offset. Rows with a null group key are dropped.

    Set ``whole_groups`` if each group is needed in one partition anyway. The output is then partitioned by group and
    sorted, using a single shuffle.
    """
    if whole_groups:
        non_null_df = df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in group_cols)
        )
        sorted_df = non_null_df.repartition(
            get_parallelism(df.sparkSession), *group_cols
        ).sortWithinPartitions(*group_cols, *order_by)
        window = Window.partitionBy(*group_cols)
        window_exprs = {
            "position": F.row_number().over(window.orderBy(*order_by)),
            "group_size": F.count("*").over(window),
        }
        return sorted_df.withColumns(
            {name: expr.cast("long") for name, expr in window_exprs.items()}
        )
    partitioned_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), *group_cols, *order_by
    )
    chunked_df = partitioned_df.sortWithinPartitions(*group_cols, *order_by).withColumn(
        "_piece", F.spark_partition_id()
    )
    return with_presorted_position(chunked_df, group_cols, ["_piece"]).drop("_piece")


def with_presorted_position(
    df: DataFrame, group_cols: Sequence[str], chunk_cols: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size`` to rows that are already sorted.

    ``chunk_cols`` identify a contiguous chunk of a group's rows within one partition, and must sort in chunk order.
    Neither ``chunk_cols`` nor ``group_cols`` may contain nulls.
    """
    if not group_cols:
        return with_presorted_position(
            df.withColumn("_everything", F.lit(True)), ["_everything"], chunk_cols
        ).drop("_everything")
    join_keys = [*group_cols, *chunk_cols]
    numbered_df = checkpoint(df.withColumn("_serial", F.monotonically_increasing_id()))
    chunk_stats = numbered_df.groupBy(*join_keys).agg(
        F.expr("min(_serial) AS _first"), F.expr("count(*) AS _rows")
    )
    # This window processes one row per chunk, not per input row.
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    offsets = chunk_stats.selectExpr(
        *join_keys,
        f"sum(_rows) OVER ({partition_clause} ORDER BY {', '.join(chunk_cols)}) - _rows - _first + 1 AS _offset",
        f"sum(_rows) OVER ({partition_clause}) AS group_size",
    )
    return numbered_df.join(offsets, join_keys).selectExpr(
        *df.columns, "_serial + _offset AS position", "group_size"
    )
