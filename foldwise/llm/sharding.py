"""Assign documents to shards of nearly equal byte size using best-fit decreasing, keeping each group in one shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.bins import assign_bins, compute_size_histogram
from foldwise.llm.corpus import ROW_KEY_SQL, to_keyed_rows
from foldwise.llm.kernels.best_fit import Plan, plan_for_bin_count
from foldwise.llm.scratch import scratch_tables
from foldwise.operators.lookup import salted_join
from foldwise.operators.ranking import with_position

# Per-document overhead in bytes, added to the text size.
ROW_BYTES = 16
# Sizes are rounded up to this many significant bits, which wastes under 0.05% of a shard and leaves at most 110,000
# distinct sizes for any corpus.
SIZE_BITS = 12


def assign_shards(
    documents: DataFrame,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    group_by: str = "text",
    size_bits: int = SIZE_BITS,
) -> DataFrame:
    """Assign each row to a shard.

    Returns doc_id, size, text_crc32, shard, slot (0-based position in the shard) and ``key``, the join key for
    ``write_shards``.

    Rows with the same ``group_by`` value go to the same shard. Groups are assigned in descending size order, each to
    the shard with the least free space that fits it. Pass either ``capacity`` in bytes, to use as few shards as
    needed, or the number of ``shards``, in which case the capacity is the mean load and a group that fits nowhere goes
    to the least loaded shard. A group larger than the capacity gets its own shard, and shards are empty only if there
    are too few groups. Group sizes are rounded up to ``size_bits`` significant bits for planning. With 63 bits the
    plan is exact and has one row per distinct size.

    A null text is treated as empty, and null ``group_by`` values form one group. Rows with a null or duplicate id still
    get a slot. Groups of equal size are ordered by hash. Empty input produces no shards, and other columns are not
    read.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "give either a positive number of shards or a positive capacity"
        )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row_metadata = documents.select(
        F.expr(ROW_KEY_SQL),
        (F.octet_length(text).cast("bigint") + ROW_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text if group_by == "text" else group_by).alias("group_id"),
    )
    with scratch_tables(documents.sparkSession) as materialize:
        rows = materialize(row_metadata).frame
        group_sizes = rows.groupBy("group_id").agg(F.expr("sum(size) AS total"))
        dropped_bits_sql = f"greatest(length(bin(total)) - {size_bits:d}, 0)"
        rounded_size_sql = f"shiftleft(shiftright(total - 1, {dropped_bits_sql}) + 1, {dropped_bits_sql}) AS size"
        groups = materialize(group_sizes.selectExpr("group_id", rounded_size_sql)).frame
        histogram = compute_size_histogram(groups)
        plan = (
            plan_for_bin_count(histogram, shards)
            if shards
            else Plan(capacity).best_fit_decreasing(histogram)
        )
        group_assignments = assign_bins(groups, ["group_id"], plan).selectExpr(
            "group_id", "int(bin) AS shard"
        )
        numbered = with_position(
            salted_join(rows, group_assignments, "group_id"), ["shard"], ["key"]
        )
    return numbered.selectExpr(
        "key.doc_id", "size", "text_crc32", "shard", "position - 1 AS slot", "key"
    )


def write_shards(documents: DataFrame, assignment: DataFrame, folder: str) -> None:
    """Write each shard to a new Parquet partition ``shard=N``, with documents in slot order across its part files.

    An existing ``shard`` column in ``documents`` is replaced.
    """
    sharded_documents = to_keyed_rows(documents).join(
        assignment.select("key", "shard").distinct(), "key"
    )
    sorted_documents = sharded_documents.repartitionByRange(
        "shard", "key"
    ).sortWithinPartitions("shard", "key")
    columns = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() != "shard"
    ]
    sorted_documents.select("shard", *columns).write.partitionBy("shard").parquet(
        folder
    )
