"""Ingest streaming classification samples and incrementally update their scalers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import unpack
from foldwise.operators.scaling import compute_feature_moments
from foldwise.runtime.tasks import run_in_parallel
from foldwise.runtime.workspace import resolve_output_folder
from foldwise.sinks.tables import AppendTable, KeyedTable
from foldwise.sources.lines import (
    BLANK,
    filter_accepted,
    parse_whitespace,
    filter_rejected,
)
from foldwise.sources.samples import read_classification_samples
from foldwise.sources.tables import ATTRIBUTES, stream_table, build_columns_ddl
from foldwise.streaming.runner import run_foreach_batch


def stream_ingest_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse whitespace-delimited lines, route them to ``samples``, ``quarantine`` or ``blanks``, and return counts."""
    folder = resolve_output_folder(spark, output_dir, "line-ingestion")
    base_schema = "line_id bigint, dataset_id bigint, split string"
    samples = AppendTable(
        spark,
        f"{folder}/samples",
        f"{base_schema}, label int, {build_columns_ddl(ATTRIBUTES, 'int')}",
    )
    quarantine = AppendTable(
        spark, f"{folder}/quarantine", f"{base_schema}, line string, reason string"
    )
    blanks = AppendTable(spark, f"{folder}/blanks", base_schema)

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            spark,
            lambda: samples.write(
                filter_accepted(parsed_df).select("*", *unpack("codes", ATTRIBUTES)),
                batch_id,
            ),
            lambda: quarantine.write(filter_rejected(parsed_df), batch_id),
            lambda: blanks.write(parsed_df.filter(f"reason = '{BLANK}'"), batch_id),
        )

    run_foreach_batch(
        parse_whitespace(stream_table(spark, tables_dir, "cls_lines"), len(ATTRIBUTES)),
        write_batch,
        folder,
    )

    tables = {"accepted": samples, "rejected": quarantine, "blank": blanks}
    tagged_dfs = [
        table.read().withColumn("fate", F.lit(status))
        for status, table in tables.items()
    ]
    lines_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    count_exprs = [
        F.expr(f"count_if(fate = '{status}') AS n_{status}") for status in tables
    ]
    return lines_df.groupBy("dataset_id", "split").agg(
        *count_exprs, F.expr("count_if(label = 1) AS n_positive")
    )


def stream_feature_stats(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each dataset's feature statistics in ``scalers`` as its training rows arrive."""
    folder = resolve_output_folder(spark, output_dir, "live-scalers")
    schema = "dataset_id bigint, attribute string, n bigint, mean double, scale double"
    scalers = KeyedTable(
        spark, f"{folder}/scalers", schema, ["dataset_id", "attribute"]
    )
    moments_df = compute_feature_moments(
        read_classification_samples(spark, tables_dir, ("train",), stream_table),
        ["dataset_id"],
    )
    run_foreach_batch(
        moments_df.selectExpr("*", f"array{ATTRIBUTES}[position] AS attribute"),
        scalers.write,
        folder,
        "update",
    )
    return scalers.read()
