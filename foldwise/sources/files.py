"""Ingest raw text files into the jobs' input tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.vectors import unpack
from foldwise.operators.ranking import with_presorted_position
from foldwise.sources.lines import (
    filter_accepted,
    get_latest_by_id,
    parse_regression_lines,
    parse_whitespace,
)
from foldwise.sources.tables import (
    ATTRIBUTES,
    FEATURES,
    SCHEMAS,
    TARGETS,
    read_table,
    table_path,
)

FilePairs = Sequence[tuple[str, str]]


def read_lines(
    spark: SparkSession, sources: Sequence[tuple[str, Mapping[str, object]]]
) -> DataFrame:
    """Read each source's files as ``line_id, file_name, line``, with that source's tags as extra columns.

    A source is a file, folder or glob. Line ids increase by source, then file path, then line order, regardless of
    how Spark splits the files.
    """
    source_dfs = [
        spark.read.text(path)
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "_metadata.file_name",
            "value AS line",
        )
        .withColumns(
            {
                name: F.lit(value)
                for name, value in {"source_no": source_no, **tags}.items()
            }
        )
        for source_no, (path, tags) in enumerate(sources)
    ]
    block_columns = ["source_no", "file_path", "file_block_start"]
    numbered_df = with_presorted_position(
        reduce(DataFrame.unionByName, source_dfs), [], block_columns
    )
    return numbered_df.withColumnRenamed("position", "line_id").drop(
        "group_size", *block_columns
    )


def import_regression_files(
    spark: SparkSession, train_path: str, blind_path: str, tables_dir: str
) -> None:
    """Write ``reg_lines``, then ``reg_train`` and ``reg_blind`` with the latest valid line for each id."""
    sources = [(train_path, {"kind": "train"}), (blind_path, {"kind": "blind"})]
    _write_table(read_lines(spark, sources), tables_dir, "reg_lines")
    lines_df = read_table(spark, tables_dir, "reg_lines")
    for kind, targets in (("train", TARGETS), ("blind", ())):
        samples_df = get_latest_by_id(parse_regression_lines(lines_df, kind))
        unpacked_df = samples_df.select(
            "id", *unpack("features", FEATURES), *unpack("targets", targets)
        )
        _write_table(unpacked_df, tables_dir, f"reg_{kind}")


def import_whitespace_files(
    spark: SparkSession, pairs: FilePairs, tables_dir: str
) -> None:
    """Write ``cls_lines`` and ``cls_samples``. Each pair of train and test paths is a dataset, numbered from 1."""
    _write_table(_read_dataset_lines(spark, pairs), tables_dir, "cls_lines")
    samples_df = filter_accepted(
        parse_whitespace(read_table(spark, tables_dir, "cls_lines"), len(ATTRIBUTES))
    )
    enriched_df = samples_df.selectExpr(
        "*", "line_id AS row_id", "NULL AS tag", "localtimestamp() AS recorded_at"
    )
    _write_table(
        enriched_df.select("*", *unpack("codes", ATTRIBUTES)), tables_dir, "cls_samples"
    )


def import_label_first_files(
    spark: SparkSession, pairs: FilePairs, tables_dir: str
) -> None:
    """Write ``cls_csv_lines``. Each pair of train and test paths is a dataset, numbered from 1."""
    _write_table(_read_dataset_lines(spark, pairs), tables_dir, "cls_csv_lines")


def _read_dataset_lines(spark: SparkSession, pairs: FilePairs) -> DataFrame:
    sources = [
        (path, {"dataset_id": dataset_id, "split": split})
        for dataset_id, pair in enumerate(pairs, 1)
        for split, path in zip(("train", "test"), pair, strict=True)
    ]
    return read_lines(spark, sources)


def _write_table(df: DataFrame, tables_dir: str, table_name: str) -> None:
    columns = [
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    ]
    df.select(*columns).write.parquet(table_path(tables_dir, table_name))
