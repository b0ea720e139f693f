"""Ingest raw lines and unvalidated tables as clean samples, and quarantine invalid records."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.validity import problem
from foldwise.functions.vectors import unpack
from foldwise.runtime.tasks import run_in_parallel
from foldwise.runtime.workspace import checkpoint, resolve_output_folder
from foldwise.sinks.artifacts import write_report
from foldwise.sinks.tables import KeyedTable
from foldwise.sources.lines import (
    filter_accepted,
    get_latest_by_id,
    filter_new_or_updated,
    parse_label_first,
    parse_regression_lines,
    parse_whitespace,
    filter_rejected,
)
from foldwise.sources.samples import LABELS, SPLITS, read_labelled_samples
from foldwise.sources.tables import (
    ATTRIBUTES,
    FEATURES,
    TARGETS,
    read_table,
    build_columns_ddl,
)

# Validation rules per table: the key column, and the keyword arguments to ``problem`` for each validated column.
_FLOATING = {"floating": True}
SAMPLE_CHECKS = {
    "reg_train": ("id", dict.fromkeys(FEATURES + TARGETS, _FLOATING)),
    "reg_blind": ("id", dict.fromkeys(FEATURES, _FLOATING)),
    "cls_samples": (
        "row_id",
        {"split": {"allowed": SPLITS}, "label": _FLOATING | {"allowed": LABELS}}
        | dict.fromkeys(ATTRIBUTES, {}),
    ),
}
STORED_SAMPLE_COLUMNS = (
    f"id bigint, {build_columns_ddl(FEATURES + TARGETS, 'double')}, line_id bigint"
)


def read_labeled_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse id, features and targets from labelled lines. Write malformed lines to ``rejected`` with a reason."""
    parsed = checkpoint(
        parse_regression_lines(read_table(spark, tables_dir, "reg_lines"), "train")
    )
    samples = _quarantine_rejected_lines(
        parsed, resolve_output_folder(spark, output_dir, "labelled-lines")
    )
    return samples.select(
        "line_id", "id", *unpack("features", FEATURES), *unpack("targets", TARGETS)
    )


def read_unlabeled_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse id and features from unlabelled (blind) lines. Write malformed lines to ``rejected`` with a reason."""
    parsed = checkpoint(
        parse_regression_lines(read_table(spark, tables_dir, "reg_lines"), "blind")
    )
    samples = _quarantine_rejected_lines(
        parsed, resolve_output_folder(spark, output_dir, "blind-lines")
    )
    return samples.select("line_id", "id", *unpack("features", FEATURES))


def read_label_first_csv(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse label and features from CSV lines with their dataset's field count. Write invalid lines to ``rejected``."""
    parsed = parse_label_first(read_table(spark, tables_dir, "cls_csv_lines"))
    samples = _quarantine_rejected_lines(
        parsed, resolve_output_folder(spark, output_dir, "label-first-lines")
    )
    return samples.select("line_id", "dataset_id", "split", "label", "features")


def read_whitespace_table(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse label and attributes from whitespace-delimited lines. Write malformed lines to ``rejected``."""
    parsed = checkpoint(
        parse_whitespace(read_table(spark, tables_dir, "cls_lines"), len(ATTRIBUTES))
    )
    samples = _quarantine_rejected_lines(
        parsed, resolve_output_folder(spark, output_dir, "whitespace-lines")
    )
    return samples.select(
        "line_id", "dataset_id", "split", "label", *unpack("codes", ATTRIBUTES)
    )


def validate_samples(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row for each sample and column whose value is invalid for training.

    Writes each table's deduplicated samples: valid rows to ``clean/<table>``, and invalid rows to
    ``quarantine/<table>`` with all their columns and validation errors.
    """
    folder = resolve_output_folder(spark, output_dir, "validation")
    write_tasks, quarantined = [], {}
    for table, (key_col, checks) in SAMPLE_CHECKS.items():
        samples = read_table(spark, tables_dir, table)
        error_cols = {name: problem(name, **check) for name, check in checks.items()}
        is_valid = F.coalesce(*error_cols.values()).isNull()
        error_map = F.map_from_arrays(
            F.lit(list(error_cols)), F.array(*error_cols.values())
        )
        invalid = samples.filter(~is_valid).dropDuplicates([key_col])
        quarantined[table] = invalid.withColumn(
            "problems", F.map_filter(error_map, lambda _, error: error.isNotNull())
        )
        write_tasks.append(
            partial(quarantined[table].write.parquet, f"{folder}/quarantine/{table}")
        )
        write_tasks.append(
            partial(
                samples.filter(is_valid).dropDuplicates([key_col]).write.parquet,
                f"{folder}/clean/{table}",
            )
        )
    run_in_parallel(spark, *write_tasks)
    validation_errors = [
        spark.read.schema(quarantined[table].schema)
        .parquet(f"{folder}/quarantine/{table}")
        .selectExpr(
            f"'{table}' AS source",
            f"{key_col} AS id",
            "explode(problems) AS (column_name, problem)",
        )
        for table, (key_col, _) in SAMPLE_CHECKS.items()
    ]
    return reduce(DataFrame.unionByName, validation_errors)


def upsert_labeled_samples(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming labelled lines into the ``samples`` table and return its updated contents.

    The first run seeds the table from ``reg_train``. An interrupted run leaves the table unchanged and is safe to retry.
    Each run writes its inserted, replaced and rejected row counts under ``merges``.
    """
    folder = resolve_output_folder(spark, output_dir, "stored-samples")
    table = KeyedTable(spark, f"{folder}/samples", STORED_SAMPLE_COLUMNS, ["id"])
    table.write(
        _to_storage_schema(
            read_labelled_samples(spark, tables_dir).selectExpr(
                "*", "bigint(NULL) AS line_id"
            )
        ),
        0,
    )
    counts = merge_labelled_lines(table, read_table(spark, tables_dir, "reg_lines"))
    write_report(
        spark, f"{folder}/merges/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}", **counts
    )
    return table.read()


def merge_labelled_lines(table: KeyedTable, lines: DataFrame) -> dict[str, int]:
    """Upsert lines that are new or newer than the stored row; return the inserted, replaced and rejected counts.

    The table stores each row's ``line_id``, so the merge is idempotent and handles out-of-order delivery.
    """
    parsed = checkpoint(parse_regression_lines(lines, "train"))
    changes = checkpoint(filter_new_or_updated(get_latest_by_id(parsed), table.read()))
    counts = changes.selectExpr(
        "count_if(is_stored IS NULL) AS inserted", "count(is_stored) AS replaced"
    ).first()
    if sum(counts):
        table.write(_to_storage_schema(changes), max(table.batches(), default=-1) + 1)
    return counts.asDict() | {"rejected": filter_rejected(parsed).count()}


def _to_storage_schema(samples: DataFrame) -> DataFrame:
    return samples.select(
        "id", *unpack("features", FEATURES), *unpack("targets", TARGETS), "line_id"
    )


def _quarantine_rejected_lines(parsed: DataFrame, folder: str) -> DataFrame:
    filter_rejected(parsed).write.parquet(f"{folder}/rejected")
    return filter_accepted(parsed)
