"""Parsers for the three text formats, each taking a DataFrame with a ``line`` column.

Each parser keeps every input row and adds the typed columns and a ``reason``: null for an accepted line, ``BLANK``
for a blank one, and otherwise the rejection reason. Typed columns are valid only when ``reason`` is null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.text import is_blank_sql, parse_numbers, has_parse_error_sql
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.workspace import checkpoint, checkpoint_with_stats
from foldwise.sources.samples import LABELS, SPLITS
from foldwise.sources.tables import FEATURES, TARGETS

BLANK = "blank"


def parse_id_first(
    lines_df: DataFrame, num_features: int, num_targets: int = 0
) -> DataFrame:
    """Parse comma-separated ``id, features, targets``. '#' starts a comment anywhere, and extra fields are ignored."""
    return parse_fields(
        lines_df,
        range(2, num_features + 2),
        range(num_features + 2, num_features + num_targets + 2),
    )


def parse_fields(
    lines_df: DataFrame,
    feature_positions: Sequence[int],
    target_positions: Sequence[int] = (),
) -> DataFrame:
    """Like ``parse_id_first``, with explicit field positions. The id is field 1, and unlisted fields are ignored."""
    positions = [*feature_positions, *target_positions]
    if not feature_positions or min(positions) < 2:
        raise ValueError(
            f"expected at least one feature, and fields from 2 on, got {positions}"
        )
    fields_df = lines_df.selectExpr(
        "*",
        f"split(substring_index(line, '#', 1), ',', {max(positions) + 1}) AS fields",
    )
    values_df = fields_df.withColumns(
        {
            "ids": parse_numbers("slice(fields, 1, 1)", "bigint"),
            "numbers": parse_numbers(
                f"array({', '.join(f'get(fields, {pos - 1})' for pos in positions)})",
                "double",
            ),
        }
    )
    return values_df.selectExpr(
        *lines_df.columns,
        "ids[0] AS id",
        f"slice(numbers, 1, {len(feature_positions)}) AS features",
        f"slice(numbers, {len(feature_positions) + 1}, {len(target_positions)}) AS targets",
        f"""CASE WHEN size(fields) = 1 AND {is_blank_sql('fields[0]')} THEN '{BLANK}'
                 WHEN size(fields) < {max(positions)} THEN 'too few fields'
                 WHEN ids[0] IS NULL THEN 'bad id'
                 WHEN {has_parse_error_sql("numbers")} THEN 'bad number'
            END AS reason""",
    )


def parse_regression_lines(lines_df: DataFrame, kind: str) -> DataFrame:
    """Parse the lines of the given ``kind``: 'train' (with targets) or 'blind' (without)."""
    num_targets = {"train": len(TARGETS), "blind": 0}[kind]
    return parse_id_first(
        lines_df.filter(F.col("kind") == kind), len(FEATURES), num_targets
    )


def parse_whitespace(lines_df: DataFrame, num_attributes: int) -> DataFrame:
    """Parse a whitespace-separated ``label`` and integer ``codes``. Extra fields are ignored."""
    fields_df = lines_df.selectExpr(
        "*", r"regexp_extract_all(line, r'\S+', 0) AS fields"
    )
    values_df = fields_df.withColumns(
        {
            "labels": parse_numbers("slice(fields, 1, 1)", "double"),
            "codes": parse_numbers(f"slice(fields, 2, {num_attributes})", "int"),
        }
    )
    return values_df.selectExpr(
        *lines_df.columns,
        "try_cast(get(labels, 0) AS int) AS label",
        "codes",
        f"""CASE WHEN size(fields) = 0 THEN '{BLANK}'
                 WHEN size(fields) <= {num_attributes} THEN 'too few fields'
                 WHEN (labels[0] IN {LABELS}) IS NOT TRUE THEN 'bad label'
                 WHEN {has_parse_error_sql("codes")} THEN 'bad attribute'
            END AS reason""",
    )


def parse_label_first(lines_df: DataFrame) -> DataFrame:
    """Parse comma-separated ``label, features`` of any width. The input must also have ``line_id, dataset_id, split``.

    A dataset's first valid training line sets its feature count, and lines with a different count are rejected.
    """
    values_df = lines_df.withColumn(
        "numbers", parse_numbers("split(line, ',')", "double")
    )
    parsed_df = checkpoint(
        values_df.selectExpr(
            *lines_df.columns,
            "try_cast(numbers[0] AS int) AS label",
            "slice(numbers, 2, size(numbers)) AS features",
            f"""CASE WHEN {is_blank_sql('line')} THEN '{BLANK}'
                     WHEN split NOT IN {SPLITS} THEN 'unknown split'
                     WHEN size(numbers) < 2 THEN 'too few fields'
                     WHEN {has_parse_error_sql("numbers")} THEN 'bad number'
                     WHEN numbers[0] NOT IN {LABELS} THEN 'bad label'
                END AS reason""",
        )
    )
    train_df = filter_accepted(parsed_df).filter("split = 'train'")
    widths_df = train_df.groupBy("dataset_id").agg(
        F.expr("min_by(size(features), line_id) AS width")
    )
    reason_expr = """CASE WHEN reason IS NOT NULL THEN reason
                     WHEN width IS NULL THEN 'dataset has no training line'
                     WHEN size(features) != width THEN 'wrong width'
                END"""
    return (
        lookup_join(parsed_df, checkpoint_with_stats(widths_df), "dataset_id", "left")
        .withColumn("reason", F.expr(reason_expr))
        .drop("width")
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("line", "reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their input columns and rejection reason."""
    return parsed.filter(f"reason != '{BLANK}'").drop(
        "id", "label", "codes", "features", "targets"
    )


def count_rejected(parsed: DataFrame) -> dict[str, int]:
    """Count the rejected lines by reason."""
    return dict(sorted(filter_rejected(parsed).groupBy("reason").count().collect()))


def get_latest_by_id(parsed: DataFrame) -> DataFrame:
    """Return ``id, line_id, features, targets`` from each id's latest accepted line, which supersedes earlier ones."""
    latest_df = (
        filter_accepted(parsed)
        .groupBy("id")
        .agg(F.expr("max(struct(line_id, features, targets)) AS latest"))
    )
    return latest_df.select("id", "latest.*")


def filter_new_or_updated(latest_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows whose id is new or whose stored ``line_id`` is older or null, with an ``is_stored`` flag."""
    existing_df = stored_df.selectExpr(
        "id", "line_id AS stored_line", "true AS is_stored"
    )
    return latest_df.join(existing_df, "id", "left").filter(
        "stored_line IS NULL OR line_id > stored_line"
    )
