"""DuckDB SQL reference queries for the ingestion jobs."""

from foldwise.sources.samples_sql import (
    ATTRIBUTES,
    FEATURES,
    LABELLED,
    TARGETS,
    format_columns,
)

_SPACE = r" \t\n\v\f\r"
_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_field(field: str, pattern: str, sql_type: str) -> str:
    return f"try_cast(regexp_extract({field}, '^[{_SPACE}]*({pattern})[{_SPACE}]*$', 1) AS {sql_type})"


def _parse_id_first(kind: str, columns: list[str]) -> str:
    return f"""
        SELECT * FROM (
            SELECT line_id, {_parse_field("f[1]", _INTEGER, "BIGINT")} AS id,
                   {format_columns(_parse_field("f[{n} + 1]", _DECIMAL, "DOUBLE") + " AS {c}", columns)}
            FROM (SELECT line_id, string_split(split_part(line, '#', 1), ',') AS f
                  FROM reg_lines WHERE kind = '{kind}'))
        WHERE id IS NOT NULL AND {format_columns("isfinite({c})", columns, " AND ")}"""


LABELLED_LINES = _parse_id_first("train", FEATURES + TARGETS)
BLIND_LINES = _parse_id_first("blind", FEATURES)

LABEL_FIRST_LINES = f"""
    WITH parsed AS (
        SELECT *, list_transform(string_split(line, ','), lambda f: {_parse_field("f", _DECIMAL, "DOUBLE")}) AS v
        FROM cls_csv_lines),
    formed AS (
        FROM parsed WHERE split IN ('train', 'test') AND len(v) > 1 AND v[1] IN (0, 1)
                      AND len(list_filter(v, lambda x: isfinite(x))) = len(v)),
    widths AS (SELECT dataset_id, arg_min(len(v), line_id) AS width FROM formed WHERE split = 'train' GROUP BY ALL)
    SELECT line_id, dataset_id, split, v[1]::INT AS label, v[2:] AS features
    FROM formed JOIN widths USING (dataset_id) WHERE len(v) = width"""

WHITESPACE_FIELDS = (
    f"(SELECT *, regexp_extract_all(line, '[^{_SPACE}]+') AS f FROM cls_lines)"
)
WHITESPACE_LINES = f"""
    SELECT * REPLACE (label::INT AS label) FROM (
        SELECT line_id, dataset_id, split, {_parse_field("f[1]", _DECIMAL, "DOUBLE")} AS label,
               {format_columns(_parse_field("f[{n} + 1]", _INTEGER, "INT") + " AS {c}", ATTRIBUTES)}
        FROM {WHITESPACE_FIELDS})
    WHERE label IN (0, 1) AND {format_columns("{c} IS NOT NULL", ATTRIBUTES, " AND ")}"""


def _validate_column(
    table: str, key_column: str, column: str, is_float: bool, allowed_values: str = ""
) -> str:
    # DuckDB evaluates isnan using Parquet statistics, which exclude NaN, so detect NaN by casting to a string.
    non_finite_cases = f"WHEN {column}::VARCHAR LIKE '%nan' THEN 'nan' WHEN isinf({column}) THEN 'infinite'"
    return f"""
        SELECT '{table}' AS source, {key_column} AS id, '{column}' AS column_name,
               CASE WHEN {column} IS NULL THEN 'null'
                    {non_finite_cases if is_float else ""}
                    {f"WHEN {column} NOT IN {allowed_values} THEN 'domain'" if allowed_values else ""}
               END AS problem
        FROM {table} WHERE problem IS NOT NULL"""


SAMPLE_PROBLEMS = " UNION ".join(
    [
        *(
            _validate_column("reg_train", "id", column, True)
            for column in FEATURES + TARGETS
        ),
        *(_validate_column("reg_blind", "id", column, True) for column in FEATURES),
        *(
            _validate_column("cls_samples", "row_id", column, False)
            for column in ATTRIBUTES
        ),
        _validate_column("cls_samples", "row_id", "split", False, "('train', 'test')"),
        _validate_column("cls_samples", "row_id", "label", True, "(0, 1)"),
    ]
)

MERGED_SAMPLES = f"""
    FROM (FROM {LABELLED} UNION ALL BY NAME ({LABELLED_LINES}))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC NULLS LAST) = 1"""
