"""Helpers for comparing job output with expected rows computed by DuckDB or NumPy."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from foldwise.sources.tables import SCHEMAS


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                connection.register(name, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats may differ by ``tolerance``; NaN equals NaN."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"got {actual_row}, expected {expected_row}"


def _sort_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance) or (
            actual != actual and expected != expected
        )
    return actual == expected
