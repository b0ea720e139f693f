"""Strict numeric parsing of text fields.

Spark's casts also accept 'NaN', '4.5f', hexadecimal floats and stray control characters. Each contains a character
that is invalid in a plain decimal, so one regex check per line rejects them. Java's ``\\s`` and ``\\d`` are ASCII-only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.validity import is_finite_sql


def parse_numbers(fields: str, element_type: str) -> Column:
    """Parse an array of fields as 'int', 'bigint' or 'double'. Validate the result with ``has_parse_error_sql``."""
    has_valid_chars = rf"concat_ws('', {fields}) NOT RLIKE r'[^\d\s.eE+-]'"
    return F.expr(
        f"if({has_valid_chars}, try_cast({fields} AS array<{element_type}>), NULL)"
    )


def has_parse_error_sql(numbers: str) -> str:
    """Return a SQL predicate that is true if any field was non-numeric or overflowed its type."""
    return f"forall({numbers}, value -> {is_finite_sql('double(value)')}) IS NOT TRUE"


def is_blank_sql(text: str) -> str:
    """Return a SQL predicate that is true if the text is empty or contains only ASCII whitespace."""
    return rf"{text} NOT RLIKE r'\S'"
