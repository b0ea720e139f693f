"""Data quality checks for values that would break model training."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_sql(value: str) -> str:
    """Return a SQL predicate that is true for finite numbers and null for null. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def all_finite(*values: str) -> Column:
    """Return a filter condition that keeps rows where none of the values is null, NaN or infinite."""
    return F.expr(" AND ".join(is_finite_sql(value) for value in values))


def finite_or_null(value: str) -> Column:
    return F.expr(f"if({is_finite_sql(value)}, {value}, NULL)")


def problem(value: str, floating: bool = False, allowed: tuple = ()) -> Column:
    """Return the first failed check: 'null', 'nan', 'infinite' or 'domain' (not in ``allowed``). Null if valid."""
    cases = [f"WHEN {value} IS NULL THEN 'null'"]
    if floating:
        cases += [
            f"WHEN isnan({value}) THEN 'nan'",
            f"WHEN NOT {is_finite_sql(value)} THEN 'infinite'",
        ]
    if allowed:
        cases.append(
            f"WHEN {value} NOT IN ({', '.join(map(repr, allowed))}) THEN 'domain'"
        )
    return F.expr(f"CASE {' '.join(cases)} END")
