"""Expressions on ``array<double>`` vectors, unrolled per element to stay within whole-stage codegen."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this vector size a loop is faster, because the generated code is too large for the JVM to JIT-compile.
MAX_UNROLLED_TERMS = 64


def make_column_names(prefix: str, count: int) -> tuple[str, ...]:
    """Generate numbered column names, e.g. ``make_column_names("x", 3)`` returns ``("x1", "x2", "x3")``."""
    return tuple(f"{prefix}{number}" for number in range(1, count + 1))


def assemble_vector(columns: Sequence[str]) -> Column:
    """Combine numeric columns of any type into a vector of doubles."""
    return _array_expr(f"double({column})" for column in columns)


def unpack(vector: str, names: Sequence[str]) -> list[Column]:
    """Extract a vector's elements into named columns."""
    return [F.expr(f"{vector}[{i}] AS {name}") for i, name in enumerate(names)]


def standardise(vector: str, means: Sequence[float], scales: Sequence[float]) -> Column:
    """Compute ``(vector - means) / scales`` element-wise."""
    if len(means) > MAX_UNROLLED_TERMS:
        mean, scale = (
            f"array({', '.join(map(_double_literal_sql, numbers))})[position]"
            for numbers in (means, scales)
        )
        return F.expr(
            f"transform({vector}, (value, position) -> (value - {mean}) / {scale})"
        )
    indexed_stats = enumerate(zip(means, scales))
    return _array_expr(
        f"({vector}[{i}] - {_double_literal_sql(mean)}) / {_double_literal_sql(scale)}"
        for i, (mean, scale) in indexed_stats
    )


def affine_transform(
    vector: str, weights: Sequence[Sequence[float]], biases: Sequence[float]
) -> Column:
    """Compute ``vector @ weights + biases``, where ``weights`` has one row per vector element."""
    products = [
        [f"{vector}[{i}] * {_double_literal_sql(weight)}" for weight in row]
        for i, row in enumerate(weights)
    ]
    return _array_expr(
        " + ".join([*terms, _double_literal_sql(bias)])
        for *terms, bias in zip(*products, biases)
    )


def _array_expr(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")


def _double_literal_sql(number: float) -> str:
    return f"double('{float(number)!r}')"
