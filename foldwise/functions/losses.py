"""Per-row error and loss expressions. Their averages are the metrics used to rank models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 to keep the log loss finite.
PROBABILITY_CLIP = 1e-7


def squared_error(predicted: str, actual: str, width: int | None = None) -> Column:
    """Sum the squared differences of two vectors. Passing ``width`` unrolls the sum for whole-stage codegen."""
    if width is None:
        return F.expr(
            f"aggregate(zip_with({predicted}, {actual}, (p, a) -> p - a), 0D, (s, d) -> s + d * d)"
        )
    differences = [f"({predicted}[{i}] - {actual}[{i}])" for i in range(width)]
    return F.expr(
        " + ".join(f"{difference} * {difference}" for difference in differences)
    )


def euclidean_error(predicted: str, actual: str, width: int | None = None) -> Column:
    """Compute the Euclidean distance between vectors. Its mean, the mean Euclidean error (MEE), differs from RMSE."""
    return F.sqrt(squared_error(predicted, actual, width))


def log_loss(probability: str, label: str) -> Column:
    """Compute binary cross-entropy from the positive-class probability and a 0/1 label."""
    clipped = f"least(greatest(double({probability}), {PROBABILITY_CLIP}D), 1 - {PROBABILITY_CLIP}D)"
    return F.expr(f"-ln(if({label} = 1, {clipped}, 1 - {clipped}))")


def logit_log_loss(logit: str, label: str) -> Column:
    """Compute the binary cross-entropy of ``sigmoid(logit)`` in a numerically stable form that needs no clipping."""
    return F.expr(
        f"greatest({logit}, 0) - ({logit}) * ({label}) + log1p(exp(-abs({logit})))"
    )


def hinge_loss(margin: str, label: str) -> Column:
    """Compute ``max(0, 1 - y * margin)``, where y is -1 for label 0 and 1 for label 1."""
    return F.expr(f"greatest(0, 1 - (2 * ({label}) - 1) * double({margin}))")
