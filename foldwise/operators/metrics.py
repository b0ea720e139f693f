"""Aggregate scored rows into model evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.decisions import predicted_class
from foldwise.functions.losses import euclidean_error

SPLIT_ERRORS = {"train": "mee_tr", "val": "mee_val", "test": "mee_ts"}


def mee_by_split(scored_df: DataFrame, by: str, width: int | None = None) -> DataFrame:
    """Compute the mean Euclidean error of ``outputs`` against ``targets`` per group and ``split`` (null if empty)."""
    errors_df = scored_df.withColumn(
        "error", euclidean_error("outputs", "targets", width)
    )
    mean_exprs = [
        F.expr(f"avg(error) FILTER (WHERE split = '{split}') AS {name}")
        for split, name in SPLIT_ERRORS.items()
    ]
    return errors_df.groupBy(by).agg(*mean_exprs)


def count_correct(scored_df: DataFrame) -> DataFrame:
    """Count total (``n``) and ``correct`` predictions per dataset, model and split, from ``score`` and ``label``."""
    correct_count = F.count_if(predicted_class("score", "model") == F.col("label"))
    return scored_df.groupBy("dataset_id", "model", "split").agg(
        F.expr("count(*) AS n"), correct_count.alias("correct")
    )


def split_accuracies() -> list[Column]:
    """Return aggregate expressions that compute ``acc_train`` and ``acc_test`` from ``split, n, correct``."""
    return [
        F.expr(f"max(correct / n) FILTER (WHERE split = '{split}') AS acc_{split}")
        for split in ("train", "test")
    ]
