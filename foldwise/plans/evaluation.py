"""Evaluation metrics for logged predictions and classifier scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import losses
from foldwise.functions.decisions import FAMILIES, predicted_class, signed
from foldwise.functions.vectors import unpack
from foldwise.operators.lookup import salted_join
from foldwise.operators.metrics import count_correct
from foldwise.runtime.workspace import checkpoint_with_stats
from foldwise.sources.samples import (
    SPLITS,
    read_classification_samples,
    read_labelled_samples,
    read_logged_predictions,
    read_logged_scores,
)
from foldwise.sources.tables import OUTPUTS, TARGETS

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged prediction with its targets and error, which are null if no valid sample matches."""
    joined = _join_targets(spark, tables_dir, "left")
    return joined.select(
        "run_id",
        "id",
        *unpack("outputs", OUTPUTS),
        *unpack("targets", TARGETS),
        "error",
    )


def regression_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's mean Euclidean error and mean squared error (averaged over outputs and rows)."""
    metrics = [
        F.expr("avg(error) AS mee"),
        F.expr(f"avg(squared_error / {len(TARGETS)}) AS mse"),
    ]
    return (
        _join_targets(spark, tables_dir)
        .groupBy("run_id")
        .agg(F.expr("count(*) AS n"), *metrics)
    )


def error_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each run's p50, p90 and p99 error with bounded-size sketches, to show the tail that the mean hides."""
    quantiles = F.expr(
        f"percentile_approx(error, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
    )
    run_stats = (
        _join_targets(spark, tables_dir)
        .groupBy("run_id")
        .agg(F.expr("count(*) AS n"), quantiles)
    )
    return run_stats.select("run_id", "n", *unpack("quantiles", ["p50", "p90", "p99"]))


def threshold_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each logged probability, vote or margin to a class using its model family's decision threshold."""
    classified = read_logged_scores(spark, tables_dir).withColumn(
        "prediction", predicted_class("score", "model")
    )
    predictions = classified.selectExpr("id AS row_id", "model", "prediction")
    return predictions.withColumn("signed_prediction", signed("prediction"))


def classification_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the accuracy and error rate of the logged scores per dataset, model and split."""
    counts = count_correct(_join_labels(spark, tables_dir))
    return counts.selectExpr(
        "* EXCEPT (correct)",
        "correct / n AS accuracy",
        "(n - correct) / n AS error_rate",
    )


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the log loss of the logged probabilities per dataset, model and split."""
    grouped = _join_labels(spark, tables_dir, ("NN", "Linear")).groupBy(
        "dataset_id", "model", "split"
    )
    return grouped.agg(
        F.expr("count(*) AS n"),
        F.avg(losses.log_loss("score", "label")).alias("log_loss"),
    )


def hinge_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hinge loss of the logged margins per dataset and split."""
    grouped = _join_labels(spark, tables_dir, ("SVM",)).groupBy("dataset_id", "split")
    return grouped.agg(
        F.expr("count(*) AS n"),
        F.avg(losses.hinge_loss("score", "label")).alias("hinge_loss"),
    )


def classifier_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each model family's mean test accuracy and the number of datasets where it is best, including ties."""
    counts = count_correct(_join_labels(spark, tables_dir, splits=("test",)))
    accuracies = counts.selectExpr(
        "model",
        "correct / n AS accuracy",
        "max(correct / n) OVER (PARTITION BY dataset_id) AS best",
    )
    return accuracies.groupBy("model").agg(
        F.expr("count(*) AS n_datasets"),
        F.expr("avg(accuracy) AS mean_accuracy"),
        F.expr("count_if(accuracy = best) AS wins"),
    )


def _join_labels(
    spark: SparkSession,
    tables_dir: str,
    families: tuple[str, ...] = FAMILIES,
    splits: tuple[str, ...] = SPLITS,
) -> DataFrame:
    """Join scores to their labels. A sample has at most one score per model family, so the join key is not skewed."""
    samples = read_classification_samples(spark, tables_dir, splits).drop("features")
    return read_logged_scores(spark, tables_dir, families).join(samples, "id")


def _join_targets(
    spark: SparkSession, tables_dir: str, how: str = "inner"
) -> DataFrame:
    """Join predictions to their targets and compute the errors.

    Any number of runs may have scored the same sample, so the join is salted to handle skew.
    """
    targets = read_labelled_samples(spark, tables_dir).select("id", "targets")
    joined = salted_join(
        checkpoint_with_stats(
            read_logged_predictions(spark, tables_dir).drop("scored_at")
        ),
        targets,
        "id",
        how,
    )
    squared_errors = joined.withColumn(
        "squared_error", losses.squared_error("outputs", "targets", len(TARGETS))
    )
    return squared_errors.selectExpr("*", "sqrt(squared_error) AS error")
