"""Fit classifiers per dataset, on features standardised using that dataset's training rows.

Each job writes its ``models`` and their scalers using the ``cls_models`` schema. Models fitted by a direct solver
also have a ``converged`` flag. ``mlp_classifier`` and ``compare_classifiers`` resume from the ``fits`` checkpoints of
an interrupted run in their output folder, and raise ``ChangedRunError`` if that run used different data or settings.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.decisions import family_class
from foldwise.functions.losses import hinge_loss, logit_log_loss
from foldwise.functions.vectors import make_column_names, unpack
from foldwise.kernels.distances import Euclidean
from foldwise.operators.classifier_epochs import Course
from foldwise.operators.classifiers import (
    score_samples,
    solve_linear_classifiers,
    train_classifiers,
)
from foldwise.operators.knn import count_classification_errors, build_label_index
from foldwise.operators.lookup import lookup_join
from foldwise.operators.metrics import count_correct, split_accuracies
from foldwise.operators.scaling import fit_group_scalers, scale_by_group
from foldwise.presets import (
    CLASSIFIER_EPOCHS,
    LOGISTIC_CLASSIFIER,
    SVM_CLASSIFIER,
    NEIGHBOURS,
    NETWORK_CLASSIFIER,
    TRAINED_CLASSIFIERS,
    Config,
)
from foldwise.runtime.files import exists, write_folder_atomically
from foldwise.runtime.tasks import run_in_parallel
from foldwise.runtime.workspace import (
    Measured,
    checkpoint,
    checkpoint_with_stats,
    resolve_output_folder,
)
from foldwise.sinks.artifacts import (
    read_classifiers,
    saved_step,
    write_classifiers,
    write_report,
)
from foldwise.sinks.manifest import claim_folder, fingerprint
from foldwise.sources.lines import filter_accepted, count_rejected, parse_label_first
from foldwise.sources.samples import read_classification_samples
from foldwise.sources.tables import ATTRIBUTES, read_table

WEIGHTS = make_column_names("w", len(ATTRIBUTES))

_PARTS = ("fits", "models", "votes", "report.json")


def logistic_regression(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    optimizer: str | None = None,
) -> DataFrame:
    """Fit an unregularised logistic regression per dataset and return its weights and their training log loss.

    Uses a direct solver by default, or mini-batch training if ``optimizer`` is set.
    """
    fitted = _fit_linear(
        spark, tables_dir, output_dir, LOGISTIC_CLASSIFIER, optimizer, logit_log_loss
    )
    return fitted.withColumnRenamed("loss", "log_loss")


def linear_svm(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    optimizer: str | None = None,
) -> DataFrame:
    """Fit an unregularised linear SVM per dataset and return its weights and their training hinge loss.

    Uses a direct solver by default, or mini-batch training if ``optimizer`` is set.
    """
    fitted = _fit_linear(
        spark, tables_dir, output_dir, SVM_CLASSIFIER, optimizer, hinge_loss
    )
    return fitted.withColumnRenamed("loss", "hinge_loss")


def mlp_classifier(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    config: Config = NETWORK_CLASSIFIER,
    epochs: int = CLASSIFIER_EPOCHS,
) -> DataFrame:
    """Train a small neural network per dataset and score the train and test rows."""
    folder = resolve_output_folder(spark, output_dir, "network-classifiers")
    samples = checkpoint(read_classification_samples(spark, tables_dir))
    train_samples = samples.filter("split = 'train'")
    claim_folder(
        spark,
        folder,
        _PARTS,
        data=fingerprint(train_samples),
        course=Course([config], epochs),
    )
    scalers = _load_or_fit_scalers(train_samples, folder)
    scaled = scale_by_group(train_samples, scalers, "dataset_id", len(ATTRIBUTES))
    fitted = train_classifiers(scaled, [config], epochs, folder=f"{folder}/fits")
    return score_samples(
        samples.drop("label"), _save_classifiers(fitted, scalers, folder)
    ).select(
        F.expr("id AS row_id"),
        "dataset_id",
        "split",
        F.expr("score AS probability"),
        family_class("score", config.model).alias("prediction"),
    )


def compare_classifiers(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    configs: Sequence[Config] = TRAINED_CLASSIFIERS,
    epochs: int = CLASSIFIER_EPOCHS,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Compare the train and test accuracy of four classifiers on each dataset.

    Reads raw label-first CSV lines with any number of features, and writes a report of the malformed lines.
    """
    folder = resolve_output_folder(spark, output_dir, "classifier-comparison")
    parsed = parse_label_first(read_table(spark, tables_dir, "cls_csv_lines"))
    samples = checkpoint(filter_accepted(parsed).withColumnRenamed("line_id", "id"))
    malformed, data_fingerprint = run_in_parallel(
        spark, partial(count_rejected, parsed), partial(fingerprint, samples)
    )
    claim_folder(
        spark,
        folder,
        _PARTS,
        data=data_fingerprint | {"malformed_lines": malformed},
        course=Course(configs, epochs),
        k=k,
    )
    scalers = _load_or_fit_scalers(samples.filter("split = 'train'"), folder)
    scaled = scale_by_group(samples, scalers, "dataset_id")
    train_samples = scaled.filter("split = 'train'")

    def train_and_evaluate() -> DataFrame:
        models = _save_classifiers(
            train_classifiers(train_samples, configs, epochs, folder=f"{folder}/fits"),
            scalers,
            folder,
        )
        return count_correct(score_samples(samples, models))

    def evaluate_knn() -> DataFrame:
        errors = count_classification_errors(
            build_label_index(train_samples, k, Euclidean), scaled, [k], ["split"]
        )
        return errors.selectExpr(
            "dataset_id", "'kNN' AS model", "split", "n", "n - errors[0] AS correct"
        )

    counts = run_in_parallel(
        spark,
        train_and_evaluate,
        partial(saved_step, spark, f"{folder}/votes", evaluate_knn),
    )
    if not exists(spark, f"{folder}/report.json"):
        write_report(spark, folder, malformed_lines=malformed)
    per_model = DataFrame.unionByName(*counts).groupBy("dataset_id", "model")
    return per_model.agg(
        F.expr("max(if(split = 'train', n, NULL)) AS n_train"), *split_accuracies()
    )


def _fit_linear(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    config: Config,
    optimizer: str | None,
    loss_fn: Callable[[str, str], Column],
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, "linear-classifiers")
    if exists(spark, f"{folder}/models"):
        raise FileExistsError(f"{folder}/models")
    samples = checkpoint(
        read_classification_samples(spark, tables_dir, ("train",)).drop("split")
    )
    scalers = fit_group_scalers(samples, "dataset_id")
    scaled = scale_by_group(samples, scalers, "dataset_id", len(ATTRIBUTES))
    if optimizer is None:
        fitted = solve_linear_classifiers(scaled, config.model)
    else:
        fitted = train_classifiers(scaled, [replace(config, optimizer=optimizer)])
    models = _save_classifiers(fitted, scalers, folder)
    coefficient_cols = [
        F.expr("layers[0].bias[0] AS bias"),
        *unpack("flatten(layers[0].kernel)", WEIGHTS),
    ]
    weights = checkpoint_with_stats(models.select("dataset_id", *coefficient_cols))

    margin_expr = " + ".join(
        [
            "bias",
            *(
                f"{name} * features[{position}]"
                for position, name in enumerate(WEIGHTS)
            ),
        ]
    )
    margins = lookup_join(scaled, weights, "dataset_id").selectExpr(
        "*", f"{margin_expr} AS margin"
    )
    return margins.groupBy("dataset_id", "n_train", "bias", *WEIGHTS).agg(
        F.avg(loss_fn("margin", "label")).alias("loss")
    )


def _load_or_fit_scalers(train_samples: DataFrame, folder: str) -> Measured:
    """Load the saved scalers, or fit and save them.

    Floating-point sums depend on row order, so a resumed run must reuse the exact scalers it started with.
    """
    path = f"{folder}/fits/scalers"
    return checkpoint_with_stats(
        saved_step(
            train_samples.sparkSession,
            path,
            lambda: fit_group_scalers(train_samples, "dataset_id").frame,
        )
    )


def _save_classifiers(fitted: DataFrame, scalers: Measured, folder: str) -> DataFrame:
    models = fitted.join(scalers.frame.drop("n_train"), "dataset_id")
    write_folder_atomically(
        fitted.sparkSession, f"{folder}/models", partial(write_classifiers, models)
    )
    return read_classifiers(fitted.sparkSession, f"{folder}/models")
