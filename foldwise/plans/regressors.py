"""Jobs that train individual linear and neural network regressors."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.losses import euclidean_error
from foldwise.functions.validity import finite_or_null
from foldwise.functions.vectors import unpack
from foldwise.operators.fits import Fit
from foldwise.operators.full_batch import (
    compress,
    train_linear,
    train_models,
    fit_least_squares,
)
from foldwise.operators.knn import compute_regression_errors
from foldwise.operators.models import Model, apply_models, load_models, predict
from foldwise.operators.neighbours import NeighbourIndex
from foldwise.operators.scaling import scale_by_group
from foldwise.operators.splits import with_folds
from foldwise.operators.training import Trainer
from foldwise.plans.runs import Run
from foldwise.plans.scoring import load_valid_regressors
from foldwise.presets import (
    COMPARISON_SCHEDULE,
    NEIGHBOURS,
    NETWORK_REGRESSOR,
    OPTIMIZERS,
    Config,
    Schedule,
)
from foldwise.runtime.files import write_folder_atomically
from foldwise.runtime.session import create_small_dataframe
from foldwise.runtime.workspace import checkpoint_with_stats, resolve_output_folder
from foldwise.sinks.artifacts import write_regressors
from foldwise.sinks.tables import AppendTable
from foldwise.sources.samples import read_labelled_samples
from foldwise.sources.tables import (
    FEATURES,
    MODEL_COLUMNS_DDL,
    OUTPUTS,
    SCHEMAS,
    TARGETS,
    build_columns_ddl,
)


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact least-squares weights on standardised features for all targets in a single pass."""
    records = [
        {"target": target, "term": term, "weight": weight}
        for stats in compress(read_labelled_samples(spark, tables_dir)).values()
        for term, weights in zip((*FEATURES, "intercept"), stats.solve())
        for target, weight in zip(TARGETS, weights)
    ]
    return create_small_dataframe(
        spark, records, "target string, term string, weight double"
    )


def linear_regression_gd(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    optimizers: Sequence[str] = OPTIMIZERS,
    rate: float = 0.01,
    epochs: int = 300,
) -> DataFrame:
    """Run full-batch gradient descent with each optimizer and return the loss curves. Writes the final ``models``."""
    folder = resolve_output_folder(spark, output_dir, "linear-descent")
    model_records, loss_records = [], []
    for stats in compress(read_labelled_samples(spark, tables_dir)).values():
        for optimizer in optimizers:
            model, losses = train_linear(stats, optimizer, rate, epochs)
            model_records.append({"optimizer": optimizer} | model.record())
            loss_records += [
                {"optimizer": optimizer, "epoch": epoch, "loss": loss}
                for epoch, loss in enumerate(losses, 1)
            ]
    create_small_dataframe(
        spark, model_records, f"optimizer string, {MODEL_COLUMNS_DDL}"
    ).coalesce(1).write.parquet(f"{folder}/models")
    return create_small_dataframe(
        spark, loss_records, "optimizer string, epoch int, loss double"
    )


def mlp_regressor(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    config: Config = NETWORK_REGRESSOR,
    schedule: Schedule = COMPARISON_SCHEDULE,
) -> DataFrame:
    """Train a network on the training split and predict every labelled row. Writes the ``model`` with its scaler.

    Interrupted runs resume in the same way as ``fit_early_stopping``.
    """
    samples, fit = _train_and_save(
        spark, tables_dir, output_dir, config, schedule, both_losses=False
    )
    if fit is None:
        return create_small_dataframe(
            spark,
            [],
            f"id bigint, split string, {build_columns_ddl(OUTPUTS, 'double')}",
        )
    predictions = predict(samples.select("id", "split", "features"), fit.network)
    return predictions.select("id", "split", *unpack("outputs", OUTPUTS))


def fit_early_stopping(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    config: Config = NETWORK_REGRESSOR,
    schedule: Schedule = COMPARISON_SCHEDULE,
) -> DataFrame:
    """Train a network with early stopping on validation loss and return the loss history.

    Writes the best epoch's ``model``. Restarting with the same ``output_dir`` resumes from the latest snapshot and
    produces the same history as an uninterrupted run. Resuming fails if the samples or settings have changed.
    """
    _, fit = _train_and_save(
        spark, tables_dir, output_dir, config, schedule, both_losses=True
    )
    records = [
        {
            "epoch": epoch,
            "loss": loss,
            "val_loss": val_loss,
            "is_best": epoch == fit.best_epoch,
        }
        for epoch, (loss, val_loss) in enumerate(fit.history if fit else [], 1)
    ]
    history = create_small_dataframe(
        spark, records, "epoch int, loss double, val_loss double, is_best boolean"
    )
    return history.withColumn("val_loss", F.expr("nanvl(val_loss, NULL)"))


def continue_training(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    rate: float = 0.001,
    epochs: int = 30,
) -> DataFrame:
    """Fine-tune each valid saved model with deterministic full-batch Adam and return the loss curves.

    Writes the updated ``models`` (``reg_models`` schema, scalers unchanged) and their ``losses``.
    """
    folder = resolve_output_folder(spark, output_dir, "continued-training")
    models_table = AppendTable(spark, f"{folder}/models", SCHEMAS["reg_models"])
    losses_table = AppendTable(
        spark, f"{folder}/losses", "model_id bigint, epoch int, loss double"
    )
    if models_table.batches():
        raise FileExistsError(models_table.path)
    samples = checkpoint_with_stats(read_labelled_samples(spark, tables_dir))
    saved_models = load_valid_regressors(spark, tables_dir, folder).withColumn(
        "penalty", F.zeroifnull(finite_or_null("l2"))
    )
    for batch_id, batch in enumerate(
        load_models(saved_models, ["model_id", "model", "l2", "penalty"])
    ):
        batch_metadata, models = zip(*batch)
        results = train_models(
            samples,
            models,
            [metadata["penalty"] for metadata in batch_metadata],
            "Adam",
            rate,
            epochs,
        )
        model_records, loss_records = [], []
        for metadata, (model, history) in zip(batch_metadata, results):
            model_records.append(metadata | model.record())
            loss_records += [
                metadata | {"epoch": epoch, "loss": loss}
                for epoch, loss in enumerate(history)
            ]
        for table, records in (
            (models_table, model_records),
            (losses_table, loss_records),
        ):
            table.write(
                create_small_dataframe(spark, records, table.schema).coalesce(1),
                batch_id,
            )
    return losses_table.read()


def cross_validate_regressors(
    spark: SparkSession, tables_dir: str, folds: int = 5, k: int = NEIGHBOURS
) -> DataFrame:
    """Compare least squares and kNN by cross-validation, scaling within each fold."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")
    checkpointed = checkpoint_with_stats(
        with_folds(read_labelled_samples(spark, tables_dir), folds)
    )
    samples = checkpointed.frame
    fold_stats = compress(checkpointed.frame, "fold")
    if len(fold_stats) < folds:
        return create_small_dataframe(
            spark, [], "model string, fold int, n_val bigint, mee_val double"
        )

    # Sufficient statistics are computed once per fold. Merge the other folds' to fit each scaler and linear model.
    train_stats = {
        fold: reduce(
            add,
            (stats for other_fold, stats in fold_stats.items() if other_fold != fold),
        )
        for fold in fold_stats
    }
    records = [
        {"fold": fold} | fit_least_squares(stats).record()
        for fold, stats in train_stats.items()
    ]
    models = create_small_dataframe(
        spark, records, f"fold int, {MODEL_COLUMNS_DDL}"
    ).selectExpr("*", "'Linear' AS model")
    mean_error = F.avg(euclidean_error("outputs", "targets", len(TARGETS))).alias(
        "mee_val"
    )
    predictions = apply_models(samples, models, ["model"], by="fold")
    linear_errors = predictions.groupBy("model", "fold").agg(
        F.expr("count(*) AS n_val"), mean_error
    )

    scalers = checkpoint_with_stats(
        models.select("fold", "feature_mean", "feature_scale")
    )
    train_df = samples.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(1, {folds:d}), fold))")
    )
    scaled_train = checkpointed.repeated(
        scale_by_group(train_df, scalers, "fold", len(FEATURES)), folds
    )
    index = NeighbourIndex(scaled_train, k, by="fold")
    knn_errors = compute_regression_errors(
        index, scale_by_group(samples, scalers, "fold", len(FEATURES)), [k], ["fold"]
    )
    return linear_errors.unionByName(
        knn_errors.selectExpr(
            "'kNN' AS model", "fold", "n AS n_val", "errors[0] AS mee_val"
        )
    )


def _train_and_save(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None,
    config: Config,
    schedule: Schedule,
    both_losses: bool,
) -> tuple[DataFrame, Fit | None]:
    folder = resolve_output_folder(spark, output_dir, "regressor")
    run = Run.open(
        spark,
        tables_dir,
        folder,
        config=config,
        schedule=schedule,
        both_losses=both_losses,
    )
    if not run.scaler.rows:
        return run.samples, None
    [fit] = Trainer(run.samples, snapshots=run.snapshots("network")).fit(
        [config], schedule, both_losses
    )
    model = Model(run.scaler.mean, run.scaler.scale, fit.network)
    write_folder_atomically(
        spark, f"{folder}/model", partial(write_regressors, spark, {config: model})
    )
    return run.samples, fit
