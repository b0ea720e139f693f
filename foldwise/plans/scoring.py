"""Batch scoring with saved models. Each job writes invalid models and their errors to ``skipped_models``."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.decisions import output_score, predicted_class
from foldwise.functions.vectors import assemble_vector, unpack
from foldwise.operators.metrics import mee_by_split
from foldwise.operators.models import Model, apply_models, validate_models, load_models
from foldwise.operators.splits import three_way_split
from foldwise.runtime.workspace import (
    checkpoint,
    checkpoint_with_stats,
    resolve_output_folder,
)
from foldwise.sources.samples import (
    read_blind_samples,
    read_labelled_samples,
    filter_complete_attributes,
)
from foldwise.sources.tables import ATTRIBUTES, FEATURES, OUTPUTS, read_table

log = logging.getLogger(__name__)

SAVED_CLASSIFIERS = ("NN", "Linear", "SVM")


def batch_predict(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every blind row with every valid saved regression model."""
    models = load_valid_regressors(
        spark, tables_dir, resolve_output_folder(spark, output_dir, "batch-predictions")
    )
    predictions = apply_models(
        read_blind_samples(spark, tables_dir), models, ["model_id"]
    )
    return predictions.select("model_id", "id", *unpack("outputs", OUTPUTS))


def evaluate_by_split(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each valid saved regression model's training, validation and test error (null for an empty split)."""
    models = load_valid_regressors(
        spark, tables_dir, resolve_output_folder(spark, output_dir, "model-evaluation")
    )
    samples = three_way_split(
        checkpoint_with_stats(read_labelled_samples(spark, tables_dir))
    ).drop("id")
    errors = mee_by_split(
        apply_models(samples, models, ["model_id"]), "model_id", len(OUTPUTS)
    )
    return models.select("model_id").join(errors, "model_id", "left")


def batch_classify(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each dataset's test rows, labelled or not, with that dataset's valid saved classifiers."""
    validated_df = validate_models(
        read_table(spark, tables_dir, "cls_models"), len(ATTRIBUTES), 1
    )
    validated_df = validated_df.withColumn(
        "problem",
        F.expr(f"if(model IN {SAVED_CLASSIFIERS}, problem, 'unknown family')"),
    )
    models = _quarantine_invalid_models(
        validated_df, resolve_output_folder(spark, output_dir, "batch-classes")
    )
    test_df = filter_complete_attributes(
        read_table(spark, tables_dir, "cls_samples").filter("split = 'test'")
    )
    samples = test_df.dropDuplicates(["row_id"]).select(
        "row_id", "dataset_id", assemble_vector(ATTRIBUTES).alias("features")
    )
    predictions = apply_models(samples, models, ["model_id", "model"], by="dataset_id")
    return predictions.withColumn("score", output_score("outputs[0]", "model")).select(
        "model_id",
        "row_id",
        "score",
        predicted_class("score", "model").alias("prediction"),
    )


def load_valid_regressors(
    spark: SparkSession, tables_dir: str, folder: str
) -> DataFrame:
    """Load the saved regression models that pass validation. Invalid models are reported in ``folder``."""
    return _quarantine_invalid_models(
        validate_models(
            read_table(spark, tables_dir, "reg_models"), len(FEATURES), len(OUTPUTS)
        ),
        folder,
    )


def load_latest_regressor(
    spark: SparkSession, tables_dir: str, folder: str
) -> tuple[int, Model] | None:
    """Return ``(model_id, model)`` for the valid saved regressor with the highest id, or None if there is none."""
    latest_df = (
        load_valid_regressors(spark, tables_dir, folder)
        .orderBy(F.desc("model_id"))
        .limit(1)
    )
    loaded_models = [
        (metadata["model_id"], model)
        for batch in load_models(latest_df, ["model_id"])
        for metadata, model in batch
    ]
    return loaded_models[0] if loaded_models else None


def _quarantine_invalid_models(validated_df: DataFrame, folder: str) -> DataFrame:
    validated_df = checkpoint(validated_df)
    observation = Observation()
    invalid_df = validated_df.filter("problem IS NOT NULL").selectExpr(
        "model_id", "problem", "now() AS checked_at"
    )
    invalid_df.observe(observation, F.expr("count(*) AS n")).write.mode(
        "append"
    ).parquet(f"{folder}/skipped_models")
    if observation.get["n"]:
        log.warning(
            "skipped %d unusable models, see %s/skipped_models",
            observation.get["n"],
            folder,
        )
    return validated_df.filter("problem IS NULL").drop("problem")
