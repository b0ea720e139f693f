"""Loaders that filter invalid rows from the source tables and deduplicate them.

Rows with the same key are exact duplicates, so any of them can be kept and filters run first for predicate pushdown.
Pass ``reader=stream_table`` to load the same rows as a stream.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.decisions import FAMILIES
from foldwise.functions.validity import all_finite
from foldwise.functions.vectors import assemble_vector
from foldwise.operators.copies import deduplicate
from foldwise.sources.tables import ATTRIBUTES, FEATURES, OUTPUTS, TARGETS, read_table

Reader = Callable[[SparkSession, str, str], DataFrame]

SPLITS = ("train", "test")
LABELS = (0, 1)


def read_labelled_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return ``id, features, targets`` for regression samples whose values are all finite."""
    df = deduplicate(
        read_table(spark, tables_dir, "reg_train").filter(
            all_finite(*FEATURES, *TARGETS)
        ),
        "id",
    )
    return df.select(
        "id",
        assemble_vector(FEATURES).alias("features"),
        assemble_vector(TARGETS).alias("targets"),
    )


def read_blind_samples(
    spark: SparkSession, tables_dir: str, reader: Reader = read_table
) -> DataFrame:
    """Return ``id, features`` for unlabelled samples whose values are all finite."""
    df = deduplicate(
        reader(spark, tables_dir, "reg_blind").filter(all_finite(*FEATURES)), "id"
    )
    return df.select("id", assemble_vector(FEATURES).alias("features"))


def read_logged_predictions(
    spark: SparkSession, tables_dir: str, reader: Reader = read_table
) -> DataFrame:
    """Return ``run_id, id, outputs, scored_at`` for logged predictions whose outputs are all finite."""
    df = deduplicate(
        reader(spark, tables_dir, "reg_predictions").filter(all_finite(*OUTPUTS)),
        "run_id",
        "id",
    )
    return df.select(
        "run_id", "id", assemble_vector(OUTPUTS).alias("outputs"), "scored_at"
    )


def read_classification_samples(
    spark: SparkSession,
    tables_dir: str,
    splits: tuple[str, ...] = SPLITS,
    reader: Reader = read_table,
) -> DataFrame:
    """Return ``id, dataset_id, split, label, features`` for valid classification samples."""
    # Encode the split as a boolean so all columns are fixed-width and deduplication uses a hash aggregate, not a sort.
    encoded_df = filter_valid_samples(
        reader(spark, tables_dir, "cls_samples"), splits
    ).selectExpr(
        "row_id AS id",
        "dataset_id",
        "split = 'train' AS trains",
        "int(label) AS label",
        *ATTRIBUTES,
    )
    return deduplicate(encoded_df, "id").select(
        "id",
        "dataset_id",
        F.expr("if(trains, 'train', 'test') AS split"),
        "label",
        assemble_vector(ATTRIBUTES).alias("features"),
    )


def read_logged_scores(
    spark: SparkSession, tables_dir: str, families: tuple[str, ...] = FAMILIES
) -> DataFrame:
    """Return ``id, model, score`` for valid scores logged by the given classifier families."""
    df = filter_valid_scores(read_table(spark, tables_dir, "cls_scores"), families)
    return deduplicate(
        df.selectExpr("row_id AS id", "model", "double(score) AS score"), "id", "model"
    )


def read_logged_losses(spark: SparkSession, tables_dir: str, monitor: str) -> DataFrame:
    """Return ``trial_id, epoch`` and the ``monitor`` column from the loss histories."""
    df = read_table(spark, tables_dir, "epoch_losses").select(
        "trial_id", "epoch", monitor
    )
    return deduplicate(df, "trial_id", "epoch")


def filter_valid_samples(df: DataFrame, splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """Keep ``cls_samples`` rows in the given splits that have a label of 0 or 1 and no null attributes."""
    return (
        filter_complete_attributes(df)
        .filter(F.col("split").isin(*splits))
        .filter(f"label IN {LABELS}")
    )


def filter_complete_attributes(df: DataFrame) -> DataFrame:
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES))


def filter_valid_scores(
    df: DataFrame, families: tuple[str, ...] = FAMILIES
) -> DataFrame:
    """Keep ``cls_scores`` rows from the given model families that have a finite score."""
    return df.filter(F.col("model").isin(*families)).filter(all_finite("score"))
