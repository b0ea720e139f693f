"""Jobs that assemble, split, scale and encode samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.decisions import signed
from foldwise.functions.vectors import make_column_names, unpack
from foldwise.operators.encoding import fit_vocabularies, one_hot
from foldwise.operators.scaling import (
    Scaler,
    compute_feature_moments,
    fit_group_scalers,
    scale_by_group,
)
from foldwise.operators.splits import holdout_by_group, shuffled, three_way_split
from foldwise.presets import HOLDOUT_SHARE, SEED, TRAIN_SHARE, VALIDATION_SHARE
from foldwise.runtime.workspace import (
    Measured,
    checkpoint,
    checkpoint_with_stats,
    resolve_output_folder,
)
from foldwise.sinks.artifacts import write_scaler
from foldwise.sources.samples import (
    read_blind_samples,
    read_classification_samples,
    read_labelled_samples,
)
from foldwise.sources.tables import ATTRIBUTES, FEATURES, TARGETS

SCALED_FEATURES = make_column_names("z", len(FEATURES))


def scale_samples(samples: DataFrame) -> tuple[Measured, Scaler]:
    """Checkpoint the samples, fit a scaler on all rows, and return the standardised samples and the scaler."""
    checkpointed = checkpoint_with_stats(samples)
    scaler = Scaler.fit(checkpointed.frame)
    return checkpointed.projected(scaler.transform(checkpointed.frame)), scaler


def split_and_scale(samples: DataFrame, seed: int = SEED) -> tuple[DataFrame, Scaler]:
    """Return standardised samples with a train/val/test ``split``, and the scaler fitted on the training rows only."""
    split_df = three_way_split(checkpoint_with_stats(samples), seed=seed)
    scaler = Scaler.fit(split_df.filter("split = 'train'"))
    return scaler.transform(split_df), scaler


def write_splits(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the labelled samples' ``scaler`` and scaled ``splits``, partitioned so each can be read separately."""
    samples, scaler = split_and_scale(read_labelled_samples(spark, tables_dir))
    write_scaler(spark, scaler, FEATURES, f"{folder}/scaler")
    samples.write.partitionBy("split").parquet(f"{folder}/splits")


def read_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the samples written by ``write_splits``. Filtering on ``split`` enables partition pruning."""
    schema = "id bigint, features array<double>, targets array<double>, split string"
    return spark.read.schema(schema).parquet(f"{folder}/splits")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the labelled and blind sample vectors, tagged by ``source``. Blind samples have null targets."""
    labelled_df = read_labelled_samples(spark, tables_dir).selectExpr(
        "'train' AS source", "*"
    )
    blind_df = read_blind_samples(spark, tables_dir).selectExpr(
        "'blind' AS source", "*"
    )
    return labelled_df.unionByName(blind_df, allowMissingColumns=True)


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each feature's mean and scale (population standard deviation plus epsilon) on the labelled samples."""
    moments = compute_feature_moments(read_labelled_samples(spark, tables_dir))
    return moments.selectExpr(
        f"array{FEATURES}[position] AS feature", "n", "mean", "scale"
    )


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise the blind samples with a scaler fitted on the labelled samples."""
    scaled_df = Scaler.fit(read_labelled_samples(spark, tables_dir)).transform(
        read_blind_samples(spark, tables_dir)
    )
    return scaled_df.select("id", *unpack("features", SCALED_FEATURES))


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each labelled sample a ``position`` in a reproducible random order."""
    shuffled_df = shuffled(read_labelled_samples(spark, tables_dir), seed=seed)
    return shuffled_df.select(
        "id", "position", *unpack("features", FEATURES), *unpack("targets", TARGETS)
    )


def train_val_test_split(
    spark: SparkSession,
    tables_dir: str,
    train: float = TRAIN_SHARE,
    validation: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign the labelled samples reproducibly to training, validation and test sets of exact sizes."""
    return three_way_split(
        checkpoint_with_stats(read_labelled_samples(spark, tables_dir).select("id")),
        train,
        validation,
        seed,
    )


def holdout_split(
    spark: SparkSession, tables_dir: str, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Reproducibly hold out an exact fraction of each classification dataset's training rows."""
    samples = read_classification_samples(spark, tables_dir, ("train",)).select(
        "id", "dataset_id"
    )
    split_df = holdout_by_group(samples, "dataset_id", share, seed)
    return split_df.selectExpr("id AS row_id", "dataset_id", "split AS subset")


def prepare_regression_splits(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split and scale the labelled samples once for later experiments. Writes ``splits`` and ``scaler``."""
    folder = resolve_output_folder(spark, output_dir, "regression-splits")
    write_splits(spark, tables_dir, folder)
    split_df = read_splits(spark, folder)
    return split_df.select(
        "id", "split", *unpack("features", SCALED_FEATURES), *unpack("targets", TARGETS)
    )


def prepare_classifier_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardise attributes using each dataset's training rows, and add signed labels for margin classifiers."""
    samples = checkpoint(read_classification_samples(spark, tables_dir))
    scalers = fit_group_scalers(samples.filter("split = 'train'"), "dataset_id")
    return scale_by_group(samples, scalers, "dataset_id", len(ATTRIBUTES)).select(
        F.expr("id AS row_id"),
        "dataset_id",
        "split",
        "label",
        signed("label").alias("signed_label"),
        *unpack("features", make_column_names("z", len(ATTRIBUTES))),
    )


def one_hot_encode(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode attributes using the categories in each dataset's train and test rows. Writes ``vocabulary``."""
    folder = resolve_output_folder(spark, output_dir, "one-hot")
    samples = checkpoint(read_classification_samples(spark, tables_dir))
    vocabularies = fit_vocabularies(samples, "dataset_id")
    vocabularies.frame.selectExpr(
        "dataset_id", "posexplode(levels) AS (position, level)"
    ).selectExpr(
        "dataset_id",
        "position",
        f"array{ATTRIBUTES}[level.attribute] AS attribute",
        "int(level.value) AS value",
    ).write.parquet(
        f"{folder}/vocabulary"
    )
    encoded_df = one_hot(samples, vocabularies, "dataset_id")
    return encoded_df.selectExpr(
        "id AS row_id", "dataset_id", "split", "label", "features"
    )
