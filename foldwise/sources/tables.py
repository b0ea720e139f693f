"""Source table schemas and readers. Table ``name`` is stored as the Parquet file or directory ``name.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.vectors import make_column_names

FEATURES = make_column_names("x", 12)
TARGETS = make_column_names("y", 4)
OUTPUTS = make_column_names("o", 4)
ATTRIBUTES = make_column_names("a", 6)


def build_columns_ddl(columns: tuple[str, ...], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


# A saved model holds its scaler and dense layers, where ``kernel[i][j]`` is the weight from input i to unit j.
MODEL_COLUMNS_DDL = (
    "feature_mean array<double>, feature_scale array<double>, "
    "layers array<struct<kernel: array<array<double>>, bias: array<double>>>"
)
_DATASET_LINES_SCHEMA = "line_id bigint, dataset_id bigint, split string, line string"

SCHEMAS = {
    "reg_train": f"id bigint, {build_columns_ddl(FEATURES + TARGETS, 'float')}",
    "reg_blind": f"id bigint, {build_columns_ddl(FEATURES, 'float')}",
    "reg_lines": "line_id bigint, file_name string, kind string, line string",
    "reg_predictions": f"run_id bigint, id bigint, {build_columns_ddl(OUTPUTS, 'float')}, scored_at timestamp_ntz",
    "reg_models": f"model_id bigint, model string, l2 double, {MODEL_COLUMNS_DDL}",
    "cls_samples": (
        f"row_id bigint, dataset_id bigint, split string, label float, {build_columns_ddl(ATTRIBUTES, 'int')}, "
        "tag string, recorded_at timestamp_ntz"
    ),
    "cls_lines": _DATASET_LINES_SCHEMA,
    "cls_csv_lines": _DATASET_LINES_SCHEMA,
    "cls_scores": "row_id bigint, model string, score float, scored_at timestamp_ntz",
    "cls_models": f"model_id bigint, dataset_id bigint, model string, {MODEL_COLUMNS_DDL}",
    "search_trials": (
        "trial_id bigint, search_id bigint, config_no int, model string, "
        "nn struct<hidden: array<int>, lr: double, l2: double, batch: int>, "
        "lin struct<lr: double, optimizer: string>, knn struct<k: int>, "
        "mee_tr double, mee_val double, finished_at timestamp_ntz"
    ),
    "epoch_losses": "trial_id bigint, epoch int, loss double, val_loss double, logged_at timestamp_ntz",
    "embeddings": "vec_id bigint, embedding array<float>",
}

MAX_BYTES_PER_TRIGGER = 64 * 2**30


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, limiting the bytes per trigger."""
    # The file source rejects a single-file path, but a glob can match either a file or a directory.
    path = table_path(tables_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        .parquet(path)
    )
