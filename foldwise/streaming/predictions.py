"""Streaming inference on unlabelled rows. Each job appends one row per id to its ``predictions`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.vectors import unpack
from foldwise.operators.knn import regress
from foldwise.operators.neighbours import NeighbourIndex
from foldwise.plans.preparation import scale_samples
from foldwise.plans.scoring import load_latest_regressor
from foldwise.presets import NEIGHBOURS
from foldwise.runtime.session import create_small_dataframe
from foldwise.runtime.workspace import resolve_output_folder
from foldwise.sinks.tables import AppendTable
from foldwise.sources.samples import read_blind_samples, read_labelled_samples
from foldwise.sources.tables import OUTPUTS, stream_table, build_columns_ddl
from foldwise.streaming.runner import run_stream, run_foreach_batch


def stream_predict(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming rows with the latest valid saved model. If there is none, leave them for a later run."""
    folder = resolve_output_folder(spark, output_dir, "live-predictions")
    schema = f"id bigint, model_id bigint, {build_columns_ddl(OUTPUTS, 'double')}"
    latest_regressor = load_latest_regressor(spark, tables_dir, folder)
    if latest_regressor is None:
        return create_small_dataframe(spark, [], schema)
    model_id, model = latest_regressor
    scored_df = model.transform(read_blind_samples(spark, tables_dir, stream_table))
    predictions_df = scored_df.select(
        "id", F.expr(f"{model_id}L AS model_id"), *unpack("outputs", OUTPUTS)
    )
    run_stream(
        predictions_df.writeStream.format("parquet").option(
            "path", f"{folder}/predictions"
        ),
        spark,
        folder,
    )
    return spark.read.schema(schema).parquet(f"{folder}/predictions")


def stream_knn_regress(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Score incoming rows using their k nearest labelled neighbours. The index is built once per run."""
    folder = resolve_output_folder(spark, output_dir, "live-neighbours")
    predictions = AppendTable(
        spark,
        f"{folder}/predictions",
        f"id bigint, {build_columns_ddl(OUTPUTS, 'double')}",
    )
    labelled, scaler = scale_samples(read_labelled_samples(spark, tables_dir))
    index = NeighbourIndex(labelled, k)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions.write(
            regress(index, batch_df, k).select("id", *unpack("outputs", OUTPUTS)),
            batch_id,
        )

    if labelled.rows:
        run_foreach_batch(
            scaler.transform(read_blind_samples(spark, tables_dir, stream_table)),
            score_batch,
            folder,
        )
    return predictions.read()
