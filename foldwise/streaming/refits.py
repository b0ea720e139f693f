"""Incrementally refit a least-squares model as labelled lines arrive, including corrections to earlier samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.full_batch import fit_least_squares
from foldwise.runtime.session import create_small_dataframe
from foldwise.runtime.workspace import resolve_output_folder
from foldwise.sinks.tables import AppendTable
from foldwise.sources.lines import (
    get_latest_by_id,
    parse_regression_lines,
    filter_rejected,
)
from foldwise.sources.samples import read_labelled_samples
from foldwise.sources.tables import FEATURES, SCHEMAS, TARGETS, stream_table
from foldwise.streaming.runner import run_foreach_batch
from foldwise.streaming.segments import SEGMENT_ROWS, SegmentedSampleStore


def stream_refit_linear(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Refit and save a linear model as files are added to ``reg_lines``, and return the latest weights."""
    lines_df = stream_table(spark, tables_dir, "reg_lines")
    folder = resolve_output_folder(spark, output_dir, "live-linear-model")
    return refit_on_arrival(
        read_labelled_samples(spark, tables_dir), lines_df, folder, segment_rows
    )


def refit_on_arrival(
    initial_df: DataFrame,
    lines_df: DataFrame,
    folder: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Fit on ``initial_df``, refit after each micro-batch of ``lines_df``, and return the latest weights.

    For each id, the line with the highest ``line_id`` is used regardless of arrival order. Each fit is appended to
    ``models`` with the ``reg_models`` schema, and ``malformed`` records each batch's rejected line counts by reason.
    A correction refactorises about ``segment_rows`` existing samples; a new id refactorises none.
    """
    spark = lines_df.sparkSession
    sample_store = SegmentedSampleStore(spark, folder, segment_rows)
    models = AppendTable(spark, f"{folder}/models", SCHEMAS["reg_models"])
    malformed = AppendTable(spark, f"{folder}/malformed", "reason string, count bigint")

    def refit_model(batch_df: DataFrame, version: int) -> None:
        if version in models.batches():
            return
        sample_store.add(batch_df, version)
        factor = sample_store.factor()
        model_records = (
            [
                {"model_id": version, "model": "Linear"}
                | fit_least_squares(factor).record()
            ]
            if factor
            else []
        )
        models.write(
            create_small_dataframe(spark, model_records, models.schema), version
        )

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        malformed.write(
            filter_rejected(parsed_df).groupBy("reason").count(), batch_id + 1
        )
        refit_model(get_latest_by_id(parsed_df), batch_id + 1)

    refit_model(initial_df.selectExpr("*", "bigint(NULL) AS line_id"), 0)
    run_foreach_batch(
        parse_regression_lines(lines_df, "train").drop("line", "file_name"),
        process_batch,
        folder,
    )

    latest_df = models.read().orderBy(F.desc("model_id")).limit(1)
    terms_df = latest_df.selectExpr(
        "posexplode(layers[0].kernel || array(layers[0].bias)) AS (term_no, weights)"
    )
    return terms_df.selectExpr(
        "term_no", "posexplode(weights) AS (target_no, weight)"
    ).select(
        F.lit(list(TARGETS))[F.col("target_no")].alias("target"),
        F.lit([*FEATURES, "intercept"])[F.col("term_no")].alias("term"),
        "weight",
        sample_store.factors.read().selectExpr("sum(rows)").scalar().alias("n"),
    )
