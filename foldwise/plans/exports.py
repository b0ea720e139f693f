"""Preview and export logged predictions and search results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.ranking import top_n_per_group, with_position
from foldwise.operators.trials import (
    ranking_order,
    flatten_parameters,
    get_latest_trials,
)
from foldwise.runtime.workspace import checkpoint, resolve_output_folder
from foldwise.sinks.exports import (
    HEADER_LINES,
    RANKING_COLUMNS,
    export_predictions,
    export_ranking,
    read_predictions,
    read_ranking,
)
from foldwise.sources.samples import read_logged_predictions
from foldwise.sources.tables import OUTPUTS, read_table

RUN_COMMENTS = (
    "logged predictions",
    "one export per run",
    "",
    f"id, {', '.join(OUTPUTS)}",
)


def preview_predictions(
    spark: SparkSession, tables_dir: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` predictions with the lowest ids in each run, including those with invalid outputs."""
    output_exprs = [f"double({name}) AS {name}" for name in OUTPUTS]
    predictions = read_table(spark, tables_dir, "reg_predictions").selectExpr(
        "run_id", "id", *output_exprs
    )
    preview = top_n_per_group(
        predictions.dropDuplicates(["run_id", "id"]), ["run_id"], ["id"], count
    )
    return preview.select("run_id", "rank", "id", *OUTPUTS)


def write_predictions(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    comments: Sequence[str] = RUN_COMMENTS,
) -> DataFrame:
    """Export each run to ``predictions/run_id=<run>`` in the submission format, then read back the data lines."""
    path = f"{resolve_output_folder(spark, output_dir, 'run-exports')}/predictions"
    export_predictions(
        checkpoint(read_logged_predictions(spark, tables_dir).drop("scored_at")),
        path,
        comments,
        by="run_id",
    )
    return read_predictions(spark, path, by="run_id").filter(
        f"line_no > {HEADER_LINES}"
    )


def write_search_results(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each search's ranking to ``rankings/search_id=<search>`` as CSV, then read back the result."""
    path = f"{resolve_output_folder(spark, output_dir, 'search-exports')}/rankings"
    latest_trials = get_latest_trials(
        flatten_parameters(read_table(spark, tables_dir, "search_trials")),
        *RANKING_COLUMNS,
    )
    ranking = with_position(
        latest_trials, ["search_id"], ranking_order(), whole_groups=True
    )
    export_ranking(
        ranking.withColumn("hidden", F.expr("array_join(hidden, ',')")),
        path,
        by="search_id",
        in_order=True,
    )
    return read_ranking(spark, path, by="search_id")
