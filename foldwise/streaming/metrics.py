"""Incrementally update metrics as predictions, scores and samples arrive.

These streams have no watermark because they must handle arbitrarily late rows and duplicates correctly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.decisions import FAMILIES
from foldwise.functions.losses import euclidean_error
from foldwise.operators.lookup import lookup_join
from foldwise.operators.metrics import count_correct
from foldwise.runtime.workspace import (
    checkpoint,
    checkpoint_with_stats,
    resolve_output_folder,
)
from foldwise.sinks.tables import KeyedTable
from foldwise.sources.samples import (
    read_labelled_samples,
    read_logged_predictions,
    filter_valid_samples,
    filter_valid_scores,
)
from foldwise.sources.tables import TARGETS, stream_table
from foldwise.streaming.runner import NUM_BUCKETS, run_foreach_batch


def stream_daily_errors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain ``daily_errors`` per run, updating earlier days when late predictions arrive."""
    folder = resolve_output_folder(spark, output_dir, "live-errors")
    schema = "run_id bigint, day date, n bigint, error_sum double, mee double"
    daily_errors = KeyedTable(
        spark, f"{folder}/daily_errors", schema, ["run_id", "day"], buckets
    )
    targets = checkpoint_with_stats(
        read_labelled_samples(spark, tables_dir).select("id", "targets")
    )

    def upsert_batch(predictions_df: DataFrame, batch_id: int) -> None:
        daily_groups = lookup_join(predictions_df, targets, "id").groupBy(
            "run_id", F.expr("date(scored_at) AS day")
        )
        error_sum = F.sum(euclidean_error("outputs", "targets", len(TARGETS))).alias(
            "error_sum"
        )
        totals_df = _add_previous_totals(
            daily_errors, daily_groups.agg(F.expr("count(*) AS n"), error_sum), batch_id
        )
        daily_errors.write(totals_df.selectExpr("*", "error_sum / n AS mee"), batch_id)

    run_foreach_batch(
        read_logged_predictions(spark, tables_dir, stream_table), upsert_batch, folder
    )
    return daily_errors.read().drop("error_sum")


def stream_accuracy(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain ``accuracy`` per dataset, model and split. Scores and their samples may arrive in either order."""
    folder = resolve_output_folder(spark, output_dir, "live-accuracy")
    schema = "dataset_id bigint, model string, split string, n bigint, correct bigint, accuracy double"
    accuracy = KeyedTable(
        spark, f"{folder}/accuracy", schema, ["dataset_id", "model", "split"], buckets
    )

    def upsert_batch(matched_df: DataFrame, batch_id: int) -> None:
        totals_df = _add_previous_totals(accuracy, count_correct(matched_df), batch_id)
        accuracy.write(totals_df.selectExpr("*", "correct / n AS accuracy"), batch_id)

    samples_df = filter_valid_samples(stream_table(spark, tables_dir, "cls_samples"))
    scores_df = filter_valid_scores(stream_table(spark, tables_dir, "cls_scores"))
    run_foreach_batch(
        _match_scores_to_samples(samples_df, scores_df), upsert_batch, folder, "update"
    )
    return accuracy.read().drop("correct")


def _match_scores_to_samples(samples_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Match each score to its sample, emitting the pair once in the first micro-batch where both are available.

    A single state row per sample holds its label and scores. This deduplicates both sides before the shuffle
    and uses a third of the state stores required by deduplication followed by a stream-stream join.
    """
    labels_df = samples_df.selectExpr(
        "row_id", "dataset_id", "split = 'train' AS trains", "label"
    )
    state_df = (
        labels_df.unionByName(scores_df, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            *(F.max(name).alias(name) for name in ("dataset_id", "trains", "label")),
            *(
                F.expr(f"max(if(model = '{family}', score, NULL)) AS {family}")
                for family in FAMILIES
            ),
        )
    )
    stack_args = ", ".join(f"'{family}', {family}" for family in FAMILIES)
    matched_df = state_df.filter("label IS NOT NULL").selectExpr(
        "row_id",
        "dataset_id",
        "if(trains, 'train', 'test') AS split",
        "label",
        f"stack({len(FAMILIES)}, {stack_args}) AS (model, score)",
    )
    return matched_df.filter("score IS NOT NULL").dropDuplicates(["row_id", "model"])


def _add_previous_totals(
    table: KeyedTable, sums_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add each key's previous totals to the batch's sums. Reading the pre-batch state makes replays idempotent."""
    sums_df = checkpoint(sums_df)
    previous_df = (
        table.read(before=batch_id, near=sums_df)
        .select(*sums_df.columns)
        .join(sums_df, table.keys, "left_semi")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in sums_df.columns if name not in table.keys
    ]
    return sums_df.unionByName(previous_df).groupBy(*table.keys).agg(*sum_exprs)
