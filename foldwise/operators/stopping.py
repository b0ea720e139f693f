"""Simulate early stopping on logged loss histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.validity import is_finite_sql

CHUNK_EPOCHS = 2**12


def simulate_early_stopping(
    history: DataFrame,
    monitor: str,
    patiences: Sequence[int],
    chunk_epochs: int = CHUNK_EPOCHS,
) -> DataFrame:
    """Return ``stop_epoch, best_epoch, best_loss, epochs_saved`` for each trial and patience value.

    ``history`` has one row per ``trial_id`` and ``epoch``. An epoch is an improvement if its ``monitor`` value is
    finite and lower than all earlier ones. A trial stops after ``patience`` logged epochs without improvement.

    The last improvement is the first occurrence of the running minimum. That minimum is computed within chunks of
    epochs and then across the chunk aggregates, so no single task has to process a very long history.
    """
    if min(patiences) < 1:
        raise ValueError(f"patience must be at least 1, got {patiences}")
    chunk_keys = ["trial_id", "chunk"]
    chunk_window = (
        "OVER (PARTITION BY trial_id, chunk ORDER BY epoch ROWS UNBOUNDED PRECEDING)"
    )
    prior_chunks_window = "OVER (PARTITION BY trial_id ORDER BY chunk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    best_with_offset = "if(best IS NULL, NULL, struct(best.loss, best.epoch, best.place + before AS place))"

    epochs = (
        history.selectExpr(
            "trial_id",
            "epoch",
            f"{monitor} AS loss",
            f"floor(epoch / {chunk_epochs:d}) AS chunk",
        )
        .selectExpr("*", f"row_number() {chunk_window} AS place")
        .selectExpr(
            "*",
            f"min(if({is_finite_sql('loss')}, struct(loss, epoch, place), NULL)) {chunk_window} AS best",
        )
    )
    chunk_stats = (
        epochs.groupBy(*chunk_keys)
        .agg(F.expr("count(*) AS epochs"), F.expr("min(best) AS best"))
        .selectExpr("*", f"coalesce(sum(epochs) {prior_chunks_window}, 0) AS before")
        .selectExpr(
            *chunk_keys,
            "before",
            f"min({best_with_offset}) {prior_chunks_window} AS best_before",
        )
    )
    epoch_states = epochs.join(chunk_stats, chunk_keys).selectExpr(
        "trial_id",
        f"struct(place + before AS place, epoch, least(best_before, {best_with_offset}) AS best) AS moment",
    )
    epochs_since_best = "moment.place - coalesce(moment.best.place, 0)"
    stop_exprs = ", ".join(
        f"struct({patience:d} AS patience, min(if({epochs_since_best} >= {patience:d}, moment, NULL)) AS stop)"
        for patience in patiences
    )
    trials = epoch_states.groupBy("trial_id").agg(
        F.expr("max(moment) AS last"), F.expr(f"array({stop_exprs}) AS stops")
    )
    return trials.selectExpr("trial_id", "last", "inline(stops)").selectExpr(
        "trial_id",
        "patience",
        "stop.epoch AS stop_epoch",
        "coalesce(stop, last).best.epoch AS best_epoch",
        "coalesce(stop, last).best.loss AS best_loss",
        "coalesce(last.place - stop.place, 0) AS epochs_saved",
    )
