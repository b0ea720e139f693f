"""Monitor running hyperparameter searches and training trials.

Late data can change an earlier result. Each job re-evaluates only the searches or trials in the current micro-batch,
and usually does not need to read previously stored trials or epochs.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.stopping import simulate_early_stopping
from foldwise.presets import REFIT_SCHEDULE
from foldwise.runtime.workspace import resolve_output_folder
from foldwise.sinks.tables import KeyedTable
from foldwise.sources.tables import stream_table
from foldwise.streaming.histories import LossHistoryStore, get_updated_chunks
from foldwise.streaming.runner import NUM_BUCKETS, run_foreach_batch
from foldwise.streaming.standings import (
    SHORTLIST_SIZE,
    LeaderboardStore,
    get_updated_trials,
)


def stream_best_config(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Maintain each search's best configuration in ``winners``. A worse rerun can demote it; a stale trial cannot.

    The top ``shortlist`` configurations are kept as candidates. This size affects performance, never the result.
    """
    folder = resolve_output_folder(spark, output_dir, "live-winners")
    leaderboard = LeaderboardStore(spark, folder, shortlist, buckets)
    run_foreach_batch(
        get_updated_trials(stream_table(spark, tables_dir, "search_trials")),
        leaderboard.update,
        folder,
        "update",
    )
    return leaderboard.winners()


def stream_early_stopping(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    patience: int = REFIT_SCHEDULE.patience,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Maintain each trial's best training loss and early stopping epoch, if any, in ``status``."""
    folder = resolve_output_folder(spark, output_dir, "live-stopping")
    history_store = LossHistoryStore(spark, folder, buckets)
    schema = "trial_id bigint, stop_epoch int, best_epoch int, best_loss double"
    status = KeyedTable(spark, f"{folder}/status", schema, ["trial_id"])

    def upsert_batch(chunks_df: DataFrame, batch_id: int) -> None:
        status.write(
            simulate_early_stopping(
                history_store.update(chunks_df, batch_id), "loss", [patience]
            ),
            batch_id,
        )

    run_foreach_batch(
        get_updated_chunks(stream_table(spark, tables_dir, "epoch_losses")),
        upsert_batch,
        folder,
        "update",
    )
    return status.read()
