"""Queries over hyperparameter search logs. Unless noted, only each configuration's latest trial is used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.ranking import top_n_per_group, with_position
from foldwise.operators.stopping import simulate_early_stopping
from foldwise.operators.trials import (
    ERRORS,
    ranking_order,
    flatten_parameters,
    get_latest_trials,
    winners,
)
from foldwise.presets import (
    COMPARISON_SCHEDULE,
    CONFIG_COLUMNS,
    TOP_N_TRIALS,
    SEARCH_GRID,
    SEARCH_SCHEDULE,
    Config,
)
from foldwise.runtime.session import create_small_dataframe
from foldwise.sources.samples import read_logged_losses
from foldwise.sources.tables import read_table

PATIENCES = (SEARCH_SCHEDULE.patience, COMPARISON_SCHEDULE.patience)


def union_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all trials, including reruns, with the three model families' parameters flattened into one schema."""
    return flatten_parameters(read_table(spark, tables_dir, "search_trials")).distinct()


def leaderboard(
    spark: SparkSession, tables_dir: str, count: int = TOP_N_TRIALS
) -> DataFrame:
    """Return the top ``count`` configurations per search, ranked by validation error."""
    latest_trials = get_latest_trials(
        read_table(spark, tables_dir, "search_trials"), "model", *ERRORS
    )
    top_trials = top_n_per_group(latest_trials, ["search_id"], ranking_order(), count)
    return top_trials.select(
        "search_id", "rank", "config_no", "trial_id", "model", *ERRORS
    )


def best_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best configuration per search and model family, and flag each search's overall best."""
    latest_trials = get_latest_trials(
        read_table(spark, tables_dir, "search_trials"), "model", "mee_val"
    )
    return winners(
        latest_trials.filter("mee_val IS NOT NULL"), "search_id", "model"
    ).selectExpr(
        "search_id",
        "model",
        "winner.config_no",
        "winner.trial_id",
        "winner.mee_val",
        "winner = min(winner) OVER (PARTITION BY search_id) AS is_winner",
    )


def pending_configs(
    spark: SparkSession, tables_dir: str, grid: Sequence[Config] = SEARCH_GRID
) -> DataFrame:
    """Return the missing or crashed grid configurations each search must run on restart, excluding diverged ones."""
    config_numbers = ", ".join(str(config.config_no) for config in grid)
    trials = read_table(spark, tables_dir, "search_trials").selectExpr(
        "*", "mee_val IS NULL AS crashed"
    )
    # Collect only config numbers in the grid, so the arrays stay small regardless of the size of the log.
    progress = (
        get_latest_trials(trials, "crashed")
        .groupBy("search_id")
        .agg(
            F.expr(
                f"collect_list(config_no) FILTER (WHERE crashed AND config_no IN ({config_numbers})) AS crashed"
            ),
            F.expr(
                f"collect_list(config_no) FILTER (WHERE NOT crashed AND config_no IN ({config_numbers})) AS finished"
            ),
        )
    )
    pending_df = progress.selectExpr(
        "*", f"explode(array_except(array({config_numbers}), finished)) AS config_no"
    )
    configs = create_small_dataframe(
        spark, [config.record() for config in grid], CONFIG_COLUMNS
    )
    return pending_df.join(F.broadcast(configs), "config_no").selectExpr(
        "search_id",
        *configs.columns,
        "if(array_contains(crashed, config_no), 'crashed', 'missing') AS reason",
    )


def config_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each configuration's ranks across all searches to help identify good defaults."""
    latest_trials = get_latest_trials(
        read_table(spark, tables_dir, "search_trials"), "mee_val"
    ).drop("trial_id")
    ranked_trials = with_position(latest_trials, ["search_id"], ranking_order())
    ranks = ranked_trials.selectExpr(
        "config_no", "if(mee_val IS NULL, NULL, position) AS rank"
    )
    return ranks.groupBy("config_no").agg(
        F.expr("count(*) AS n_searches"),
        F.expr("count_if(rank IS NULL) AS n_failed"),
        F.expr("count_if(rank = 1) AS wins"),
        F.expr("count_if(rank <= 10) AS n_top_ten"),
        F.expr("avg(rank) AS mean_rank"),
    )


def early_stopping_replay(
    spark: SparkSession, tables_dir: str, patiences: Sequence[int] = PATIENCES
) -> DataFrame:
    """Simulate early stopping on logged validation losses; return the stop and best epochs per trial and patience."""
    stopping_points = simulate_early_stopping(
        read_logged_losses(spark, tables_dir, "val_loss"), "val_loss", patiences
    )
    return stopping_points.withColumnRenamed("best_loss", "best_val_loss")
