"""Deduplicate and rank logged hyperparameter search trials."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.validity import finite_or_null

ERRORS = ("mee_tr", "mee_val")


def flatten_parameters(trials: DataFrame) -> DataFrame:
    """Flatten the three model families' parameter structs into columns, null where a parameter does not apply."""
    return trials.selectExpr(
        "trial_id",
        "search_id",
        "config_no",
        "model",
        "nn.hidden",
        "coalesce(nn.lr, lin.lr) AS lr",
        "nn.l2",
        "nn.batch",
        "lin.optimizer",
        "knn.k",
        *ERRORS,
    )


def get_latest_trials(
    trials: DataFrame, *columns: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Return ``trial_id`` and ``columns`` of the latest attempt per ``search_id, config_no``, even if it failed.

    Error metrics are null for both crashed and diverged attempts. ``also`` adds aggregates computed over all attempts.
    Supports streaming input.
    """
    attempts = trials.withColumns(
        {name: finite_or_null(name) for name in columns if name in ERRORS}
    )
    latest = F.expr(
        f"max_by(struct(trial_id, {', '.join(columns)}), trial_id) AS latest"
    )
    return (
        attempts.groupBy("search_id", "config_no")
        .agg(latest, *also)
        .select("*", "latest.*")
        .drop("latest")
    )


def ranking_order() -> list[Column]:
    """Return the sort order for trials: ascending validation error, failed trials last, then ``config_no``."""
    return [F.asc_nulls_last("mee_val"), F.asc("config_no")]


def winners(latest_trials: DataFrame, *by: str) -> DataFrame:
    """Return ``n_configs`` and the best trial per group as a ``winner`` struct, null if every trial failed."""
    candidate = "if(mee_val IS NULL, NULL, struct(mee_val, config_no, trial_id, model))"
    return latest_trials.groupBy(*by).agg(
        F.expr("count(*) AS n_configs"), F.expr(f"min({candidate}) AS winner")
    )
