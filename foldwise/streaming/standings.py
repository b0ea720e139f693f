"""Incrementally maintain each search's best configuration without rescanning earlier trials (Yi et al., 2003).

A rerun can make a configuration worse, so storing only the best one is not enough. Each search keeps a ``shortlist``
of all configurations that beat a threshold (``bar``), or all with a non-null validation error if no threshold is set.
An updated configuration is removed and reinserted only if it beats the threshold, which tightens when the list
overflows. A search's stored trials are read only to refill a shortlist that reruns have emptied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.ranking import top_n_per_group
from foldwise.operators.trials import ranking_order, get_latest_trials
from foldwise.runtime.workspace import checkpoint, checkpoint_with_stats
from foldwise.sinks.tables import KeyedTable
from foldwise.streaming.runner import NUM_BUCKETS, read_rows_by_key

SHORTLIST_SIZE = 4

_KEYS = ["search_id", "config_no"]
_TRIAL_SCHEMA = "config_no int, trial_id bigint, model string, mee_val double"
# Fields are ordered so that struct comparison matches the ranking order.
_ENTRY_FIELDS = ("mee_val", "config_no", "trial_id", "model")
_ENTRY_TYPE = "struct<mee_val: double, config_no: int, trial_id: bigint, model: string>"


def get_updated_trials(trials_df: DataFrame) -> DataFrame:
    """In update mode, emit the latest trial for each configuration in a micro-batch, flagging new ones with ``is_new``.

    Each micro-batch has a single timestamp recorded in the checkpoint, so ``is_new`` is deterministic on replay.
    """
    is_new = F.expr("min(batch_time) = max(batch_time) AS is_new")
    return get_latest_trials(
        trials_df.withColumn("batch_time", F.current_timestamp()),
        "model",
        "mee_val",
        also=[is_new],
    )


class LeaderboardStore:
    """Manages the ``winners`` table (one row per search) and the ``latest_trials`` table used to refill shortlists."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shortlist: int = SHORTLIST_SIZE,
        buckets: int = NUM_BUCKETS,
    ):
        if shortlist < 1:
            raise ValueError(f"a shortlist needs at least one place, got {shortlist}")
        summary_schema = f"search_id bigint, n_configs bigint, {_TRIAL_SCHEMA}, shortlist array<{_ENTRY_TYPE}>, bar {_ENTRY_TYPE}"
        self.places = shortlist
        self.trials = KeyedTable(
            spark,
            f"{folder}/latest_trials",
            f"search_id bigint, {_TRIAL_SCHEMA}",
            _KEYS,
            buckets,
        )
        self.searches = KeyedTable(
            spark, f"{folder}/winners", summary_schema, ["search_id"]
        )

    def winners(self) -> DataFrame:
        """Return ``n_configs`` and the best trial per search. The trial columns are null if every trial failed."""
        return self.searches.read().drop("shortlist", "bar")

    def update(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch from ``get_updated_trials``. Replays are idempotent."""
        self.trials.write(updates_df, batch_id)
        searches_df = checkpoint(
            self._merged(self.searches.read(before=batch_id), updates_df)
        )
        needs_refill = F.expr("size(shortlist) = 0 AND bar IS NOT NULL")
        searches_to_refill = checkpoint_with_stats(
            searches_df.filter(needs_refill).select("search_id", "n_configs")
        )
        if searches_to_refill.rows:
            no_threshold_df = searches_to_refill.frame.withColumn(
                "bar", F.lit(None).cast(_ENTRY_TYPE)
            )
            refilled_df = self._shortlisted(
                no_threshold_df, read_rows_by_key(self.trials, searches_to_refill)
            )
            searches_df = searches_df.filter(~needs_refill).unionByName(refilled_df)
        self.searches.write(
            searches_df.withColumn("winner", F.get("shortlist", 0)).select(
                "*", "winner.*"
            ),
            batch_id,
        )

    def _merged(self, previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Compute summaries for the searches in the batch, using only their previous summaries and the batch."""
        new_counts_df = updates_df.groupBy("search_id").agg(
            F.expr("count_if(is_new) AS added")
        )
        searches_df = new_counts_df.join(previous_df, "search_id", "left").selectExpr(
            "search_id",
            "coalesce(n_configs, 0) + added AS n_configs",
            "shortlist",
            "bar",
        )
        unchanged_df = searches_df.selectExpr("search_id", "inline(shortlist)").join(
            updates_df, _KEYS, "left_anti"
        )
        return self._shortlisted(
            searches_df, unchanged_df.unionByName(updates_df.drop("is_new"))
        )

    def _shortlisted(
        self, searches_df: DataFrame, candidates_df: DataFrame
    ) -> DataFrame:
        """Select each search's top candidates below its threshold. The first to overflow becomes the new threshold."""
        top_df = top_n_per_group(
            candidates_df.filter("mee_val IS NOT NULL"),
            ["search_id"],
            ranking_order(),
            self.places + 1,
        )
        ranked_df = top_df.groupBy("search_id").agg(
            F.sort_array(F.collect_list(F.struct(*_ENTRY_FIELDS))).alias("best")
        )
        eligible_entries = F.expr(
            "filter(coalesce(best, array()), entry -> bar IS NULL OR entry < bar)"
        )
        shortlist_exprs = (
            f"slice(best, 1, {self.places:d}) AS shortlist",
            f"coalesce(get(best, {self.places:d}), bar) AS bar",
        )
        joined_df = searches_df.join(ranked_df, "search_id", "left").withColumn(
            "best", eligible_entries
        )
        return joined_df.selectExpr("search_id", "n_configs", *shortlist_exprs)
