"""Tests that the ranking export shuffles rows only once between selecting the latest trials and writing files."""

import math

from pyspark.sql import functions as F

from foldwise.operators.ranking import with_position
from foldwise.plans.exports import write_search_results
from foldwise.plans.exports_sql import SEARCH_RANKINGS
from tests.awkward import write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.events import logged_events


def make_trial_row(
    trial_id: int, search_id: int | None, config_no: int | None, mee_val: float | None
) -> dict:
    keys = {"trial_id": trial_id, "search_id": search_id, "config_no": config_no}
    return keys | {
        "model": "kNN",
        "knn": {"k": trial_id},
        "mee_tr": 0.5,
        "mee_val": mee_val,
    }


def test_trials_are_shuffled_only_to_deduplicate_write_and_rank(
    spark, settings, tmp_path
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    trials = [make_trial_row(i, i % 20, i // 20, i * 37 % 101 / 8) for i in range(3000)]
    tables = write_tables(tmp_path / "tables", {"search_trials": trials})
    with logged_events(spark, tmp_path) as events:
        rankings = write_search_results(spark, tables, tmp_path / "out").toArrow()
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in events.task_metrics
        )
        < 3.1 * 3000
    )
    assert_same_rows(rankings, run_sql(tables, SEARCH_RANKINGS))
    assert len(list(tmp_path.glob("out/rankings/search_id=*/*.csv"))) == 20


def test_reruns_of_hot_search_id_do_not_skew_shuffle(spark, tmp_path):
    trials = [
        make_trial_row(i, 7 if i % 50 else i % 3, i % 30, i % 11 / 4)
        for i in range(5000)
    ]
    tables = write_tables(tmp_path / "tables", {"search_trials": trials})
    with logged_events(spark, tmp_path) as events:
        rankings = write_search_results(spark, tables).toArrow()
    assert events.most_rows_shuffled_to_a_task < 500
    assert_same_rows(rankings, run_sql(tables, SEARCH_RANKINGS))


def test_handles_null_keys_duplicates_and_failed_trials(spark, tmp_path):
    trials = [
        make_trial_row(1, None, 1, 0.1),
        make_trial_row(2, 5, None, 0.2),
        make_trial_row(3, 5, 1, 0.2),
        make_trial_row(3, 5, 1, 0.2),
        make_trial_row(4, 5, 2, 0.1),
        make_trial_row(5, 5, 2, math.nan),
        make_trial_row(6, 5, 3, None),
        make_trial_row(7, 5, 4, 0.15),
    ]
    rankings_df = write_search_results(
        spark,
        write_tables(tmp_path / "in", {"search_trials": trials}),
        tmp_path / "out",
    )
    expected = [(5, rank, k) for rank, k in enumerate([7, 2, 3, 5, 6], 1)]
    assert sorted(rankings_df.select("search_id", "rank", "k").collect()) == expected
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("out/rankings/search_id=*")
    ] == ["search_id=5"]


def test_empty_trials_produce_no_rankings(spark, empty_tables):
    assert write_search_results(spark, empty_tables).count() == 0


def test_row_numbering_matches_for_whole_and_split_groups(spark):
    df = spark.range(500).selectExpr("id", "nullif(least(id % 9, 4), 0) AS key")
    split_df, whole_df = (
        with_position(df, ["key"], [F.desc("id")], whole_groups)
        for whole_groups in (False, True)
    )
    assert whole_df.dtypes == split_df.dtypes
    assert sorted(whole_df.collect()) == sorted(split_df.collect())
