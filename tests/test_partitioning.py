"""Tests for operator partitioning: dataset splits, row numbering, hot keys and query plans."""

import hashlib
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from foldwise.operators import splits
from foldwise.operators.lookup import SALT, lookup_join, salt_hot_keys
from foldwise.operators.ranking import with_position
from foldwise.operators.splits import three_way_split
from foldwise.operators.stopping import simulate_early_stopping
from foldwise.plans import evaluation, exports, preparation, search_logs
from foldwise.runtime.session import get_broadcast_threshold
from foldwise.runtime.workspace import checkpoint_with_stats, get_shared_root


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, count: int = 30_000):
    return spark.range(count).selectExpr("id", "if(id % 3 = 0, 0, id % 100) AS key")


@pytest.mark.parametrize(
    ("count", "shares", "sizes"),
    [(7, (0.6, 0.2), (4, 1, 2)), (90, (0.7, 0), (62, 0, 28))],
)
def test_split_sizes_use_floor_of_floating_point_product(spark, count, shares, sizes):
    split_counts = Counter(
        row.split
        for row in three_way_split(
            checkpoint_with_stats(spark.range(count)), *shares
        ).collect()
    )
    assert (split_counts["train"], split_counts["val"], split_counts["test"]) == sizes


@pytest.mark.parametrize("fetched_keys", [4096, 1])
def test_histogram_split_follows_hash_order_without_shuffle(
    spark, monkeypatch, fetched_keys
):
    monkeypatch.setattr(splits, "_MAX_FETCHED_KEYS", fetched_keys)
    split_df = three_way_split(checkpoint_with_stats(spark.range(20_001)), seed=7)
    sorted_rows = sorted(
        split_df.collect(),
        key=lambda row: hashlib.md5(f"7:{row.id}".encode()).hexdigest(),
    )
    assert [row.split for row in sorted_rows] == ["train"] * 12_000 + ["val"] * 4000 + [
        "test"
    ] * 4001
    assert "Exchange" not in get_executed_plan(split_df)


def test_rejects_split_fractions_summing_above_one(spark):
    with pytest.raises(ValueError, match="shares"):
        three_way_split(checkpoint_with_stats(spark.range(5)), 0.9, 0.2)


def test_hot_key_row_numbering_spans_multiple_tasks(spark):
    ranked_df = with_position(
        make_skewed_df(spark), ["key"], [F.desc("id")]
    ).withColumn("task", F.spark_partition_id())
    hot_rows = sorted(row for row in ranked_df.collect() if row.key == 0)[::-1]
    assert [(row.position, row.group_size) for row in hot_rows] == [
        (i + 1, len(hot_rows)) for i in range(len(hot_rows))
    ]
    assert len({row.task for row in hot_rows}) > 1


def test_only_hot_keys_are_salted(spark):
    salted_df, lookup_df = salt_hot_keys(
        make_skewed_df(spark), spark.range(100).toDF("key"), "key"
    )
    assert (
        max(row["count"] for row in salted_df.groupBy("key", SALT).count().collect())
        < 30_000 / 8
    )
    assert {
        key for key, copies in lookup_df.groupBy("key").count().collect() if copies > 1
    } == {0}


@pytest.mark.parametrize("limit", ["10MB", "100b"])
def test_lookup_is_broadcast_only_within_threshold(spark, settings, limit):
    settings("spark.sql.autoBroadcastJoinThreshold", limit)
    lookup_table = checkpoint_with_stats(
        spark.range(50).selectExpr("id AS key", "array(id, id) AS pair")
    )
    joined_df = lookup_join(make_skewed_df(spark), lookup_table, "key", "left")
    assert joined_df.selectExpr("count(*)", "count_if(pair[0] = key)").first() == (
        30_000,
        20_000,
    )
    assert (
        lookup_table.fits_broadcast
        == (SALT not in get_executed_plan(joined_df))
        == (limit == "10MB")
    )


def test_size_estimate_includes_nested_values(spark, settings):
    df = spark.range(10).selectExpr(
        "'abc' AS text", "array(named_struct('weights', array(1D, 2D))) AS layers"
    )
    assert checkpoint_with_stats(df).bytes == 10 * (8 + 3 + 8 + 8 + 16)
    settings("spark.sql.autoBroadcastJoinThreshold", "2k")
    assert get_broadcast_threshold(spark) == 2048


@pytest.mark.parametrize("chunk_epochs", [1, 3, 4096])
def test_early_stopping_is_independent_of_chunk_size(spark, chunk_epochs):
    history_df = spark.sql(
        "SELECT 1 AS trial_id, posexplode(array(NULL, 5D, 4D, 4D, 4.5D, 1D)) AS (epoch, loss)"
    )
    results = simulate_early_stopping(
        history_df, "loss", [2, 3], chunk_epochs
    ).collect()
    assert sorted(results) == [(1, 2, 4, 2, 4.0, 1), (1, 3, None, 5, 1.0, 0)]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(evaluation.hinge_loss(spark, small_tables))
    assert "EqualTo(model,SVM)" in plan
    assert not re.search(
        "tag|recorded_at|scored_at", " ".join(re.findall("ReadSchema: .*", plan))
    )


@pytest.mark.parametrize("job", [exports.preview_predictions, search_logs.leaderboard])
def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, job):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(job(spark, small_tables))
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.feature_stats,
        search_logs.pending_configs,
        evaluation.regression_errors,
    ],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, small_tables, job
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(job(spark, small_tables)),
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)
