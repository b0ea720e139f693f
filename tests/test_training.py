"""Tests for distributed training and early stopping."""

import threading
import time

import numpy as np
import pyarrow as pa
import pytest

from foldwise.kernels.arrow import to_vector_array
from foldwise.presets import SEARCH_GRID, Config
from foldwise.runtime import tasks
from foldwise.runtime.workspace import checkpoint

FEATURES = np.random.default_rng(0).normal(size=(800, 3))
TARGETS = np.column_stack([np.abs(FEATURES[:, 0]), FEATURES[:, 1] * FEATURES[:, 2]])
SPLIT = np.array(["train", "train", "train", "val", "test"] * 160)
SMALL_NETWORK = Config("NN", hidden=(16,), lr=0.01, l2=1e-4, batch=16)


def make_samples_df(spark, targets: np.ndarray):
    columns = {
        "id": np.arange(800),
        "features": to_vector_array(FEATURES),
        "targets": to_vector_array(targets),
        "split": SPLIT,
    }
    return checkpoint(spark.createDataFrame(pa.table(columns)))


@pytest.fixture(scope="module")
def samples(spark):
    return make_samples_df(spark, TARGETS)


@pytest.mark.parametrize("size", [0, 2**30])
def test_sums_by_key_are_independent_of_aggregation_tree(spark, monkeypatch, size):
    monkeypatch.setattr(tasks, "MERGE_FAN_IN", 3)

    def group_ids_by_parity(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return {
            parity: [row_id for row_id in ids if row_id % 2 == parity]
            for parity in (0, 1)
        }

    totals = tasks.sum_partitions(
        spark.range(50, numPartitions=11), group_ids_by_parity, 11, size
    )
    assert totals == {0: list(range(0, 50, 2)), 1: list(range(1, 50, 2))}


def test_run_in_parallel_preserves_caller_scheduler_pool(spark):
    def get_pool() -> str:
        return spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    def run_in_custom_pool() -> list[str]:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", "nightly")
        return tasks.run_in_parallel(spark, get_pool, get_pool)

    assert tasks.run_in_parallel(spark, get_pool, get_pool, run_in_custom_pool) == [
        "foldwise/0",
        "foldwise/1",
        ["nightly"] * 2,
    ]


def test_default_grid_varies_last_parameter_fastest():
    assert [config.model for config in SEARCH_GRID] == ["NN"] * 135 + [
        "Linear"
    ] * 12 + ["kNN"] * 7
    assert SEARCH_GRID[85].record() == dict(
        config_no=86, model="NN", hidden="64,32", lr=0.01, l2=1e-4, batch=32
    )
    assert SEARCH_GRID[140].record() == dict(
        config_no=141, model="Linear", lr=0.01, optimizer="RMSprop"
    )


@pytest.mark.parametrize(
    "arguments",
    [{"model": "Tree"}, {"optimizer": "Adagrad"}, {"batch": 0}, {"hidden": (4,)}],
)
def test_rejects_invalid_configs(arguments):
    with pytest.raises(ValueError):
        Config(**{"model": "Linear"} | arguments)
