"""Tests that workers release unused memory when a neighbour search task finishes."""

from types import SimpleNamespace

import pyarrow as pa

from foldwise.operators import neighbours
from foldwise.operators.neighbours import NeighbourIndex, TargetMeans
from tests.test_training import TARGETS, make_samples_df


def test_search_tasks_release_both_memory_pools_on_completion(
    spark, as_if_huge, monkeypatch
):
    samples_df = make_samples_df(spark, TARGETS)
    captured_funcs = []
    original_map_batches = neighbours.map_batches

    def spy_map_batches(df, func, schema):
        captured_funcs.append(func)
        return original_map_batches(df, func, schema)

    monkeypatch.setattr(neighbours, "map_batches", spy_map_batches)
    assert (
        NeighbourIndex(samples_df, 3).search(samples_df, TargetMeans([3])).count()
        == samples_df.count()
    )

    released_pools = []
    for name in ("default_memory_pool", "system_memory_pool"):
        pool = SimpleNamespace(
            release_unused=lambda name=name: released_pools.append(name)
        )
        monkeypatch.setattr(pa, name, lambda pool=pool: pool)
    assert [list(func(iter([]))) for func in captured_funcs] == [[], []]
    assert released_pools == ["default_memory_pool", "system_memory_pool"] * 2
