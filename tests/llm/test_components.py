"""Test connected components and the scratch tables that hold their intermediate results."""

from collections import defaultdict

from foldwise.llm.components import connected_components
from foldwise.llm.scratch import scratch_tables
from foldwise.runtime.files import exists
from tests.test_lost_tasks import inject_task_failure_once


def test_handles_chain_star_self_loop_null_and_duplicate_edges(spark):
    chain = [(node, node + 1) for node in range(40)]
    star = [(500, node) for node in range(100, 400)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (700, 700), (800, None), (900, 901), (901, 900)], "a int, b int"
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(41)),
        {500, *range(100, 400)},
        {900, 901},
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_scratch_table_survives_task_failure_and_is_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        table = materialize(inject_task_failure_once(spark.range(100, numPartitions=3)))
        assert table.rows == table.frame.count() == 100
        files = table.frame.inputFiles()
    assert not any(exists(spark, path) for path in files)
