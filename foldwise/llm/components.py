"""Connected components on DataFrames by iterative local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration hashes the nodes with a new seed and labels every node with the lowest-hash node among itself and its
neighbours. Nodes with the same label merge, which shrinks the graph by a constant factor, so even a long chain needs
only O(log n) iterations. The edges of a high-degree node are aggregated map-side, and AQE splits its skewed joins.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.scratch import scratch_tables, store

# The graph shrinks quickly, so late iterations do not justify one task and one file per shuffle partition.
MIN_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``a``, ``b``) to another node.

    Nodes may be of any orderable type. Each component is labelled with one of its nodes, chosen deterministically.
    Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    with scratch_tables(edges.sparkSession) as materialize:
        graph, label_history = materialize(_normalize_edges(edges)), []
        while graph.rows:
            num_partitions = max(
                edges.sparkSession.sparkContext.defaultParallelism,
                graph.rows // MIN_EDGES_PER_TASK,
            )
            labels = materialize(
                _select_min_hash_neighbours(
                    graph.frame, seed=len(label_history)
                ).coalesce(num_partitions)
            ).frame
            label_history.append(labels)
            graph = materialize(
                _normalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(graph.frame, "a", labels), "b", labels
                    )
                ).coalesce(num_partitions)
            )
        if not label_history:
            return edges.selectExpr("a AS node", "a AS component").limit(0)
        return store(
            reduce(
                lambda acc, labels: _relabel_nodes(labels, "component", acc),
                reversed(label_history),
            )
        ).frame


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = (
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS neighbour"
    )
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint_sql)
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component")
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their new labels, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "component AS name"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("name", column)).select(df.columns)
