"""Compute prefix sums over a linked list too large for a single task, using recursive list contraction.

Nodes are partitioned into blocks of bounded size. Within a block, pointer jumping (Wyllie, 1979) ranks each run of
consecutive nodes, and each run is contracted into one node of a shorter list. That list is ranked recursively, and its
sums are propagated back as offsets. A contracted list is partitioned by the smaller of the hashes of a node's ``id``
and ``next``, a key that a third of all adjacent pairs share. The list therefore shrinks by at least a third regardless
of its order, and the total work is linear.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.kernels.text import lookup_vocabulary_indices
from foldwise.llm.scratch import MaterializeFn
from foldwise.runtime.tasks import map_groups, extend_schema

BLOCK_LINKS = 2**14


def add_list_prefix_sums(
    nodes: DataFrame, count: int, weight_cols: Sequence[str], materialize: MaterializeFn
) -> DataFrame:
    """Add the exclusive prefix sum of each integer column in ``weight_cols`` as ``<name>_before``.

    The ``count`` nodes must form a single list, each with an ``id`` and its successor's id in ``next``. Nodes with the
    same ``near`` hash go to the same block, so the more adjacent nodes share a value, the faster the list contracts.
    The caller must bound the number of nodes per ``near`` value.
    """
    num_blocks = max(1, math.ceil(count / BLOCK_LINKS))
    sum_cols = [f"{name}_before" for name in weight_cols]

    def rank_block(block: pa.Table) -> pa.Table:
        predecessors = lookup_vocabulary_indices(
            block["id"], block["next"].combine_chunks()
        )
        heads, prefix_sums = _pointer_jump_to_heads(
            predecessors, np.column_stack([block[name] for name in weight_cols])
        )
        run_cols = {
            "head": block["id"].take(heads),
            "is_tail": np.isin(np.arange(len(heads)), predecessors, invert=True),
        }
        return pa.table(
            dict(zip(block.column_names, block.columns))
            | run_cols
            | dict(zip(sum_cols, prefix_sums.T))
        )

    partitioned = nodes.withColumn("near", F.pmod("near", F.lit(num_blocks)))
    extra_fields = [
        f"head {dict(nodes.dtypes)['id']}",
        "is_tail boolean",
        *(f"{name} bigint" for name in sum_cols),
    ]
    ranked = materialize(
        map_groups(
            partitioned,
            ["near"],
            rank_block,
            extend_schema(partitioned, ", ".join(extra_fields)),
        ).drop("near")
    ).frame
    if num_blocks > 1:
        total_exprs = (f"{name}_before + {name} AS {name}" for name in weight_cols)
        partition_key_sql = "xxhash64(least(xxhash64(head), xxhash64(next))) AS near"
        runs = materialize(
            ranked.filter("is_tail").selectExpr(
                "head AS id", "next", partition_key_sql, *total_exprs
            )
        )
        ranked_runs = add_list_prefix_sums(
            runs.frame, runs.rows, weight_cols, materialize
        )
        offsets = materialize(
            ranked_runs.selectExpr(
                "id AS head", f"struct({', '.join(sum_cols)}) AS offsets"
            )
        ).frame
        ranked = ranked.join(offsets, "head").withColumns(
            {name: F.expr(f"{name} + offsets.{name}") for name in sum_cols}
        )
    return ranked.drop("head", "is_tail", "offsets")


def _pointer_jump_to_heads(
    predecessors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's run head index and exclusive prefix sums within the run. A head's predecessor is -1."""
    is_head = predecessors < 0
    pointers = np.where(is_head, np.arange(len(predecessors)), predecessors)
    prefix_sums = weights[predecessors] * ~is_head[:, None]
    for _ in range(len(predecessors).bit_length()):
        pointers, prefix_sums = pointers[pointers], prefix_sums + prefix_sums[pointers]
    return pointers, prefix_sums
