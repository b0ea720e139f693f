"""Build a trie of shared conversation prefixes to measure the savings from caching or training on each prefix once.

Each node is keyed by a hash of its full prefix, so a single aggregation builds all depths. Subtree statistics use the
Euler tour technique (Tarjan and Vishkin, 1985): each node gets an entry arc and an exit arc, the arcs are linked into
one tour, and list ranking computes exclusive prefix sums over it. A subtree is the range between its root's two arcs.
The number of steps is independent of the depth, and no task has to hold an entire conversation or all of a node's
members or children. Texts are hashed map-side.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.list_ranking import add_list_prefix_sums
from foldwise.llm.scratch import MaterializeFn, ScratchTable, scratch_tables, store
from foldwise.operators.lookup import salted_join
from foldwise.operators.ranking import with_position
from foldwise.runtime.tasks import Batches, map_batches

# Maximum number of conversation turns in one window partition.
STRETCH_TURNS = 4096
# Ids that differ only in this many low-order bits are collected into the same list.
LISTED_ID_BITS = 16

# Node hashes have two 64-bit halves, so a collision is unlikely even with a trillion prefixes.
_HASH_HALVES = ("high", "low")
_ROOT_NODE_SQL = "unhex(repeat('00', 16))"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's ``nodes``, plus ``endings`` (conv_id, node), which maps each conversation to its terminal node."""

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the ids of the conversations that end at each node.

        The hash input is the comma-separated decimal ids in ascending order. Ids are sorted and serialized in bounded
        chunks, so only hashing a node's chunks is sequential.
        """
        ids = F.expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        )
        id_chunks = self.endings.groupBy(
            "node", F.shiftright("conv_id", LISTED_ID_BITS).alias("part")
        ).agg(ids)
        sorted_chunks = id_chunks.repartition("node").sortWithinPartitions(
            "node", "part"
        )
        digests = map_batches(
            sorted_chunks, _hash_parts, "node binary, ends_sha256 string"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) optionally adds conversations that have no turns.

    Each distinct prefix of (role, text) pairs is a node, and the empty prefix is the root. A node's members are the
    conversations that start with its prefix. Each node has its hash, ``node``, and:

    - conv_id, its smallest member id, which together with depth identifies it, and parent_conv_id (null for the root);
    - n_convs, n_children, and n_words, the word count of its last text;
    - n_leaves in its subtree, and saved_tokens, the sum of (n_convs - 1) * n_words over that subtree;
    - entered and exited, its Euler tour positions, which enclose exactly those of its descendants.

    Turns are sorted by ``turn`` (any orderable type), nulls first, with ties broken by role and then text. Duplicate
    rows count as separate turns. A null role or text is treated as empty, and rows with a null conv_id are ignored.
    Texts and conversations may be any length. Empty input produces no nodes, and other columns are not read.
    """
    with scratch_tables(turns.sparkSession) as materialize:
        prefixes = materialize(
            _compute_prefix_hashes(_hash_and_order_turns(turns, materialize))
        ).frame
        prefixes = prefixes.unionByName(_at_root(prefixes, conversations))
        member_aggs = (
            F.expr("min(conv_id) AS conv_id"),
            F.expr("count(*) AS n_convs"),
            F.expr("every(ends) AS is_leaf"),
        )
        nodes = materialize(
            prefixes.groupBy("node", "parent", "depth", "n_words").agg(*member_aggs)
        )
        parents = nodes.frame.filter("NOT is_leaf").selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
        child_counts = nodes.frame.groupBy(F.expr("parent AS node")).agg(
            F.expr("count(*) AS n_children")
        )
        linked_nodes = salted_join(nodes.frame, parents, "parent", "left").join(
            child_counts, "node", "left"
        )
        node_stats = linked_nodes.join(
            _compute_subtree_stats(nodes, materialize), "node"
        ).fillna({"n_children": 0})
        stat_columns = (
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "n_words",
            "entered",
            "exited",
        )
        return PrefixTrie(
            store(
                node_stats.select(
                    "node", "conv_id", "depth", "parent_conv_id", *stat_columns
                )
            ).frame,
            store(prefixes.filter("ends").select("conv_id", "node")).frame,
        )


def clean_turns(turns: DataFrame) -> DataFrame:
    """Select conv_id, turn, role and text, dropping null conv_ids and replacing null roles and texts with ''."""
    string_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    return turns.selectExpr("bigint(conv_id) AS conv_id", "turn", *string_exprs).filter(
        "conv_id IS NOT NULL"
    )


def _hash_and_order_turns(turns: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Compute each turn's ``digest``, ``n_words`` and ``position``. The sort key includes text only for tied turns."""
    keyed_turns = clean_turns(turns).withColumn("place", F.struct("conv_id", "turn"))
    ties = materialize(keyed_turns.groupBy("place").count().filter("count > 1")).frame
    digests = keyed_turns.join(ties, "place", "left").select(
        "conv_id",
        "turn",
        F.expr("if(count > 1, struct(role, text), NULL) AS tie"),
        F.expr(
            "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS digest"
        ),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return with_position(materialize(digests).frame, ["conv_id"], ["turn", "tie"])


def _compute_prefix_hashes(digests: DataFrame) -> DataFrame:
    """Compute each turn's ``node`` and ``parent`` ids as a running XOR of the (depth, turn digest) hashes."""
    turn_hashes = digests.selectExpr(
        "*",
        f"position DIV {STRETCH_TURNS} AS stretch",
        *(f"xxhash64('{half}', position, digest) AS {half}" for half in _HASH_HALVES),
    )
    chunks = turn_hashes.filter(f"group_size >= {STRETCH_TURNS}").groupBy(
        "conv_id", "stretch"
    )
    chunk_hashes = chunks.agg(*(F.bit_xor(half).alias(half) for half in _HASH_HALVES))
    preceding_xor_sql = (
        "bit_xor({0}) OVER (PARTITION BY conv_id ORDER BY stretch) ^ {0} AS earlier_{0}"
    )
    preceding_hashes = chunk_hashes.selectExpr(
        "conv_id", "stretch", *map(preceding_xor_sql.format, _HASH_HALVES)
    )
    running_xor_sql = "bit_xor({0}) OVER (PARTITION BY conv_id, stretch ORDER BY position) ^ nvl(earlier_{0}, 0) AS all_{0}"
    prefix_hashes = turn_hashes.join(
        preceding_hashes, ["conv_id", "stretch"], "left"
    ).selectExpr("*", *map(running_xor_sql.format, _HASH_HALVES))

    def build_node_id_sql(template: str) -> str:
        return "unhex({} || {})".format(
            *(f"lpad(hex({template.format(half)}), 16, '0')" for half in _HASH_HALVES)
        )

    id_exprs = (
        f"{build_node_id_sql('all_{0}')} AS node",
        f"{build_node_id_sql('all_{0} ^ {0}')} AS parent",
    )
    return prefix_hashes.selectExpr(
        "conv_id",
        "position AS depth",
        *id_exprs,
        "n_words",
        "position = group_size AS ends",
    )


def _at_root(prefixes: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one root row per conversation. Conversations with no turns end at the root."""
    members = prefixes.filter("depth = 1").selectExpr("conv_id", "false AS ends")
    if conversations is not None:
        provided_ids = conversations.filter("conv_id IS NOT NULL").selectExpr(
            "bigint(conv_id)", "true"
        )
        members = (
            members.union(provided_ids)
            .groupBy("conv_id")
            .agg(F.expr("every(ends) AS ends"))
        )
    return members.selectExpr(
        "*",
        "0L AS depth",
        f"{_ROOT_NODE_SQL} AS node",
        "X'' AS parent",
        "0L AS n_words",
    )


def _compute_subtree_stats(
    nodes: ScratchTable, materialize: MaterializeFn
) -> DataFrame:
    """Compute each node's Euler tour entry and exit positions, and its subtree's leaf count and saved tokens."""

    def build_arc_id_sql(node: str, child_position: str) -> str:
        """Return SQL for the id of the arc entering the given child, or exiting the node if the position is 0."""
        return f"concat({node}, binary(string({child_position})))"

    node_weights = ("bigint(is_leaf)", "(n_convs - 1) * n_words")
    entry_arc = (
        build_arc_id_sql("parent", "position"),
        build_arc_id_sql("node", "if(is_leaf, 0, 1)"),
        *node_weights,
    )
    exit_arc = (
        build_arc_id_sql("node", "0"),
        build_arc_id_sql("parent", "if(position = group_size, 0, position + 1)"),
        "0L",
        "0L",
    )
    # Children are visited in order of smallest member id, so nodes with similar ids and depths tend to be adjacent.
    arcs = with_position(nodes.frame, ["parent"], ["conv_id"]).selectExpr(
        "node",
        "xxhash64(shiftright(conv_id, 7), shiftright(depth, 6)) AS near",
        "1L AS arcs",
        f"stack(2, {', '.join(entry_arc + exit_arc)}) AS (id, next, leaves, saved)",
    )
    ranked = add_list_prefix_sums(
        arcs, 2 * nodes.rows, ["arcs", "leaves", "saved"], materialize
    )
    return ranked.groupBy("node").agg(
        F.expr("min(arcs_before) AS entered"),
        F.expr("max(arcs_before) AS exited"),
        F.expr("max(leaves_before) - min(leaves_before) AS n_leaves"),
        F.expr("max(saved_before) - min(saved_before) AS saved_tokens"),
    )


def _hash_parts(batches: Batches) -> Batches:
    """Incrementally hash each node's id chunks. The last node in a batch may continue in the next batch."""
    hashers = {}

    def flush_digests(nodes: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "node": nodes,
                "ends_sha256": [hashers.pop(node).hexdigest() for node in nodes],
            }
        )

    for batch in batches:
        for node, ids in zip(
            batch["node"].to_pylist(), batch["ids"].cast(pa.binary()).to_pylist()
        ):
            if node in hashers:
                hashers[node].update(b"," + ids)
            else:
                hashers[node] = hashlib.sha256(ids)
        if len(hashers) > 1:
            yield flush_digests(list(hashers)[:-1])
    if hashers:
        yield flush_digests(list(hashers))
