"""Tests for the conversation prefix trie against an in-memory reference. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import accumulate

from foldwise.llm import jobs, list_ranking, prefix_trie
from foldwise.llm.list_ranking import add_list_prefix_sums
from foldwise.llm.prefix_trie import build_prefix_trie
from foldwise.llm.scratch import scratch_tables
from tests.brute_force import read_records
from tests.llm.corpora import to_sorted_tuples

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)
EDGE_CASE_TURNS = [
    (-(2**63), 5, "user", "good\tmorning \n to\xa0you"),
    (2**63 - 1, None, "user", "good\tmorning \n to\xa0you"),
    (2**63 - 1, -7, None, None),
    (None, 0, "user", "nobody's"),
    *[(1001, 0, "user", "again")] * 2,
    *[(1002, 0, "user", text) for text in ("tied b", "again", "tied a")],
    (1003, 0, "us", "eragain"),
    (1004, 0, None, ""),
    (1005, None, "", None),
    *[(conv_id, 0, "user", "word " * 100_000) for conv_id in (1006, 1007)],
]


def make_turns_df(spark, turns: list[tuple]):
    df = spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string"
    )
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("node", "depth", "position", "count", "place")
        ),
    )


def group_turns_by_conversation(turns) -> dict[int, list[tuple]]:
    conversations = defaultdict(list)
    normalised = [
        (c, turn is not None, turn, role or "", text or "")
        for c, turn, role, text in turns
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalised):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def build_trie_in_memory(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda node: -len(node[0])):
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        child_stats = children[prefix]
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_tokens = sum(n for _, n in child_stats) + (len(ids) - 1) * n_words
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        children[prefix[:-1]].append((n_leaves, saved_tokens))
    return to_sorted_tuples(rows)


def test_multilevel_list_ranking_handles_random_order(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "BLOCK_LINKS", 200)
    order = random.Random(0).sample(range(1000), 1000)
    links = spark.createDataFrame(
        zip(order, [*order[1:], None]), "id bigint, next bigint"
    )
    with scratch_tables(spark) as scratch:
        ranked = add_list_prefix_sums(
            links.selectExpr("*", "id AS near", "id - 7 AS weight"),
            1000,
            ["weight"],
            scratch,
        )
        actual = dict(ranked.select("id", "weight_before").collect())
    assert actual == dict(
        zip(order, accumulate((node_id - 7 for node_id in order), initial=0))
    )


def test_trie_handles_edge_case_long_and_duplicate_conversations(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(list_ranking, "BLOCK_LINKS", 300)
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", 16)
    monkeypatch.setattr(prefix_trie, "LISTED_ID_BITS", 1)
    rng = random.Random(1)
    branching = [
        (c, turn, "user", rng.choice(["a", "b c", ""]))
        for c in range(300)
        for turn in range(rng.randint(1, 6))
    ]
    duplicates = [(conv_id, 0, "user", "hello there") for conv_id in range(-300, 0)]
    long_convs = [
        (c, 3 * turn, "user", "ab"[turn.bit_count() % 2])
        for c in (2300, 2400)
        for turn in range(c - 2000)
    ]
    turns = EDGE_CASE_TURNS + branching + duplicates + long_convs
    trie = build_prefix_trie(
        make_turns_df(spark, turns),
        spark.sql("SELECT explode(array(5, 9999, 9999, NULL)) AS conv_id"),
    )
    nodes = trie.with_ending_digests().collect()
    conversations = group_turns_by_conversation(turns) | {9999: []}
    assert to_sorted_tuples(
        [node[name] for name in COLUMNS] for node in nodes
    ) == build_trie_in_memory(conversations)

    assert sorted(pos for node in nodes for pos in (node.entered, node.exited)) == list(
        range(2 * len(nodes))
    )
    nodes_by_hash = {node.node: node for node in nodes}
    terminal_nodes = {
        conv_id: nodes_by_hash[node_hash]
        for conv_id, node_hash in trie.endings.collect()
    }
    assert {c: node.depth for c, node in terminal_nodes.items()} == {
        c: len(t) for c, t in conversations.items()
    }
    for node in nodes:
        assert (
            sum(
                node.entered <= terminal.entered < node.exited
                for terminal in terminal_nodes.values()
            )
            == node.n_convs
        )


def test_empty_input_returns_no_nodes(spark):
    assert jobs.describe_prefixes(make_turns_df(spark, [])).isEmpty()


def test_job_matches_in_memory_trie(spark, medium_tables):
    rows = read_records(f"{medium_tables}/conversations.parquet")
    conversations = group_turns_by_conversation(
        (row["conv_id"], row["turn"], row["role"], row["text"]) for row in rows
    )
    assert to_sorted_tuples(
        jobs.conversation_trie(spark, medium_tables).collect()
    ) == build_trie_in_memory(conversations)
