"""Tests that sharding balances shards by byte size and keeps each group in one shard."""

import zlib
from collections import Counter, defaultdict

import pytest

from foldwise.llm import jobs
from foldwise.llm.sharding import assign_shards, write_shards
from tests.brute_force import read_records
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)
from tests.llm.test_best_fit import pack_best_fit_sequentially


def group_by_shard(rows) -> dict:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_assigns_and_writes_edge_case_documents_and_skewed_group(
    spark, as_if_huge, tmp_path
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + i, generate_text(max(i, 50), 300)) for i in range(150)),
    ]
    documents = make_documents_df(spark, rows)
    assignment_df = assign_shards(documents, shards=6)
    assignments = assignment_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_sorted_tuples(row[:3] for row in assignments) == to_sorted_tuples(
        (i, len(b) + 16, zlib.crc32(b)) for i, b in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    shards = group_by_shard(assignments)
    *balanced_loads, skewed_load, max_load = sorted(
        sum(row.size for row in shard_rows) for shard_rows in shards.values()
    )
    assert (len(balanced_loads), skewed_load, max_load) == (
        4,
        51 * (len(generate_text(50, 300)) + 16),
        max(row.size for row in assignments),
    )
    assert balanced_loads[-1] < 1.1 * balanced_loads[0]

    write_shards(documents, assignment_df, str(tmp_path / "out"))
    for shard, shard_rows in shards.items():
        written = read_records(tmp_path / "out" / f"shard={shard}")
        assert [(row["doc_id"], row["key"]) for row in written] == [
            (row.doc_id, "mine") for row in shard_rows
        ]


def test_fixed_capacity_uses_best_fit_packing(spark):
    rows = [(i, "x" * (i * 37 % 200), "xx", f"site {i % 23}") for i in range(60)]
    group_sizes = [
        sum(len(row[1]) + 16 for row in rows[site::23]) for site in range(23)
    ]
    assignments = assign_shards(
        make_documents_df(spark, rows), capacity=900, group_by="source"
    ).collect()
    loads = [
        sum(row.size for row in shard_rows)
        for _, shard_rows in sorted(group_by_shard(assignments).items())
    ]
    assert loads == list(map(sum, pack_best_fit_sequentially(group_sizes, 900)))


@pytest.mark.parametrize("count", [41, 201, 1001])
def test_equal_size_groups_are_balanced_across_all_shards(spark, count):
    assignments = assign_shards(
        make_documents_df(spark, [(n, f"{n:05d}") for n in range(count)]), shards=40
    ).collect()
    assert sorted(map(len, group_by_shard(assignments).values())) == [
        count // 40
    ] * 39 + [count // 40 + 1]


def test_loads_match_sequential_assignment_with_exact_sizes(spark, medium_tables):
    group_sizes, loads = Counter(), [0] * 40
    for row in read_records(f"{medium_tables}/documents.parquet"):
        group_sizes[row["text"]] += len(row["text"].encode()) + 16
    sizes_desc = sorted(group_sizes.values(), reverse=True)
    capacity = min(
        sum(sizes_desc[n_dedicated:]) // (40 - n_dedicated) for n_dedicated in range(40)
    )
    for size in sizes_desc:
        candidate_loads = [load for load in loads if load + size <= capacity]
        loads[loads.index(max(candidate_loads, default=min(loads)))] += size
    assignments = assign_shards(
        spark.read.parquet(f"{medium_tables}/documents.parquet"),
        shards=40,
        size_bits=63,
    ).collect()
    assert [
        sum(row.size for row in shard_rows)
        for _, shard_rows in sorted(group_by_shard(assignments).items())
    ] == loads


def test_accepts_empty_input_but_requires_shard_count_or_capacity(spark):
    assert assign_shards(make_documents_df(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []))


def test_job_produces_forty_balanced_shards(spark, medium_tables):
    assignments = jobs.sharding(spark, medium_tables).collect()
    loads = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(assignments).items()
    }
    assert sorted(loads) == list(range(40))
    assert max(loads.values()) < 1.02 * min(loads.values())
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
