"""Tests for SimHash near-duplicate groups against a brute-force comparison of all pairs."""

import re
import string

from xxhash import xxh64_intdigest

from foldwise.llm import jobs, simhash
from tests.brute_force import read_records
from tests.events import logged_events
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    find_connected_components,
    make_documents_df,
    generate_text,
    to_sorted_tuples,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = generate_text(1, 150).split()
NEAR_DUPLICATES = [
    (100 + i, " ".join([*WORDS[:i], "changed", *WORDS[i + 1 :]])) for i in range(120)
]


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_expected_groups(rows, max_distance: int = 4) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = find_connected_components(
        [value for _, value in fingerprints],
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )

    def get_component_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints]


def test_splitting_and_tiling_oversized_buckets_preserves_groups(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", 4)
    rows = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    groups = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows), max_distance=3
    ).collect()
    expected = compute_expected_groups(rows, 3)
    assert to_sorted_tuples(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == to_sorted_tuples(expected)
    assert (
        1
        < len(
            {
                component_id
                for doc_id, _, component_id in expected[len(EDGE_CASE_DOCUMENTS) :]
            }
        )
        < 100
    )


def test_keeps_exactly_one_row_per_group(spark):
    documents = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected_ids = [None, -(2**63), 1, 4, 5, 6, 7, 8, 9, 10, 10]
    assert to_sorted_tuples(
        deduplicated.select("doc_id", "fingerprint").collect()
    ) == to_sorted_tuples((doc_id, "mine") for doc_id in expected_ids)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_job_returns_hexadecimal_fingerprints(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_records(f"{small_tables}/documents.parquet")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in compute_expected_groups(rows)
    ]
    assert sorted(jobs.simhash_dedup(spark, small_tables).collect()) == sorted(expected)


def test_keeps_one_row_per_group_when_texts_share_lowest_doc_id(spark):
    case_fns = (str.lower, str.upper, str.title)
    rows = [
        (doc_id, case_fn(generate_text(seed, 60)))
        for seed, doc_id in enumerate([7, 7, None])
        for case_fn in case_fns
    ]
    deduplicated = simhash.drop_near_duplicates(
        make_documents_df(spark, rows)
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text.lower()) for row in deduplicated
    ) == to_sorted_tuples(rows[:: len(case_fns)])


def test_large_duplicate_group_does_not_cause_shuffle_skew(
    spark, tiny_partitions, tmp_path
):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "'one and the same text' AS text"
    )
    with logged_events(spark, tmp_path) as events:
        assert [
            row.doc_id for row in simhash.drop_near_duplicates(documents).collect()
        ] == [0]
    assert events.most_rows_shuffled_to_a_task < 15_000
