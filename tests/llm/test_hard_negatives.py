"""Test hard negative mining and its candidate pruning against brute-force scoring of all pairs."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.kernels.arrow import to_vector_array
from foldwise.llm import jobs
from foldwise.llm.hard_negatives import MiningRules, mine_hard_negatives
from foldwise.llm.kernels.products import MAX_SCORE, Bucket, Vectors, bucket_by_norm
from tests.brute_force import read_records

EDGE_CASE_ROWS = [
    (1000, None, [1.0, 1.0, 1.0]),
    (1010, 0, None),
    *[
        (1020 + 10 * i, 0, [1.0, invalid_value, 1.0])
        for i, invalid_value in enumerate((None, math.nan, -math.inf))
    ],
    (None, 1, [1.0, 1.0, 1.0]),
    *[(1050, 1, [0.5, 0.25, -0.001])] * 2,
    (1050, 2, [9.0, 9.0, 9.0]),
    (1060, 1, [0.0, 0.0, 0.0]),
    (1070, 2, []),
    (1080, 0, [0.7] * 5000),
    (1090, 77, [1.0, 1.0, 1.0]),
    (1100, 88, [1.0, 0.0, 0.0]),
    (1101, 88, [-1.0, 0.0, 0.0]),
    (1110, 1, [1e13 + 0.1, 3.0, 0.0]),
    (1120, 1, [1e300, 0.0, 0.0]),
]


def make_embeddings_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(
        rows, "vec_id bigint, label int, embedding array<double>"
    )
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("id", "vector", "score", "rank", "row", "x")
        ),
    )


def mine_triplets_brute_force(
    rows, anchor_every: int, rules: MiningRules = MiningRules()
) -> list[tuple]:
    valid_rows = {}
    for key, label, vector in rows:
        if None not in (key, label, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = label, [min(math.floor(rules.scale * x), MAX_SCORE) for x in vector]
            valid_rows[key] = min(row, valid_rows.get(key, row))
    triplets = []
    for anchor in (key for key in valid_rows if key % anchor_every == 0):
        label, vector = valid_rows[anchor]
        scores = {
            key: max(-MAX_SCORE, min(sum(map(mul, vector, row[1])), MAX_SCORE))
            for key, row in valid_rows.items()
        }
        ranked = sorted(scores.keys() - {anchor}, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if valid_rows[key][0] == label][
            : rules.positives
        ]:
            low, high = (
                rules.min_percent * scores[positive],
                rules.max_percent * scores[positive],
            )
            negatives = [
                key
                for key in ranked
                if valid_rows[key][0] != label and low <= 100 * scores[key] <= high
            ]
            for rank, negative in enumerate(negatives[: rules.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def compute_candidates_and_scores(
    points: np.ndarray, queries: np.ndarray, thresholds: np.ndarray
):
    points, query_vectors = points[np.argsort(-np.vecdot(points, points))], Vectors(
        to_vector_array(queries), points.shape[1]
    )
    ids = np.arange(len(points))
    widths = np.full(len(points), points.shape[1])
    batch = pa.record_batch(
        {"id": ids, "label": ids, "vector": to_vector_array(points), "width": widths}
    )
    masks = [
        Bucket(bucket).candidates(
            query_vectors.directions, query_vectors.lengths, thresholds
        )
        for bucket in bucket_by_norm(batch)
    ]
    return np.hstack(masks), queries @ points.T


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    width=st.integers(1, 9),
    spread=st.sampled_from([1, 3, 300, 10**6]),
    place=st.sampled_from([0, 5, 150, 299]),
)
def test_pruning_keeps_all_vectors_at_or_above_threshold(width, spread, place):
    points = np.random.default_rng(width).integers(-spread, spread + 1, (300, width))
    thresholds = -np.sort(-points[:40] @ points.T, axis=1)[:, place]
    candidates, scores = compute_candidates_and_scores(points, points[:40], thresholds)
    assert candidates[scores >= thresholds[:, None]].all()


def test_coordinate_pruning_removes_most_equal_norm_vectors():
    samples = np.random.default_rng(0).normal(size=(4000, 6))
    points = (1000 * samples / np.linalg.norm(samples, axis=1, keepdims=True)).astype(
        np.int64
    )
    candidates, _ = compute_candidates_and_scores(
        points, points[:50], np.sort(points[:50] @ points.T, axis=1)[:, -10]
    )
    assert candidates.mean() < 0.1


@pytest.mark.parametrize("rules", [MiningRules(), MiningRules(2, 400, 0, 100, scale=3)])
def test_matches_brute_force_with_edge_cases_ties_and_duplicates(
    spark, as_if_huge, rules
):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(450, 3)) * rng.lognormal(size=(450, 1))).round(1)
    points[::3] = 0.5
    rows = [
        (i - 50, i % 4, point.tolist()) for i, point in enumerate(points)
    ] + EDGE_CASE_ROWS
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), "vec_id % 10 = 0", rules
    )
    assert sorted(triplets_df.collect()) == mine_triplets_brute_force(rows, 10, rules)


def test_empty_input_returns_no_triplets_and_invalid_rules_raise(spark):
    assert mine_hard_negatives(make_embeddings_df(spark, []), "true").isEmpty()
    with pytest.raises(ValueError, match="percentages"):
        MiningRules(min_percent=95)


def test_job_matches_brute_force_on_stored_embeddings(spark, medium_tables):
    records = read_records(f"{medium_tables}/embeddings.parquet")
    expected = mine_triplets_brute_force(
        [(row["vec_id"], row["label"], row["embedding"]) for row in records], 20
    )
    assert (
        sorted(jobs.hard_negatives(spark, medium_tables, 20).collect())
        == expected
        != []
    )
