"""Tests for partitioned nearest-neighbour search on multi-cell, multi-level indexes."""

import logging
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from foldwise.kernels.arrow import to_vector_array
from foldwise.kernels.distances import Euclidean, Mismatches
from foldwise.kernels.pivots import Pivots
from foldwise.kernels.regions import Regions
from foldwise.operators import neighbours
from foldwise.operators.knn import classify, build_label_index, explode_errors_by_k
from foldwise.operators.neighbours import NeighbourIndex, NeighbourList, TargetMeans
from foldwise.plans import knn_classification
from foldwise.runtime.files import resolve_arrow_path
from foldwise.runtime.workspace import get_shared_root
from tests import brute_force
from tests.events import logged_events


def make_points_df(spark, points: np.ndarray, **columns):
    vectors = {
        "features": to_vector_array(points),
        "targets": to_vector_array(points[:, :2] * 10),
    }
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), **vectors, **columns})
    )


def generate_skewed_points(count: int, levels: int) -> np.ndarray:
    """Generate integer-valued points to force distance ties. A third are duplicates and a few are outliers."""
    points = (
        np.random.default_rng(count).integers(levels, size=(count, 4)).astype(float)
    )
    points[::3], points[1::200] = 2, 500 + np.arange(4)
    return points


@pytest.mark.parametrize(
    ("metric", "levels", "partitioning"),
    [(Euclidean, 12, Regions), (Euclidean, 12, Pivots), (Mismatches, 5, Regions)],
)
def test_multilevel_index_is_exact_for_skewed_groups(
    spark, as_if_huge, monkeypatch, metric, levels, partitioning
):
    monkeypatch.setattr(neighbours, "MAX_CUT_DEPTH", 2)
    monkeypatch.setattr(neighbours, "CELL_BYTES", 70 * 80)
    points = generate_skewed_points(900, levels)
    groups = np.where(np.arange(900) % 7 < 6, -1, np.arange(900) % 40)
    groups[5] = 1000
    points_df = make_points_df(spark, points, problem=groups)
    index = NeighbourIndex(points_df, 4, metric, "problem", partitioning)
    assert len(index.levels) > 1
    assert (
        index.cells.frame.groupBy("_cell").count().agg({"count": "max"}).first()[0]
        <= 70
    )

    results = index.search(
        points_df.drop("targets"), NeighbourList(3), exclude_self=True
    ).collect()
    expected = {}
    for point_id, point in enumerate(points):
        candidates = np.flatnonzero(
            (groups == groups[point_id]) & (np.arange(900) != point_id)
        )
        distances = (
            np.square(points[candidates] - point)
            if metric is Euclidean
            else points[candidates] != point
        )
        if len(candidates):
            expected[point_id] = candidates[
                np.argsort(distances.sum(axis=1), kind="stable")[:3]
            ].tolist()
    assert sorted(
        (row.id, [neighbour.id for neighbour in row.neighbours]) for row in results
    ) == list(expected.items())


def test_partitioned_search_returns_target_means_for_multiple_k(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_BYTES", 160 * 72)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1200, 3))
    queries = 2 * rng.normal(size=(200, 3))
    index = NeighbourIndex(make_points_df(spark, points), 40)
    results = (
        index.search(make_points_df(spark, queries), TargetMeans([1, 40, 7]))
        .orderBy("id")
        .collect()
    )
    for i, k in enumerate([1, 40, 7]):
        expected = brute_force.predict_knn(points, points[:, :2] * 10, queries, k)
        assert np.array([row.predictions[i] for row in results]) == pytest.approx(
            expected
        )


@pytest.mark.parametrize(
    ("width", "k"), [(48, 5), (3, 500)], ids=["wide vectors", "many neighbours"]
)
def test_search_checkpoints_queries_but_not_cell_visits_or_matches(
    spark, monkeypatch, width, k
):
    monkeypatch.setattr(neighbours, "CELL_BYTES", 100_000)
    points, queries = (
        np.random.default_rng(count).normal(size=(count, width))
        for count in (5000, 300)
    )
    index = NeighbourIndex(make_points_df(spark, points), k)
    queries_df = make_points_df(spark, queries)
    assert index.levels

    def get_new_checkpoint_bytes() -> int:
        return sum(
            path.stat().st_size
            for path in set(root.glob("rdd-*/part-*")) - existing_files
        )

    root = Path(urlparse(get_shared_root(spark)).path)
    existing_files = set(root.glob("rdd-*/part-*"))
    result_df = index.search(queries_df, TargetMeans([k]))
    assert get_new_checkpoint_bytes() < 300 * 2 * (8 * width + 200)
    expected = brute_force.predict_knn(points, points[:, :2] * 10, queries, k)
    assert np.array(
        [row.predictions[0] for row in result_df.orderBy("id").collect()]
    ) == pytest.approx(expected)


def test_tied_vote_is_positive_and_k_is_capped_at_row_count(spark):
    train_df = spark.range(1, 3).selectExpr(
        "1 AS dataset_id", "id", "array(id) AS features", "id - 1 AS label"
    )
    queries_df = spark.sql(
        "SELECT * FROM VALUES (1, 1, array(1)), (2, 2, array(1)) AS t(dataset_id, id, features)"
    )
    assert classify(
        build_label_index(train_df, 500, Mismatches), queries_df, 500
    ).collect() == [(1, 1, 0.5, 1)]


def test_duplicate_vectors_are_capped_at_k_before_partitioning(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_BYTES", 10_000)
    train_df = spark.range(3000).selectExpr(
        "1 AS dataset_id", "id", "array(id % 3, id % 4) AS features", "0 AS label"
    )
    index = build_label_index(train_df, 5, knn_classification.ENCODINGS["codes"])
    assert (len(index.levels), index.cells.rows) == (0, 12 * 5)
    assert sorted(row.id for row in index.cells.frame.collect()) == list(range(12 * 5))


def test_best_k_ignores_nan_and_breaks_ties_by_smallest_k(spark):
    sweep_df = spark.sql("SELECT array(double('nan'), 1D, 1D) AS errors")
    assert [
        row.k
        for row in explode_errors_by_k(sweep_df, [1, 5, 3]).filter("is_best").collect()
    ] == [3]


def test_rejects_invalid_neighbour_counts(spark):
    points_df = make_points_df(spark, np.eye(3))
    with pytest.raises(ValueError, match="at least 1"):
        NeighbourIndex(points_df, 0)
    with pytest.raises(ValueError, match="1 to 2 neighbours"):
        NeighbourIndex(points_df, 2).search(
            points_df, NeighbourList(2), exclude_self=True
        )


def test_hadoop_s3a_uri_resolves_to_arrow_s3_filesystem():
    filesystem, path = resolve_arrow_path("s3a://bucket/shared/blocks?region=us-east-1")
    assert (filesystem.type_name, path) == ("s3", "bucket/shared/blocks")


class TestWideVectors:
    @pytest.fixture
    def self_join(self, spark, monkeypatch, caplog, tmp_path):
        """Check a self-join against brute force and return its cell count, non-home cell visits per query and shuffle bytes."""
        monkeypatch.setattr(neighbours, "CELL_BYTES", 100_000)
        monkeypatch.setattr(neighbours, "FORECAST_QUERIES_PER_TASK", 10_000)
        caplog.set_level(logging.INFO, neighbours.__name__)

        def run(points: np.ndarray, partitioning) -> tuple[int, float, int]:
            points_df = make_points_df(spark, points)
            index = NeighbourIndex(points_df, 6, partitioning=partitioning)
            with logged_events(spark, tmp_path) as events:
                results = sorted(
                    index.search(
                        points_df.drop("targets"), NeighbourList(5), exclude_self=True
                    ).collect()
                )
            nearest = [
                np.argsort(np.square(points - point).sum(axis=1), kind="stable")[:6]
                for point in points
            ]
            expected = [
                candidates[candidates != point_id][:5].tolist()
                for point_id, candidates in enumerate(nearest)
            ]
            assert [
                [neighbour.id for neighbour in row.neighbours] for row in results
            ] == expected
            return (
                index.cell_count,
                caplog.records[-1].args[1] / len(points),
                events.shuffled_bytes,
            )

        return run

    def test_pivots_visit_fewer_cells_than_regions_on_clustered_data(self, self_join):
        rng = np.random.default_rng(0)
        points = rng.normal(size=(60, 64))[rng.integers(60, size=3000)] + rng.normal(
            0, 0.35, (3000, 64)
        )
        points[::50], points[7] = points[0], 1e6
        (cell_count, pivot_visits, _), (_, region_visits, _) = self_join(
            points, Pivots
        ), self_join(points, Regions)
        assert cell_count >= 20
        assert pivot_visits < min(2, region_visits / 10)

    def test_shuffle_size_scales_linearly_on_unclustered_data(self, self_join):
        small, large = (
            self_join(np.random.default_rng(count).normal(size=(count, 64)), Pivots)
            for count in (1000, 2000)
        )
        assert large[1] > 0.9 * large[0] > 1.3 * small[0]
        assert large[2] < 2.2 * small[2]
