"""Tests that kNN jobs on a multi-cell index shuffle input rows only a few times and never shuffle matches."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from foldwise.kernels.arrow import to_vector_array
from foldwise.kernels.distances import Euclidean
from foldwise.kernels.regions import Regions
from foldwise.operators import neighbours
from foldwise.plans import knn_regression_sql, regressors
from foldwise.streaming import predictions
from tests.awkward import make_regression_row, write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.events import logged_events
from tests.test_kernels import make_cell

ROWS = 1500
# A cell can hold 4 * k rows, so k = 500 needs more than 2000 indexed rows to produce multiple cells.
HOLDOUT_ROWS = 2600
SPLIT_ROWS = 3400
# Approximate shuffle size of one labelled row.
ROW_BYTES = 170


def write_scattered_tables(tables_dir, num_rows: int) -> str:
    rng = np.random.default_rng(0)
    train, blind, embeddings = (
        rng.normal(size=(num_rows, width)) for width in (16, 12, 64)
    )
    lines = [
        {
            "file_name": f"{kind}.csv",
            "kind": kind,
            "line": ",".join([str(row_id), *(f"{value:.6f}" for value in row)]),
        }
        for kind, rows in (("train", train), ("blind", blind))
        for row_id, row in enumerate(rows)
    ]
    rows_by_table = {
        "reg_train": [
            make_regression_row(row_id, row[:12], row[12:])
            for row_id, row in enumerate(train)
        ],
        "reg_blind": [
            make_regression_row(row_id, row) for row_id, row in enumerate(blind)
        ],
        "reg_lines": [
            line | {"line_id": line_id} for line_id, line in enumerate(lines)
        ],
        "embeddings": [
            {"vec_id": vec_id, "embedding": row.tolist()}
            for vec_id, row in enumerate(embeddings)
        ],
    }
    return write_tables(tables_dir, rows_by_table)


@pytest.fixture
def run_within(spark, monkeypatch, tmp_path):
    """Return a job runner that checks shuffle size (in copies of the labelled rows) and optionally compares with SQL."""
    monkeypatch.setattr(neighbours, "CELL_BYTES", 100_000)

    def run_job(
        max_shuffle_ratio: float,
        job,
        sql: str | None = None,
        rows: int = ROWS,
        **options,
    ) -> pa.Table:
        tables_dir = write_scattered_tables(tmp_path / "tables", rows)
        with logged_events(spark, tmp_path) as events:
            result = job(spark, tables_dir, **options).toArrow()
        assert events.shuffled_bytes < max_shuffle_ratio * rows * ROW_BYTES
        if sql:
            assert_same_rows(result, run_sql(tables_dir, sql))
        return result

    return run_job


def test_task_peak_memory_does_not_scale_with_query_count():
    points = np.random.default_rng(1).normal(size=(3000, 6))
    partitioner = Regions.fit(points, 2, Euclidean)
    ids_by_cell = {
        f"/{partition}": np.flatnonzero(partitioner.locate(points) == partition)
        for partition in range(4)
    }
    cells = {
        name: make_cell(ids, points[ids], 500, Euclidean)
        for name, ids in ids_by_cell.items()
    }
    stub_index = SimpleNamespace(
        cuts=[SimpleNamespace(read={"": partitioner}.get)],
        cells=SimpleNamespace(read=cells.get),
    )
    search = neighbours._Search(
        neighbours.NeighbourList(500), Euclidean, Regions, False, 1.0, 2**16
    )

    def measure_peak_bytes(num_queries: int) -> int:
        queries = np.random.default_rng(num_queries).normal(size=(6 * num_queries, 6))
        queries = queries[partitioner.locate(queries) == 0][:num_queries]
        routing_cols = {
            "_cell": ["/0"] * num_queries,
            "_margin": partitioner.margins(queries, np.zeros(num_queries, int)),
        }
        batch = pa.record_batch(
            {
                "id": np.arange(num_queries),
                "features": to_vector_array(queries),
                **routing_cols,
            }
        )
        result_ids = []
        tracemalloc.start()
        try:
            for result_batch in search.all_visits(stub_index, iter([batch])):
                result_ids += result_batch["id"].to_pylist()
                expected = np.argsort(
                    np.square(points - queries[result_ids[-1]]).sum(axis=1)
                )[:500]
                assert (
                    result_batch["neighbours"][-1].values.field("id").to_pylist()
                    == expected.tolist()
                )
            assert sorted(result_ids) == list(range(num_queries))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(3200) < 1.3 * measure_peak_bytes(800)


def test_streaming_predictions_do_not_shuffle_matches(run_within):
    run_within(4, predictions.stream_knn_regress, knn_regression_sql.BLIND_PREDICTIONS)


def test_cross_validation_shuffles_each_row_about_once_per_fold(run_within):
    # On a table this small, sampling to fit the five partitioners also shuffles almost every row.
    assert (
        run_within(10, regressors.cross_validate_regressors)["n_val"].to_pylist()
        == [ROWS // 5] * 10
    )
